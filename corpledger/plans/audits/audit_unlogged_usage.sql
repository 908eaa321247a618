-- uses: attempts, throttle_columns
WITH windows AS (
    SELECT credential_id, try_cast(round(reset_epoch * 1e6) AS BIGINT) AS reset,
           600 - min(remaining) AS server_used
    FROM attempts JOIN throttle_columns USING (response_id)
    WHERE round(reset_epoch * 1e6) - epoch_us(sent_at) BETWEEN 1 AND 300e6
    GROUP BY ALL
)
SELECT w.credential_id, make_timestamptz(reset) AS window_end, server_used,
       count(response_id) AS logged, greatest(server_used - logged, 0) AS unlogged
FROM windows w
LEFT JOIN attempts a ON a.credential_id = w.credential_id
                    AND epoch_us(sent_at) BETWEEN reset - 300000000 AND reset - 1
GROUP BY w.credential_id, reset, server_used
