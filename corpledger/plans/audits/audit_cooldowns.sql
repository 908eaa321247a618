-- uses: attempts, throttle_columns
WITH announced AS (
    SELECT *, round(reset_epoch * 1e6) AS reset,
           CASE WHEN remaining <= 1 AND reset > epoch_us(received_at) AND reset < 253402300800e6
                THEN make_timestamptz(reset::BIGINT) END AS deadline
    FROM attempts JOIN throttle_columns USING (response_id)
)
SELECT response_id, credential_id, sent_at,
       max(deadline) OVER (PARTITION BY credential_id ORDER BY sent_at, response_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cooldown_until,
       coalesce(sent_at < cooldown_until, false) AS breach
FROM announced
