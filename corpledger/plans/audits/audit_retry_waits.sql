-- uses: attempts, throttle_columns
WITH waits AS (
    SELECT *, http_status IS NOT NULL AND retry_after IS NOT NULL AS announced,
           epoch_us(lead(sent_at) OVER (PARTITION BY request_id ORDER BY attempt, response_id))
               - epoch_us(received_at) AS waited
    FROM attempts JOIN throttle_columns USING (response_id)
)
SELECT response_id, request_id, attempt, if(announced, 'retry_after', 'backoff') AS basis,
       if(announced, retry_after, least(30, pow(2, attempt - 1))) AS required_seconds,
       waited / 1e6 AS waited_seconds, waited < round(required_seconds * 1e6) AS too_early
FROM waits WHERE retriable AND waited IS NOT NULL
