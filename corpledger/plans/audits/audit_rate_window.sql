-- uses: attempts
SELECT response_id, credential_id, sent_at,
       count(*) OVER (PARTITION BY credential_id ORDER BY epoch_us(sent_at)
                      RANGE BETWEEN 299999999 PRECEDING AND 1 PRECEDING)
           + row_number() OVER (PARTITION BY credential_id, sent_at ORDER BY response_id) AS in_window,
       in_window > 600 AS breach
FROM attempts
