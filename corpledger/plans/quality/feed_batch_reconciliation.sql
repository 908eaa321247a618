-- uses: observations, digests
WITH fetched AS (
    SELECT DISTINCT ON (company_number) * FROM observations ORDER BY received_at DESC, response_id DESC
)
SELECT DISTINCT ON (f.company_number) f.company_number, response_id, published_at,
       CASE WHEN delivery_id IS NULL THEN 'no_event' WHEN event_type = 'deleted' THEN 'deleted'
            WHEN d.digest = f.digest THEN 'same' ELSE 'different' END AS verdict
FROM fetched f
LEFT JOIN change_feed c ON c.company_number = f.company_number AND published_at <= f.received_at
LEFT JOIN digests d ON raw = payload
ORDER BY published_at DESC, timepoint DESC, delivery_id DESC
