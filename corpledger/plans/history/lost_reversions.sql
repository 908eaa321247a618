-- uses: observations
SELECT response_id, company_number, received_at,
       lag(response_id) OVER company AS previous_response_id,
       first(received_at) OVER content AS first_seen_at
FROM observations
WINDOW company AS (PARTITION BY company_number ORDER BY received_at, response_id),
       content AS (PARTITION BY company_number, digest ORDER BY received_at, response_id)
QUALIFY lag(digest) OVER company <> digest AND row_number() OVER content > 1
