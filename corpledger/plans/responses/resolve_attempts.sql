-- uses: attempts, classify_responses
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY attempt, response_id) AS place
    FROM attempts WHERE attempt BETWEEN 1 AND 5
)
SELECT request_id, response_id, run_id, company_number, attempt, placed.http_status, received_at,
       CASE WHEN NOT retriable THEN response_class
            WHEN attempt = 5 THEN 'retries_exhausted'
            ELSE 'incomplete' END AS outcome
FROM placed JOIN classify_responses USING (response_id)
WINDOW request AS (PARTITION BY request_id)
QUALIFY place = coalesce(min(place) FILTER (NOT retriable) OVER request, max(place) OVER request)
