-- Each logged attempt once.
SELECT DISTINCT ON (response_id) *,
       http_status IS NULL OR http_status = 429 OR http_status >= 500 AS retriable
FROM responses
