-- uses: attempts
WITH requests AS (
    SELECT request_id, list(attempt ORDER BY attempt) AS numbers,
           list(retriable ORDER BY attempt, response_id) AS failed
    FROM attempts GROUP BY request_id
)
SELECT request_id, len(numbers) AS attempts, numbers[-1] > 5 AS over_cap,
       list_contains(failed[:-2], false) AS retried_after_final,
       failed[-1] AND numbers[-1] < 5 AS abandoned,
       numbers <> generate_series(1, len(numbers)) AS misnumbered
FROM requests WHERE over_cap OR retried_after_final OR abandoned OR misnumbered
