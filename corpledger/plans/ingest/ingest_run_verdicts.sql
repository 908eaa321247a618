-- uses: ingest_batch
SELECT run_id, count(ok) AS total, count(*) FILTER (ok) AS succeeded,
       count(*) FILTER (error = 'not_found') AS not_found,
       count(*) FILTER (error <> 'not_found') AS other_failures,
       (total > 0 AND succeeded = 0)::INT AS exit_code
FROM (SELECT DISTINCT run_id FROM key_lines) LEFT JOIN ingest_batch USING (run_id)
GROUP BY run_id
