-- uses: attempts
WITH spans AS (
    SELECT credential_id, run_id, min(sent_at) AS opened, max(received_at) AS closed
    FROM attempts GROUP BY ALL
), pairs AS (
    SELECT credential_id, a.run_id AS run_a, b.run_id AS run_b,
           greatest(a.opened, b.opened) AS overlap_start, least(a.closed, b.closed) AS overlap_end
    FROM spans a JOIN spans b USING (credential_id)
    WHERE a.run_id < b.run_id AND overlap_start < overlap_end
)
SELECT *, (
    SELECT count(*) FROM attempts
    WHERE credential_id = pairs.credential_id AND run_id IN (run_a, run_b)
      AND sent_at BETWEEN overlap_start AND overlap_end
) AS attempts
FROM pairs
