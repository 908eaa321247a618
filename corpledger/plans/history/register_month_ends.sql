-- uses: valid_snapshots
WITH dated AS (
    SELECT *, date_trunc('month', timezone('UTC', fetched_at)) AS fetched_in,
           min(fetched_in) OVER (PARTITION BY company_number) AS first_in
    FROM valid_snapshots
), calendar AS (
    SELECT unnest(generate_series(min(fetched_in), max(fetched_in), INTERVAL 1 MONTH))::DATE AS month
    FROM dated
), standing AS (
    SELECT DISTINCT ON (month, company_number) month, company_status, company_type, first_in
    FROM calendar JOIN dated ON fetched_in <= month ORDER BY fetched_at DESC, snapshot_id DESC
)
SELECT month, coalesce(company_status, 'unknown') AS company_status,
       coalesce(company_type, 'unknown') AS company_type, count(*) AS companies,
       count(*) FILTER (first_in = month) AS newly_seen
FROM standing GROUP BY 1, 2, 3
