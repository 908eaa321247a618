-- uses: valid_snapshots
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY company_number ORDER BY fetched_at, snapshot_id) AS place,
           place - row_number() OVER (PARTITION BY company_number, company_status
                                      ORDER BY fetched_at, snapshot_id) AS island
    FROM valid_snapshots
)
SELECT company_number, row_number() OVER periods AS period_no, company_status,
       min(fetched_at) AS valid_from, lead(min(fetched_at)) OVER periods AS valid_to,
       count(*) AS snapshots
FROM islands GROUP BY company_number, company_status, island
WINDOW periods AS (PARTITION BY company_number ORDER BY min(place))
