-- uses: valid_snapshots, observations
WITH sightings AS (
    SELECT company_number, company_status, fetched_at AS seen_at, 0 AS origin, snapshot_id AS id
    FROM valid_snapshots
    UNION ALL SELECT company_number, company_status, received_at, 1, response_id FROM observations
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY company_number ORDER BY seen_at, origin, id) AS place,
           place - row_number() OVER (PARTITION BY company_number, company_status
                                      ORDER BY seen_at, origin, id) AS island
    FROM sightings
)
SELECT company_number, row_number() OVER periods AS period_no, company_status,
       min(seen_at) AS valid_from, lead(min(seen_at)) OVER periods AS valid_to,
       max(seen_at) AS last_seen_at
FROM islands GROUP BY company_number, company_status, island
WINDOW periods AS (PARTITION BY company_number ORDER BY min(place))
