-- uses: payload_members, json_objects
WITH dated AS (
    SELECT snapshot_id, date_trunc('month', timezone('UTC', fetched_at))::DATE AS month,
           count(*) OVER (PARTITION BY month) AS in_month
    FROM profile_snapshots JOIN json_objects ON raw = payload
), counted AS (
    SELECT month, path,
           regexp_replace(lower(json_type(member)), 'u?bigint|double', 'number')
               .replace('varchar', 'string') AS json_type,
           count(*) AS snapshots, count(*) / any_value(in_month) AS share
    FROM dated JOIN payload_members USING (snapshot_id) GROUP BY 1, 2, 3
)
SELECT *, min(month) OVER (PARTITION BY path, json_type) AS first_month,
       path IN ('company_number', 'company_name', 'company_status', 'type', 'date_of_creation')
           AS in_contract
FROM counted
