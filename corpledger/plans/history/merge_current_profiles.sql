-- uses: latest_profiles, observations
WITH stored AS (
    SELECT company_number, fetched_at, [company_name, company_status, company_type] AS before
    FROM latest_profiles
), fetched AS (
    SELECT DISTINCT ON (company_number)
           company_number, received_at, [company_name, company_status, company_type] AS after
    FROM observations ORDER BY received_at DESC, response_id DESC
), merged AS (
    SELECT *, CASE WHEN fetched_at IS NULL THEN 'inserted'
                   WHEN received_at IS NULL OR received_at < fetched_at THEN 'untouched'
                   WHEN before IS DISTINCT FROM after THEN 'updated' ELSE 'confirmed' END AS action,
           if(action = 'untouched', before, after) AS fields
    FROM stored FULL JOIN fetched USING (company_number)
)
SELECT company_number, fields[1] AS company_name, fields[2] AS company_status,
       fields[3] AS company_type, greatest(fetched_at, received_at) AS last_seen_at, action
FROM merged
