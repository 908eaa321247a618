-- uses: ownership_edges, verification_roster
WITH RECURSIVE links(a, b) AS (
    SELECT parent_number, company_number FROM ownership_edges
    UNION SELECT company_number, parent_number FROM ownership_edges
), joined(company_number, other) AS (
    SELECT a, a FROM links
    UNION SELECT b, other FROM joined JOIN links ON a = company_number WHERE other < b
), members AS (
    SELECT company_number, min(other) AS group_id FROM joined GROUP BY company_number
), totals AS (
    SELECT group_id, count(DISTINCT company_number) AS group_size, count(status) AS group_roles,
           count(*) FILTER (status <> 'verified') AS group_unverified
    FROM members LEFT JOIN verification_roster USING (company_number) GROUP BY group_id
)
SELECT company_number, group_id, group_size,
       company_number NOT IN (
           SELECT company_number FROM ownership_edges WHERE parent_number <> company_number) AS is_top,
       group_roles, group_unverified
FROM members JOIN totals USING (group_id)
