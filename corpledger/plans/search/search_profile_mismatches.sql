-- uses: search_results, observations
SELECT * FROM (
    SELECT DISTINCT ON (r.run_id, search_text, position)
           r.run_id, search_text, position, company_number, response_id AS profile_response_id,
           title, company_name, r.company_status AS search_status,
           o.company_status AS profile_status, title <> company_name AS name_differs,
           coalesce(r.company_status <> o.company_status, false) AS status_differs
    FROM search_results r JOIN observations o USING (company_number)
    WHERE o.received_at <= r.received_at
    ORDER BY o.received_at DESC, response_id DESC
)
WHERE name_differs OR status_differs
