-- uses: search_results, read_keys
SELECT company_number, first(title ORDER BY received_at DESC, title) AS title, count(*) AS hits,
       count(DISTINCT search_text) AS search_texts, min(position) AS best_position,
       min(received_at) AS first_seen_at
FROM search_results
ANTI JOIN read_keys USING (company_number)
ANTI JOIN profile_snapshots USING (company_number)
GROUP BY company_number
