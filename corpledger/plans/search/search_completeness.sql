-- uses: select_search_pages, search_results
SELECT run_id, search_text, count(DISTINCT start_index) AS pages_logged,
       count(item_count) AS pages_kept, coalesce(sum(item_count), 0)::BIGINT AS items,
       count(company_number) AS valid_items, count(DISTINCT company_number) AS companies,
       coalesce(any_value(stop_reason), 'incomplete') AS end_reason
FROM (
    SELECT run_id, search_text, start_index FROM responses WHERE search_text IS NOT NULL
    UNION ALL BY NAME SELECT run_id, search_text, item_count, stop_reason FROM select_search_pages
    UNION ALL BY NAME SELECT run_id, search_text, company_number FROM search_results
)
GROUP BY run_id, search_text
