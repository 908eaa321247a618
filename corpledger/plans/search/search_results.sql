-- uses: select_search_pages, validate_search_results, attempts
WITH kept AS (
    SELECT *, count(stop_reason) OVER (PARTITION BY run_id, search_text) > 0 AS complete
    FROM select_search_pages
)
SELECT kept.run_id, kept.search_text, position, item.company_number, title, company_status,
       company_type, received_at, complete
FROM kept JOIN validate_search_results item USING (response_id) JOIN attempts USING (response_id)
WHERE valid
