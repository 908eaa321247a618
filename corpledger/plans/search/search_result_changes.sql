-- uses: select_search_pages, search_results, attempts
WITH ended AS (
    SELECT run_id, search_text FROM select_search_pages WHERE stop_reason IS NOT NULL
), searches AS (
    SELECT page.search_text, page.run_id,
           lag(page.run_id) OVER (PARTITION BY page.search_text ORDER BY received_at, page.run_id)
               AS previous_run_id
    FROM select_search_pages page
    SEMI JOIN ended USING (run_id, search_text)
    JOIN attempts USING (response_id)
    WHERE page.start_index = 0
    QUALIFY previous_run_id IS NOT NULL
), newer AS (
    SELECT s.*, company_number, min(position) AS new_position
    FROM searches s JOIN search_results USING (search_text, run_id) GROUP BY ALL
), older AS (
    SELECT s.*, company_number, min(position) AS old_position
    FROM searches s
    JOIN search_results r ON r.search_text = s.search_text AND r.run_id = previous_run_id
    GROUP BY ALL
)
SELECT search_text, run_id, company_number, previous_run_id,
       CASE WHEN old_position IS NULL THEN 'entered'
            WHEN new_position IS NULL THEN 'left' ELSE 'moved' END AS change,
       old_position, new_position
FROM newer FULL JOIN older USING (search_text, run_id, previous_run_id, company_number)
WHERE old_position IS DISTINCT FROM new_position
