-- uses: attempts, resolve_attempts, json_objects
WITH RECURSIVE last_requests AS (
    SELECT DISTINCT ON (run_id, search_text, start_index) *
    FROM attempts SEMI JOIN resolve_attempts USING (response_id)
    WHERE search_text IS NOT NULL ORDER BY received_at DESC, response_id DESC
), usable AS (
    SELECT run_id, search_text, start_index, response_id,
           coalesce(json_array_length(doc, '$.items'), 0)::INT AS item_count,
           CASE WHEN item_count = 0 THEN 'empty'
                WHEN json_type(doc, '$.total_results') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                     AND try_cast(doc ->> 'total_results' AS DOUBLE) <= start_index + item_count
                    THEN 'total_reached'
                WHEN item_count < coalesce(page_size, 100) THEN 'short' END AS stop_reason
    FROM last_requests JOIN json_objects ON raw = body
    WHERE http_status < 400 AND coalesce(json_type(doc, '$.items'), 'ARRAY') = 'ARRAY'
), reached AS (
    SELECT * FROM usable WHERE start_index = 0
    UNION ALL
    SELECT page.* FROM reached JOIN usable page USING (run_id, search_text)
    WHERE reached.stop_reason IS NULL AND page.start_index = reached.start_index + reached.item_count
)
SELECT * FROM reached
