-- uses: approx_owner_name_matches
WITH statements AS (
    SELECT DISTINCT ON (control_id) *, replace(registration_number, ' ', '') AS typed
    FROM controllers ORDER BY fetched_at DESC, record_id DESC
), matches AS (
    SELECT control_id, list(matched_number) AS numbers, list(matched_number) FILTER (place = 1) AS best
    FROM (SELECT *, rank() OVER (PARTITION BY control_id ORDER BY similarity DESC) AS place
          FROM approx_owner_name_matches)
    GROUP BY control_id
)
SELECT control_id, company_number,
       if(regexp_full_match(typed, '\d{1,8}|[A-Za-z]{2}\d{6}'), lpad(upper(typed), 8, '0'), NULL)
           AS parent_number,
       CASE WHEN numbers IS NULL THEN 'unmatched'
            WHEN list_contains(numbers, parent_number) THEN 'confirmed'
            WHEN len(best) > 1 THEN 'ambiguous'
            WHEN parent_number IS NULL THEN 'mends' ELSE 'contradicts' END AS verdict,
       if(verdict IN ('mends', 'contradicts'), best[1], NULL) AS suggested_number
FROM statements LEFT JOIN matches USING (control_id)
WHERE controller_kind = 'corporate'
