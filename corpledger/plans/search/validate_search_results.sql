-- uses: page_items
WITH checked AS (
    SELECT *, if(json_type(item) = 'OBJECT', array_to_string([
        name FOR name IN ['company_number', 'company_status', 'company_type', 'title']
        IF coalesce(json_type(item, '$.' || name), 'NULL')
           NOT IN ('VARCHAR', if(name IN ('company_number', 'title'), 'VARCHAR', 'NULL'))
    ], ','), 'not_object') AS reasons
    FROM page_items
)
SELECT response_id, item_index, position, coalesce(reasons, '') = '' AS valid,
       coalesce(reasons, '') AS violations,
       if(valid, item ->> 'company_number', NULL) AS company_number,
       if(valid, item ->> 'title', NULL) AS title,
       if(valid, item ->> 'company_status', NULL) AS company_status,
       if(valid, item ->> 'company_type', NULL) AS company_type
FROM checked
