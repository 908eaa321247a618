-- Every JSON object with the profile members it gets wrong.
-- uses: json_objects
SELECT raw, doc, concat_ws(',',
    CASE WHEN json_type(doc, '$.company_name') IS DISTINCT FROM 'VARCHAR' THEN 'company_name' END,
    CASE WHEN json_type(doc, '$.company_number') IS DISTINCT FROM 'VARCHAR' THEN 'company_number' END,
    CASE WHEN json_type(doc, '$.company_status') NOT IN ('VARCHAR', 'NULL') THEN 'company_status' END,
    CASE WHEN json_type(doc, '$.date_of_creation') <> 'NULL' AND NOT coalesce(
             regexp_full_match(doc ->> 'date_of_creation', '\d{4}-\d\d-\d\d')
             AND try_cast(doc ->> 'date_of_creation' AS DATE) >= DATE '0001-01-01', false)
         THEN 'date_of_creation' END,
    CASE WHEN json_type(doc, '$.type') NOT IN ('VARCHAR', 'NULL') THEN 'type' END) AS violations
FROM json_objects
