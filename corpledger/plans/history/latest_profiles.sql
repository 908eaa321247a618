-- uses: valid_snapshots
WITH newest AS (
    SELECT DISTINCT ON (company_number) *, [
        if(json_type(doc, path) = 'VARCHAR', json_extract_string(doc, path), NULL) FOR path IN [
            '$.jurisdiction', '$.registered_office_address.locality',
            '$.registered_office_address.postal_code', '$.sic_codes[0]', '$.accounts.next_due']
    ] AS extras
    FROM valid_snapshots ORDER BY fetched_at DESC, snapshot_id DESC
)
SELECT company_number, snapshot_id, fetched_at, company_name, company_status, company_type,
       date_of_creation, extras[1] AS jurisdiction, extras[2] AS locality, extras[3] AS postal_code,
       extras[4] AS first_sic_code,
       CASE WHEN regexp_full_match(extras[5], '\d{4}-\d\d-\d\d') AND extras[5] >= '0001'
            THEN try_cast(extras[5] AS DATE) END AS accounts_next_due
FROM newest
