-- Every raw text that is a valid profile, with its typed members.
-- uses: profile_checks
SELECT raw, doc,
       doc ->> 'company_number' AS payload_number,
       doc ->> 'company_name' AS company_name,
       doc ->> 'company_status' AS company_status,
       doc ->> 'type' AS company_type,
       try_cast(doc ->> 'date_of_creation' AS DATE) AS date_of_creation
FROM profile_checks
WHERE violations = ''
