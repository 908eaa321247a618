-- uses: attempts, profile_checks, valid_profiles
SELECT response_id, coalesce(violations = '', false) AS valid,
       coalesce(violations, 'not_object') AS violations,
       payload_number, company_name, company_status, company_type, date_of_creation
FROM attempts LEFT JOIN profile_checks ON body = raw LEFT JOIN valid_profiles USING (raw)
WHERE company_number IS NOT NULL AND http_status < 400
