-- uses: read_keys, attempts
WITH mistyped AS (
    SELECT company_number AS key, count(*) AS times_listed, replace(key, ' ', '') AS compact
    FROM read_keys WHERE NOT regexp_full_match(company_number, '\d{8}|[A-Z]{2}\d{6}') GROUP BY 1
)
SELECT key, times_listed, (SELECT count(*) FROM attempts WHERE company_number = key) AS attempts,
       (SELECT any_value(company_number) FROM profile_snapshots
        WHERE regexp_full_match(compact, '\d{1,8}|[A-Za-z]{2}\d{6}')
          AND company_number = lpad(upper(compact), 8, '0')) AS suggested_number
FROM mistyped
