-- uses: active_roles
SELECT lpad(upper(typed), 8, '0') AS parent_number, company_number, count(*) AS statements,
       max(share) AS min_share
FROM (SELECT *, replace(registration_number, ' ', '') AS typed FROM active_roles)
WHERE controller_kind = 'corporate' AND regexp_full_match(typed, '\d{1,8}|[A-Za-z]{2}\d{6}')
GROUP BY 1, 2
