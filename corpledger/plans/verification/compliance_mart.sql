-- uses: latest_profiles, verification_roster
SELECT company_number, company_name, company_status,
       count(*) FILTER (role_kind = 'director') AS directors,
       count(*) FILTER (role_kind = 'director' AND status = 'verified') AS directors_verified,
       count(*) FILTER (role_kind = 'controller') AS controllers,
       count(*) FILTER (role_kind = 'controller' AND status = 'verified') AS controllers_verified,
       count(*) FILTER (status = 'overdue') AS overdue,
       min(due_on) FILTER (status = 'pending') AS next_due_on,
       coalesce(replace(min(status), 'verified', 'compliant'), 'no_people') AS compliance
FROM latest_profiles FULL JOIN verification_roster USING (company_number)
GROUP BY 1, 2, 3
