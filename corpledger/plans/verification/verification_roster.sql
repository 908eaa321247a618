-- uses: active_roles
SELECT role_kind, role_id, company_number, full_name, verified_on, due_on, status,
       if(status = 'overdue', as_of - due_on, NULL)::INT AS days_overdue
FROM active_roles WHERE must_verify
