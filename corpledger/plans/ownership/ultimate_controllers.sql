-- uses: verification_roster, descendants
SELECT company_number, role_id AS control_id, company_number AS via_number, 0 AS depth, status
FROM verification_roster WHERE role_kind = 'controller'
UNION ALL
SELECT d.company_number, role_id, ancestor, depth, status
FROM verification_roster r JOIN descendants d ON ancestor = r.company_number
WHERE role_kind = 'controller' AND d.company_number <> ancestor
