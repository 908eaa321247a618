-- The distinct records of officers and controllers in one form.
SELECT DISTINCT *, verification.* FROM (
    SELECT 'director' AS role_kind, appointment_id AS role_id, officer_role = 'director' AS must_verify, *
    FROM officers
    UNION ALL BY NAME
    SELECT 'controller' AS role_kind, control_id AS role_id,
           controller_kind = 'individual' AS must_verify, *
    FROM controllers
)
