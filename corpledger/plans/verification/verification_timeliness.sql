-- uses: verification_roster
SELECT role_kind, date_trunc('month', due_on)::DATE AS due_month, count(*) AS roles,
       count(*) FILTER (status = 'verified' AND verified_on <= due_on) AS on_time,
       count(*) FILTER (status = 'verified' AND verified_on > due_on) AS late,
       count(*) FILTER (status <> 'verified') AS outstanding,
       median(verified_on - due_on) FILTER (status = 'verified' AND verified_on > due_on)
           AS median_days_late
FROM verification_roster WHERE due_on IS NOT NULL GROUP BY 1, 2
