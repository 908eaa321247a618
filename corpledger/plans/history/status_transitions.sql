-- uses: status_history
SELECT coalesce(a.company_status, 'unknown') AS from_status,
       coalesce(b.company_status, 'unknown') AS to_status,
       count(*) AS moves, count(DISTINCT a.company_number) AS companies,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share,
       median((epoch_us(a.valid_to) - epoch_us(a.valid_from)) / 86400e6) AS median_days
FROM status_history a
JOIN status_history b ON b.company_number = a.company_number AND b.period_no = a.period_no + 1
GROUP BY 1, 2
