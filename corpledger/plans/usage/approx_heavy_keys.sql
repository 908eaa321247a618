-- uses: attempts
SELECT company_number, count(*) AS attempts, (sum(count(*)) OVER ())::BIGINT AS total_attempts
FROM attempts WHERE company_number IS NOT NULL GROUP BY company_number
QUALIFY count(*) * 1000 >= total_attempts
