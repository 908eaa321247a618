-- uses: ultimate_controllers
SELECT company_number, min(depth) AS depth,
       first(via_number ORDER BY depth, via_number) AS source_number,
       bool_or(via_number <> company_number) AS inherited
FROM ultimate_controllers WHERE status <> 'verified' GROUP BY company_number
