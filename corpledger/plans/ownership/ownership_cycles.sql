-- uses: descendants
SELECT a.ancestor AS company_number, min(b.ancestor) AS ring_id, count(*) AS ring_size,
       bool_or(a.ancestor = b.ancestor AND a.depth = 1) AS owns_itself
FROM descendants a JOIN descendants b ON b.ancestor = a.company_number AND b.company_number = a.ancestor
GROUP BY a.ancestor
