-- Every company that another reaches along one or more edges, with the fewest edges between them.
-- uses: ownership_edges
WITH RECURSIVE below(ancestor, company_number, depth) USING KEY (ancestor, company_number) AS (
    SELECT parent_number, company_number, 1 FROM ownership_edges
    UNION ALL
    SELECT DISTINCT b.ancestor, e.company_number, b.depth + 1
    FROM below b JOIN ownership_edges e ON e.parent_number = b.company_number
    ANTI JOIN recurring.below seen ON seen.ancestor = b.ancestor AND seen.company_number = e.company_number
)
SELECT * FROM below
