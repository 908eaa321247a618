-- uses: unverified_propagation
SELECT company_number, depth, source_number, inherited FROM unverified_propagation
