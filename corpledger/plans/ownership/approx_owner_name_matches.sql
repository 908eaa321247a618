-- uses: latest_profiles
WITH names AS (
    SELECT control_id, NULL AS company_number, full_name AS name
    FROM (SELECT DISTINCT ON (control_id) * FROM controllers ORDER BY fetched_at DESC, record_id DESC)
    WHERE controller_kind = 'corporate'
    UNION ALL SELECT NULL, company_number, company_name FROM latest_profiles
), keys AS (
    SELECT *, array_to_string([
        word FOR word IN regexp_extract_all(lower(nfc_normalize(name)), '[\pL\p{Nd}]+')
        IF word NOT IN ('the', 'limited', 'ltd', 'plc', 'llp')], '') AS text
    FROM names
), pieces AS (
    SELECT control_id, company_number, len(pieces) AS size, unnest(pieces) AS piece
    FROM (SELECT *, list_distinct([text[i:i + 2] FOR i IN range(1, len(text) - 1)]) AS pieces FROM keys)
)
SELECT a.control_id, b.company_number AS matched_number,
       count(*) / (any_value(a.size + b.size) - count(*)) AS similarity
FROM pieces a JOIN pieces b USING (piece)
WHERE a.control_id IS NOT NULL AND b.company_number IS NOT NULL
GROUP BY 1, 2 HAVING similarity >= 0.8
