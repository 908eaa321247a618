-- uses: valid_profiles
SELECT company_number, company_name, company_status, company_type, published_at, timepoint
FROM (
    SELECT DISTINCT ON (company_number) * FROM change_feed LEFT JOIN valid_profiles ON raw = payload
    WHERE event_type = 'deleted' OR (event_type = 'changed' AND raw IS NOT NULL)
    ORDER BY published_at DESC, timepoint DESC, delivery_id DESC
)
WHERE event_type = 'changed'
