-- Every distinct raw text that is one JSON object. DuckDB also accepts trailing commas and NaN and
-- keeps the first of repeated members, so those cases are left to tests on hand-made rows.
SELECT raw, raw::JSON AS doc
FROM (
    SELECT body AS raw FROM responses
    UNION SELECT payload FROM profile_snapshots
    UNION SELECT payload FROM change_feed
)
WHERE CASE WHEN json_valid(raw) THEN json_type(raw) = 'OBJECT' END
