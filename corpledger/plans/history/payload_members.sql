-- Every member of every snapshot payload, through nested objects, with its path.
-- uses: json_objects
WITH RECURSIVE members AS (
    SELECT snapshot_id, NULL::VARCHAR AS path, doc AS member
    FROM profile_snapshots JOIN json_objects ON raw = payload
    UNION ALL
    SELECT snapshot_id, concat_ws('.', path, replace(unnest(json_keys(member)), '.', '\.')),
           unnest(json_extract(member, '$.*'))
    FROM members WHERE json_type(member) = 'OBJECT'
)
SELECT * FROM members WHERE path IS NOT NULL
