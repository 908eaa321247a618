-- uses: payload_members, json_objects
WITH versions AS (
    SELECT snapshot_id, company_number, fetched_at,
           lag(snapshot_id) OVER (PARTITION BY company_number ORDER BY fetched_at, snapshot_id) AS before
    FROM profile_snapshots JOIN json_objects ON raw = payload QUALIFY before IS NOT NULL
), spaced AS (
    SELECT snapshot_id AS id, path,
           regexp_replace(json_normalize(member)::VARCHAR || ',',
                          '((?:"(?:[^"\\]|\\.)*"|[^",:])*[,:])', '\1 ', 'g')[:-3] AS text
    FROM payload_members WHERE json_type(member) <> 'OBJECT' OR member::VARCHAR = '{}'
), leaves AS (
    SELECT id, path, array_to_string([
        CASE WHEN part LIKE '\u%' THEN lower(part)
             WHEN unicode(part) < 127 THEN part
             WHEN unicode(part) < 65536 THEN printf('\u%04x', unicode(part))
             ELSE printf('\u%04x\u%04x', 55232 + unicode(part) // 1024, 56320 + unicode(part) % 1024)
        END FOR part IN regexp_extract_all(text, '\\u....|\\.|[ -\[\]-~]+|.')], '') AS canonical
    FROM spaced
)
SELECT snapshot_id, path, company_number, fetched_at,
       CASE WHEN old_value IS NULL THEN 'added'
            WHEN new_value IS NULL THEN 'removed' ELSE 'changed' END AS change,
       old_value, new_value
FROM (SELECT versions.*, path, canonical AS old_value FROM versions JOIN leaves ON id = before)
FULL JOIN (SELECT versions.*, path, canonical AS new_value FROM versions JOIN leaves ON id = snapshot_id)
    USING (snapshot_id, company_number, fetched_at, path)
WHERE old_value IS DISTINCT FROM new_value
