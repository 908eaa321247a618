-- The canonical text of every JSON object and its digest.
-- uses: json_objects
WITH spaced AS (
    SELECT raw, regexp_replace(json_normalize(doc)::VARCHAR || ',',
                               '((?:"(?:[^"\\]|\\.)*"|[^",:])*[,:])', '\1 ', 'g')[:-3] AS text
    FROM json_objects
), escaped AS (
    SELECT raw, array_to_string([
        CASE WHEN part LIKE '\u%' THEN lower(part)
             WHEN unicode(part) < 127 THEN part
             WHEN unicode(part) < 65536 THEN printf('\u%04x', unicode(part))
             ELSE printf('\u%04x\u%04x', 55232 + unicode(part) // 1024, 56320 + unicode(part) % 1024)
        END FOR part IN regexp_extract_all(text, '\\u....|\\.|[ -\[\]-~]+|.')], '') AS canonical
    FROM spaced
)
SELECT raw, canonical, sha256(canonical) AS digest FROM escaped
