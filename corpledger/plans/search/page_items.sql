-- Every element of the items of every logged search page.
-- uses: attempts, json_objects
SELECT response_id, (place - 1)::INT AS item_index, start_index + place - 1 AS position, item
FROM attempts JOIN json_objects ON raw = body,
     unnest(json_extract(doc, '$.items[*]')) WITH ORDINALITY AS items(item, place)
WHERE search_text IS NOT NULL AND http_status < 400 AND json_type(doc, '$.items') = 'ARRAY'
