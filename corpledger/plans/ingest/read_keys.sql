SELECT run_id,
       regexp_replace(line, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS company_number
FROM (SELECT run_id, unnest(regexp_split_to_array(line_text, '[\r\n]')) AS line FROM key_lines)
WHERE company_number <> ''
