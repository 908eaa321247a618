-- uses: page_items
SELECT response_id, item_index, position,
       if(json_type(item, '$.company_number') = 'VARCHAR', item ->> 'company_number', NULL)
           AS company_number
FROM page_items
