-- uses: attempts
WITH unambiguous AS (
    SELECT response_id, lower(header.key) AS name, any_value(trim(header.value, ' ')) AS text
    FROM (SELECT response_id, unnest(map_entries(headers)) AS header FROM attempts)
    GROUP BY ALL HAVING count(*) = 1
), typed AS (
    SELECT response_id,
           any_value(text) FILTER (name = 'retry-after')::DOUBLE AS retry_after,
           any_value(text) FILTER (name = 'x-ratelimit-remain' AND text NOT LIKE '%.%')::BIGINT AS remain,
           any_value(text) FILTER (name = 'x-ratelimit-reset')::DOUBLE AS reset
    FROM unambiguous WHERE regexp_full_match(text, '[+-]?\d{1,18}(\.\d+)?')
    GROUP BY response_id
)
SELECT response_id, retry_after,
       if(reset IS NULL, NULL, remain) AS remaining, if(remain IS NULL, NULL, reset) AS reset_epoch
FROM attempts LEFT JOIN typed USING (response_id)
