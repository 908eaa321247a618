WITH arrivals(source, day, id) AS (
    SELECT 'responses', timezone('UTC', received_at)::DATE, response_id FROM responses
    UNION SELECT 'change_feed', timezone('UTC', received_at)::DATE, delivery_id FROM change_feed
), calendar AS (
    SELECT source, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM arrivals GROUP BY source
), judged AS (
    SELECT source, day, count(id) AS row_count,
           if(count(*) OVER before >= 7, avg(count(id)) OVER before, NULL) AS baseline_mean,
           if(count(*) OVER before >= 7, stddev_samp(count(id)) OVER before, NULL) AS baseline_stddev
    FROM calendar LEFT JOIN arrivals USING (source, day) GROUP BY source, day
    WINDOW before AS (PARTITION BY source ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN row_count = 0 THEN 'silent'
               WHEN baseline_mean IS NULL THEN 'no_baseline'
               WHEN row_count > baseline_mean + 3 * baseline_stddev THEN 'high'
               WHEN row_count < baseline_mean - 3 * baseline_stddev THEN 'low'
               ELSE 'normal' END AS verdict
FROM judged
