-- uses: attempts
WITH bad AS (
    SELECT date_trunc('minute', sent_at) AS began, count(*) AS sent,
           list(run_id) FILTER (http_status IS NULL OR http_status >= 500) AS failed
    FROM attempts GROUP BY 1 HAVING len(failed) >= 3 AND 2 * len(failed) >= sent
), marked AS (
    SELECT *, began > lag(began) OVER (ORDER BY began) + INTERVAL 5 MINUTE AS after_gap FROM bad
)
SELECT min(began) AS started_at, max(began) + INTERVAL 1 MINUTE AS ended_at,
       count(*) AS bad_minutes, sum(sent)::BIGINT AS attempts, sum(len(failed))::BIGINT AS failures,
       list_unique(flatten(list(failed)))::BIGINT AS runs_hit
FROM (SELECT *, count(*) FILTER (after_gap) OVER (ORDER BY began) AS episode FROM marked)
GROUP BY episode
