-- uses: attempts, audit_retry_waits, audit_rate_window, audit_cooldowns
SELECT a.credential_id, timezone('UTC', a.sent_at)::DATE AS day, count(*) AS attempts,
       count(DISTINCT run_id) AS runs, count(*) FILTER (http_status = 429) AS throttled,
       count(*) FILTER (too_early) AS early_retries,
       count(*) FILTER (quota.breach) AS quota_breaches,
       count(*) FILTER (cooldown.breach) AS cooldown_breaches, max(in_window) AS peak_in_window,
       early_retries + quota_breaches + cooldown_breaches = 0 AS compliant
FROM attempts a
JOIN audit_rate_window quota USING (response_id)
JOIN audit_cooldowns cooldown USING (response_id)
LEFT JOIN audit_retry_waits USING (response_id)
GROUP BY 1, 2
