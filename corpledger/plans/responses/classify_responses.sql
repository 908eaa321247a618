-- uses: attempts
SELECT response_id, http_status,
       CASE WHEN http_status IS NULL THEN 'transport_error'
            WHEN http_status = 404 THEN 'not_found'
            WHEN http_status = 401 THEN 'auth_error'
            WHEN retriable THEN 'retriable'
            WHEN http_status >= 400 THEN 'api_error'
            ELSE 'ok' END AS response_class,
       retriable AS may_retry
FROM attempts
