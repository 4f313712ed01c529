WITH rides AS (
    SELECT pulocationid, pickup_datetime::DATE AS pickup_date,
           shared_request_flag = 'Y' AS requested, shared_match_flag = 'Y' AS matched
    FROM trips JOIN zones ON locationid = dolocationid
    WHERE requested OR matched
)
SELECT request_id, zone_name AS pickup_zone,
       count(*) FILTER (matched) / nullif(count(*) FILTER (requested), 0) AS match_rate,
       count(*) FILTER (requested) AS total_requests
FROM view_requests
JOIN zones USING (locationid)
LEFT JOIN rides ON pulocationid = locationid AND pickup_date BETWEEN asked_at::DATE - 90 AND asked_at::DATE - 1
WHERE question = '3' AND asked_at IS NOT NULL
GROUP BY ALL
