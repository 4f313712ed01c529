WITH rides AS (
    SELECT filename, substr(filename, 16, 7) AS month, pickup_datetime::DATE AS pickup_date,
           pu.zone_name AS pickup_zone, dz.zone_name AS dropoff_zone,
           shared_request_flag = 'Y' AS requested, shared_match_flag = 'Y' AS matched
    FROM trips JOIN zones pu ON pu.locationid = pulocationid JOIN zones dz ON dz.locationid = dolocationid
),
days AS (SELECT DATE '2024-09-01' + n::INT AS as_of FROM range(123) offsets(n)),
pairs AS (
    SELECT as_of, pickup_zone, dropoff_zone,
           count(*) FILTER (matched) / count(*) FILTER (requested) AS match_rate,
           count(*) FILTER (requested) AS total_requests
    FROM days JOIN rides ON pickup_date BETWEEN as_of - 90 AND as_of - 1
    GROUP BY ALL
)
SELECT as_of, pickup_zone, dropoff_zone, (row_number() OVER ranking)::INT AS pair_rank,
       match_rate, total_requests
FROM pairs
WHERE total_requests >= 500
WINDOW ranking AS (PARTITION BY as_of ORDER BY match_rate DESC, pickup_zone, dropoff_zone)
QUALIFY pair_rank <= 20
