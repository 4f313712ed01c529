WITH waits AS (
    SELECT *, substr(filename, 16, 7) AS month, zone_name AS pickup_zone,
           pickup_datetime::DATE AS pickup_date, hour(pickup_datetime)::INT AS hour_of_day,
           (epoch_us(pickup_datetime) - epoch_us(request_datetime)) / 1e6 AS wait
    FROM trips JOIN zones ON locationid = pulocationid
    WHERE pickup_datetime >= request_datetime
),
bounds AS (
    SELECT strftime((max(month) || '-01')::DATE - 30, '%Y-%m') AS start_month, max(month) AS end_month
    FROM waits
)
SELECT pickup_zone, quantile_cont(wait, 0.5) AS p50, quantile_cont(wait, 0.9) AS p90, count(wait) AS sample_size
FROM waits JOIN bounds ON month >= start_month
WHERE hour_of_day = 8
GROUP BY pickup_zone
ORDER BY round(p90, 6) DESC, pickup_zone
LIMIT 25
