WITH waits AS (
    SELECT *, substr(filename, 16, 7) AS month, zone_name AS pickup_zone,
           pickup_datetime::DATE AS pickup_date, hour(pickup_datetime)::INT AS hour_of_day,
           (epoch_us(pickup_datetime) - epoch_us(request_datetime)) / 1e6 AS wait
    FROM trips JOIN zones ON locationid = pulocationid
    WHERE pickup_datetime >= request_datetime
),
arrivals AS (
    SELECT filename, row_number() OVER (ORDER BY min(published_at), filename) AS step
    FROM trips
    GROUP BY filename
),
known AS (
    SELECT latest.filename AS after_filename, month, pickup_zone, hour_of_day, wait,
           max(month) OVER (PARTITION BY latest.filename) AS end_month
    FROM waits JOIN arrivals own USING (filename) JOIN arrivals latest ON own.step <= latest.step
),
bounded AS (SELECT *, strftime((end_month || '-01')::DATE - 30, '%Y-%m') AS start_month FROM known),
pooled AS (
    SELECT after_filename, pickup_zone,
           quantile_cont(wait, 0.5) AS p50, quantile_cont(wait, 0.9) AS p90, count(wait) AS sample_size,
           start_month, end_month
    FROM bounded
    WHERE hour_of_day = 8 AND month >= start_month
    GROUP BY ALL
)
SELECT * FROM pooled
QUALIFY row_number() OVER (PARTITION BY after_filename ORDER BY round(p90, 6) DESC, pickup_zone) <= 25
