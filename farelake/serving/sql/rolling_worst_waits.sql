WITH waits AS (
    SELECT *, substr(filename, 16, 7) AS month, zone_name AS pickup_zone,
           pickup_datetime::DATE AS pickup_date, hour(pickup_datetime)::INT AS hour_of_day,
           (epoch_us(pickup_datetime) - epoch_us(request_datetime)) / 1e6 AS wait
    FROM trips JOIN zones ON locationid = pulocationid
    WHERE pickup_datetime >= request_datetime
),
days AS (SELECT DATE '2024-09-01' + n::INT AS as_of FROM range(123) offsets(n)),
pooled AS (
    SELECT as_of, pickup_zone,
           quantile_cont(wait, 0.5) AS p50, quantile_cont(wait, 0.9) AS p90, count(wait) AS sample_size
    FROM days JOIN waits ON pickup_date BETWEEN as_of - 30 AND as_of - 1
    WHERE hour_of_day = 8
    GROUP BY ALL
)
SELECT as_of, pickup_zone, (row_number() OVER ranking)::INT AS zone_rank, p50, p90, sample_size
FROM pooled
WINDOW ranking AS (PARTITION BY as_of ORDER BY round(p90, 6) DESC, pickup_zone)
QUALIFY zone_rank <= 25
