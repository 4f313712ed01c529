WITH versions AS (FROM trips UNION ALL FROM republished_trips),
last_readable AS (
    SELECT filename, arg_max(etag, listed_at) AS etag
    FROM bucket_listings SEMI JOIN versions USING (filename, etag)
    GROUP BY filename
),
served AS (FROM versions SEMI JOIN last_readable USING (filename, etag)),
cells AS (
    SELECT substr(filename, 16, 7) AS month, zone_name AS pickup_zone,
           hour(pickup_datetime)::INT AS hour_of_day, isodow(pickup_datetime)::INT AS day_of_week,
           median(base_passenger_fare / trip_miles) AS median_dollars_per_mile, count(*) AS trip_count
    FROM served JOIN zones ON locationid = pulocationid
    WHERE base_passenger_fare IS NOT NULL AND trip_miles > 0
    GROUP BY ALL
),
waits AS (
    SELECT *, substr(filename, 16, 7) AS month, zone_name AS pickup_zone,
           pickup_datetime::DATE AS pickup_date, hour(pickup_datetime)::INT AS hour_of_day,
           (epoch_us(pickup_datetime) - epoch_us(request_datetime)) / 1e6 AS wait
    FROM served JOIN zones ON locationid = pulocationid
    WHERE pickup_datetime >= request_datetime
),
wait_months AS (
    SELECT strftime((max(month) || '-01')::DATE - 30, '%Y-%m') AS start_month, max(month) AS end_month
    FROM waits
),
zone_waits AS (
    SELECT start_month, end_month, pickup_zone,
           quantile_cont(wait, 0.5) AS p50, quantile_cont(wait, 0.9) AS p90, count(wait) AS sample_size
    FROM waits JOIN wait_months ON month >= start_month
    WHERE hour_of_day = 8
    GROUP BY ALL
),
rides AS (
    SELECT filename, substr(filename, 16, 7) AS month, pickup_datetime::DATE AS pickup_date,
           pu.zone_name AS pickup_zone, dz.zone_name AS dropoff_zone,
           shared_request_flag = 'Y' AS requested, shared_match_flag = 'Y' AS matched
    FROM served JOIN zones pu ON pu.locationid = pulocationid JOIN zones dz ON dz.locationid = dolocationid
),
ride_months AS (
    SELECT strftime((max(month) || '-01')::DATE - 90, '%Y-%m') AS start_month, max(month) AS end_month
    FROM rides WHERE requested
),
pairs AS (
    SELECT start_month, end_month, pickup_zone, dropoff_zone,
           count(*) FILTER (matched) / count(*) AS match_rate, count(*) AS total_requests
    FROM rides JOIN ride_months ON month >= start_month
    WHERE requested
    GROUP BY ALL
),
grossed AS (
    SELECT *, base_passenger_fare + tolls + bcf + sales_tax + congestion_surcharge + airport_fee + tips AS gross
    FROM served
),
pay AS (
    SELECT substr(filename, 16, 7) AS month, hvfhs_license_num,
           CASE hvfhs_license_num WHEN 'HV0003' THEN 'Uber' WHEN 'HV0004' THEN 'Via' WHEN 'HV0005' THEN 'Lyft'
                ELSE hvfhs_license_num END AS company,
           sum(gross) AS gross_fare, sum(driver_pay) AS driver_pay,
           100 * sum(driver_pay) / nullif(sum(gross), 0) AS driver_pay_pct
    FROM grossed
    GROUP BY month, hvfhs_license_num
),
rush AS (
    SELECT filename, substr(filename, 16, 7) AS month, pickup_datetime::DATE AS pickup_date,
           pu.borough AS pickup_borough, dz.borough AS dropoff_borough, trip_time
    FROM served JOIN zones pu ON pu.locationid = pulocationid JOIN zones dz ON dz.locationid = dolocationid
    WHERE isodow(pickup_datetime) <= 5 AND hour(pickup_datetime) IN (7, 8, 9, 16, 17, 18)
      AND trip_time IS NOT NULL
),
monthly AS (
    SELECT month, pickup_borough, dropoff_borough, median(trip_time) AS median_time, count(*) AS trip_count,
           dense_rank() OVER (ORDER BY month) <= (SELECT count(DISTINCT month) // 2 FROM rush) AS early
    FROM rush
    GROUP BY month, pickup_borough, dropoff_borough
),
shifts AS (
    SELECT pickup_borough, dropoff_borough,
           avg(median_time) FILTER (early) AS med_1, avg(median_time) FILTER (NOT early) AS med_2,
           abs(100 * (med_2 - med_1) / nullif(med_1, 0)) AS pct_change,
           (sum(trip_count) FILTER (early))::BIGINT AS size_1,
           (sum(trip_count) FILTER (NOT early))::BIGINT AS size_2
    FROM monthly
    WHERE pickup_borough <> 'N/A' AND dropoff_borough <> 'N/A'
    GROUP BY pickup_borough, dropoff_borough
    HAVING size_1 >= 100 AND size_2 >= 100
)
SELECT '1' AS question, (row_number() OVER ranking)::INT AS row_no,
       month AS start_month, month AS end_month, * EXCLUDE (month)
FROM cells
WHERE month = (SELECT max(month) FROM cells)
WINDOW ranking AS (ORDER BY round(median_dollars_per_mile, 6) DESC, pickup_zone, hour_of_day, day_of_week)
QUALIFY row_no <= 100
UNION ALL BY NAME
SELECT '2' AS question, (row_number() OVER (ORDER BY round(p90, 6) DESC, pickup_zone))::INT AS row_no, *
FROM zone_waits
QUALIFY row_no <= 25
UNION ALL BY NAME
SELECT '3' AS question,
       (row_number() OVER (ORDER BY match_rate DESC, pickup_zone, dropoff_zone))::INT AS row_no, *
FROM pairs
WHERE total_requests >= 500
QUALIFY row_no <= 20
UNION ALL BY NAME
SELECT '4' AS question, (row_number() OVER (ORDER BY month, hvfhs_license_num))::INT AS row_no,
       min(month) OVER () AS start_month, max(month) OVER () AS end_month, *
FROM pay
UNION ALL BY NAME
SELECT '5' AS question, (row_number() OVER by_shift)::INT AS row_no,
       (SELECT min(month) FROM rush) AS start_month, (SELECT max(month) FROM rush) AS end_month, *
FROM shifts
WINDOW by_shift AS (ORDER BY round(pct_change, 6) DESC NULLS FIRST, pickup_borough, dropoff_borough)
QUALIFY row_no <= 10
