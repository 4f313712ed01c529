WITH versions AS (FROM trips UNION ALL FROM republished_trips),
newest AS (
    FROM versions QUALIFY rank() OVER (PARTITION BY filename ORDER BY published_at DESC, etag DESC) = 1
),
cells AS (
    SELECT substr(filename, 16, 7) AS month, zone_name AS pickup_zone,
           hour(pickup_datetime)::INT AS hour_of_day, isodow(pickup_datetime)::INT AS day_of_week,
           median(base_passenger_fare / trip_miles) AS median_dollars_per_mile, count(*) AS trip_count
    FROM newest JOIN zones ON locationid = pulocationid
    WHERE base_passenger_fare IS NOT NULL AND trip_miles > 0
    GROUP BY ALL
),
waits AS (
    SELECT *, substr(filename, 16, 7) AS month, zone_name AS pickup_zone,
           pickup_datetime::DATE AS pickup_date, hour(pickup_datetime)::INT AS hour_of_day,
           (epoch_us(pickup_datetime) - epoch_us(request_datetime)) / 1e6 AS wait
    FROM newest JOIN zones ON locationid = pulocationid
    WHERE pickup_datetime >= request_datetime
),
bounds AS (
    SELECT strftime((max(month) || '-01')::DATE - 30, '%Y-%m') AS start_month, max(month) AS end_month
    FROM waits
),
rides AS (
    SELECT filename, substr(filename, 16, 7) AS month, pickup_datetime::DATE AS pickup_date,
           pu.zone_name AS pickup_zone, dz.zone_name AS dropoff_zone,
           shared_request_flag = 'Y' AS requested, shared_match_flag = 'Y' AS matched
    FROM newest JOIN zones pu ON pu.locationid = pulocationid JOIN zones dz ON dz.locationid = dolocationid
),
rush AS (
    SELECT filename, substr(filename, 16, 7) AS month, pickup_datetime::DATE AS pickup_date,
           pu.borough AS pickup_borough, dz.borough AS dropoff_borough, trip_time
    FROM newest JOIN zones pu ON pu.locationid = pulocationid JOIN zones dz ON dz.locationid = dolocationid
    WHERE isodow(pickup_datetime) <= 5 AND hour(pickup_datetime) IN (7, 8, 9, 16, 17, 18)
      AND trip_time IS NOT NULL
),
exported (table_name, month) AS (
    SELECT 'fare_values', month FROM cells, range(trip_count)
    UNION ALL
    SELECT 'wait_values', month FROM waits GROUP BY month, pulocationid, hour_of_day, wait
    UNION ALL
    SELECT 'fare_medians', month FROM cells
    UNION ALL
    SELECT 'wait_percentiles', month FROM waits GROUP BY month, pickup_zone, hour_of_day
    UNION ALL
    SELECT 'shared_counts', month FROM rides WHERE requested GROUP BY month, pickup_zone, dropoff_zone
    UNION ALL
    SELECT 'pay_totals', substr(filename, 16, 7) FROM newest GROUP BY filename, hvfhs_license_num
    UNION ALL
    SELECT 'rush_medians', month FROM rush GROUP BY month, pickup_borough, dropoff_borough
    UNION ALL
    SELECT 'ledger', substr(filename, 16, 7) FROM newest GROUP BY filename
    UNION ALL (
        SELECT 'wait_cache', end_month FROM waits JOIN bounds ON month >= start_month
        WHERE hour_of_day = 8
        GROUP BY end_month, pickup_zone
        LIMIT 25
    )
)
SELECT table_name, month, count(*) AS row_count FROM exported GROUP BY ALL
