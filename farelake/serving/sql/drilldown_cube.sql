WITH measured AS (
    SELECT *, substr(filename, 16, 7) AS month,
           CASE WHEN trip_miles > 0 THEN base_passenger_fare / trip_miles END AS rate,
           CASE WHEN pickup_datetime >= request_datetime
                THEN (epoch_us(pickup_datetime) - epoch_us(request_datetime)) / 1e6 END AS wait
    FROM trips
)
SELECT CASE WHEN grouping(month) = 1 THEN 'all' ELSE month END AS month,
       CASE grouping(borough, zone_name) WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' ELSE 'city' END
           AS area_level,
       borough AS pickup_borough, zone_name AS pickup_zone, count(*) AS trip_count,
       median(rate) AS median_dollars_per_mile, quantile_cont(wait, 0.9) AS p90_wait
FROM measured JOIN zones ON locationid = pulocationid
GROUP BY ROLLUP (measured.month), ROLLUP (borough, zone_name)
HAVING count(*) > 0
