WITH grossed AS (
    SELECT *, base_passenger_fare + tolls + bcf + sales_tax + congestion_surcharge + airport_fee + tips AS gross
    FROM trips
),
measured AS (
    SELECT *, substr(filename, 16, 7) AS month,
           CASE WHEN trip_miles > 0 THEN base_passenger_fare / trip_miles END AS rate,
           CASE WHEN pickup_datetime >= request_datetime
                THEN (epoch_us(pickup_datetime) - epoch_us(request_datetime)) / 1e6 END AS wait
    FROM grossed
)
SELECT locationid, zone_name, borough, count(pulocationid) AS trip_count,
       median(rate) AS median_dollars_per_mile, quantile_cont(wait, 0.9) AS p90_wait,
       count(*) FILTER (shared_request_flag = 'Y' AND shared_match_flag = 'Y')
           / nullif(count(*) FILTER (shared_request_flag = 'Y'), 0) AS match_rate,
       100 * sum(driver_pay) / nullif(sum(gross), 0) AS driver_pay_pct,
       median(trip_time)
           FILTER (isodow(pickup_datetime) <= 5 AND hour(pickup_datetime) IN (7, 8, 9, 16, 17, 18))
           AS median_rush_time
FROM zones LEFT JOIN measured ON locationid = pulocationid
GROUP BY ALL
