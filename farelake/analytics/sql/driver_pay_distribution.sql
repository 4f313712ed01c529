WITH grossed AS (
    SELECT *, base_passenger_fare + tolls + bcf + sales_tax + congestion_surcharge + airport_fee + tips AS gross
    FROM trips
)
SELECT substr(filename, 16, 7) AS month, hvfhs_license_num, count(*) AS trip_count,
       quantile_cont(100 * driver_pay / gross, 0.1) AS share_p10,
       quantile_cont(100 * driver_pay / gross, 0.5) AS share_p50,
       quantile_cont(100 * driver_pay / gross, 0.9) AS share_p90,
       3600 * sum(driver_pay) FILTER (trip_time > 0) / sum(trip_time) FILTER (trip_time > 0) AS pay_per_hour
FROM grossed
WHERE driver_pay IS NOT NULL AND round(gross * 100) >= 1
GROUP BY ALL
