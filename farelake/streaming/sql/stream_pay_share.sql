WITH versions AS (FROM trips UNION ALL FROM republished_trips),
newest AS (
    FROM versions QUALIFY rank() OVER (PARTITION BY filename ORDER BY published_at DESC, etag DESC) = 1
),
grossed AS (
    SELECT *, base_passenger_fare + tolls + bcf + sales_tax + congestion_surcharge + airport_fee + tips AS gross
    FROM newest
)
SELECT substr(filename, 16, 7) AS month, hvfhs_license_num, etag, count(*) AS trip_count,
       sum(gross) AS gross_fare, sum(driver_pay) AS driver_pay,
       100 * sum(driver_pay) / nullif(sum(gross), 0) AS driver_pay_pct
FROM grossed
GROUP BY ALL
