WITH versions AS (FROM trips UNION ALL FROM republished_trips),
last_readable AS (
    SELECT filename, arg_max(etag, listed_at) AS etag
    FROM bucket_listings SEMI JOIN versions USING (filename, etag)
    GROUP BY filename
),
served AS (FROM versions SEMI JOIN last_readable USING (filename, etag)),
grossed AS (
    SELECT *, base_passenger_fare + tolls + bcf + sales_tax + congestion_surcharge + airport_fee + tips AS gross
    FROM served
)
SELECT filename, substr(filename, 16, 7) AS month, etag, count(*) AS trip_count,
       sum(gross) AS gross_fare, sum(driver_pay) AS driver_pay
FROM grossed
GROUP BY ALL
