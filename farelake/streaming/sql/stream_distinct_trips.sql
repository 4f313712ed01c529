SELECT pickup_datetime::DATE AS pickup_date, hvfhs_license_num,
       count(*) AS trip_count, sum(driver_pay) AS driver_pay
FROM (SELECT DISTINCT * EXCLUDE (filename, etag, published_at) FROM trips)
GROUP BY ALL
