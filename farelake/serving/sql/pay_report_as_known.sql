WITH versions AS (FROM trips UNION ALL FROM republished_trips),
grossed AS (
    SELECT *, base_passenger_fare + tolls + bcf + sales_tax + congestion_surcharge + airport_fee + tips AS gross
    FROM versions
),
totals AS (
    SELECT substr(filename, 16, 7) AS month, published_at, etag, hvfhs_license_num,
           sum(gross) AS gross_fare, sum(driver_pay) AS driver_pay,
           100 * sum(driver_pay) / nullif(sum(gross), 0) AS driver_pay_pct
    FROM grossed
    GROUP BY ALL
)
SELECT request_id, hvfhs_license_num, etag, gross_fare, driver_pay, driver_pay_pct,
       EXISTS (FROM totals later WHERE later.month = picked_month AND later.published_at > asked_at)
           AS superseded
FROM view_requests JOIN totals ON month = picked_month AND published_at <= asked_at
WHERE question = '4'
QUALIFY rank() OVER (PARTITION BY request_id ORDER BY published_at DESC, etag DESC) = 1
