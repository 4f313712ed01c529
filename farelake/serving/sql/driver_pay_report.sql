WITH grossed AS (
    SELECT *, base_passenger_fare + tolls + bcf + sales_tax + congestion_surcharge + airport_fee + tips AS gross
    FROM trips
)
SELECT substr(filename, 16, 7) AS month, hvfhs_license_num,
       CASE hvfhs_license_num WHEN 'HV0003' THEN 'Uber' WHEN 'HV0004' THEN 'Via' WHEN 'HV0005' THEN 'Lyft'
            ELSE hvfhs_license_num END AS company,
       sum(gross) AS gross_fare, sum(driver_pay) AS driver_pay,
       100 * sum(driver_pay) / nullif(sum(gross), 0) AS driver_pay_pct
FROM grossed
GROUP BY month, hvfhs_license_num
ORDER BY month, hvfhs_license_num
