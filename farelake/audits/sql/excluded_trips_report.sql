WITH grossed AS (
    SELECT *, base_passenger_fare + tolls + bcf + sales_tax + congestion_surcharge + airport_fee + tips AS gross
    FROM trips
),
judged AS (
    SELECT substr(filename, 16, 7) AS month,
           CASE WHEN pu.locationid IS NULL THEN 'unknown_zone'
                WHEN base_passenger_fare IS NULL THEN 'no_fare'
                WHEN coalesce(trip_miles, 0) <= 0 THEN 'no_distance'
                ELSE 'used' END AS fare,
           CASE WHEN pu.locationid IS NULL THEN 'unknown_zone'
                WHEN request_datetime IS NULL OR pickup_datetime IS NULL THEN 'no_time'
                WHEN request_datetime > pickup_datetime THEN 'negative_wait'
                ELSE 'used' END AS wait,
           CASE WHEN shared_request_flag IS DISTINCT FROM 'Y' THEN 'not_requested'
                WHEN pu.locationid IS NULL OR dz.locationid IS NULL THEN 'unknown_zone'
                ELSE 'used' END AS shared,
           CASE WHEN gross IS NULL THEN 'no_gross' ELSE 'used' END AS pay,
           CASE WHEN pickup_datetime IS NULL THEN 'no_time'
                WHEN NOT (isodow(pickup_datetime) <= 5 AND hour(pickup_datetime) IN (7, 8, 9, 16, 17, 18))
                    THEN 'off_peak'
                WHEN pu.locationid IS NULL OR dz.locationid IS NULL THEN 'unknown_zone'
                WHEN trip_time IS NULL THEN 'no_duration'
                ELSE 'used' END AS rush
    FROM grossed
    LEFT JOIN zones pu ON pu.locationid = pulocationid
    LEFT JOIN zones dz ON dz.locationid = dolocationid
)
SELECT month, aggregate_name, outcome, count(*) AS trip_count,
       count(*) / sum(count(*)) OVER (PARTITION BY month, aggregate_name) AS share
FROM (UNPIVOT judged ON fare, wait, shared, pay, rush INTO NAME aggregate_name VALUE outcome)
GROUP BY month, aggregate_name, outcome
