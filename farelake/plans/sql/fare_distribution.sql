SELECT filename, pulocationid AS location_id,
       hour(pickup_datetime)::INT AS hour_of_day, isodow(pickup_datetime)::INT AS day_of_week,
       zone_name AS pickup_zone, borough AS pickup_borough,
       list_sort(list(base_passenger_fare / trip_miles)) AS dpm_values
FROM trips JOIN zones ON locationid = pulocationid
WHERE base_passenger_fare IS NOT NULL AND trip_miles > 0
GROUP BY ALL
