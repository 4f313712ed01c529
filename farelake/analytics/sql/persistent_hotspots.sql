WITH cells AS (
    SELECT substr(filename, 16, 7) AS month, zone_name AS pickup_zone,
           hour(pickup_datetime)::INT AS hour_of_day, isodow(pickup_datetime)::INT AS day_of_week,
           median(base_passenger_fare / trip_miles) AS median_dollars_per_mile, count(*) AS trip_count
    FROM trips JOIN zones ON locationid = pulocationid
    WHERE base_passenger_fare IS NOT NULL AND trip_miles > 0
    GROUP BY ALL
),
leaders AS (
    SELECT *, (row_number() OVER (
        PARTITION BY month
        ORDER BY round(median_dollars_per_mile, 6) DESC, pickup_zone, hour_of_day, day_of_week
    ))::INT AS place
    FROM cells
    QUALIFY place <= 100
),
streaks AS (
    SELECT *, date_diff('month', DATE '2000-01-01', (month || '-01')::DATE)
              - row_number() OVER (PARTITION BY pickup_zone, hour_of_day, day_of_week ORDER BY month) AS streak
    FROM leaders
),
measured AS (
    SELECT *, count(*) OVER (PARTITION BY pickup_zone, hour_of_day, day_of_week, streak) AS streak_length
    FROM streaks
)
SELECT pickup_zone, hour_of_day, day_of_week, count(*)::INT AS months_in_top,
       min(month) AS first_month, max(month) AS last_month,
       max(streak_length)::INT AS longest_streak, min(place) AS best_rank
FROM measured
GROUP BY ALL
