WITH rates AS (
    SELECT locationid, date_trunc('hour', pickup_datetime) AS hour_start,
           base_passenger_fare / trip_miles AS rate
    FROM trips JOIN zones ON locationid = pulocationid
    WHERE pickup_datetime IS NOT NULL AND base_passenger_fare IS NOT NULL AND trip_miles > 0
),
usual AS (SELECT locationid, median(rate) AS baseline FROM rates GROUP BY locationid HAVING baseline > 0),
surging AS (
    SELECT locationid, hour_start, median(rate) / baseline AS ratio, count(*) AS hour_trips,
           hour_start - to_hours(row_number() OVER (PARTITION BY locationid ORDER BY hour_start)) AS run
    FROM rates JOIN usual USING (locationid)
    GROUP BY locationid, hour_start, baseline
    HAVING hour_trips >= 3 AND round(ratio, 6) >= 1.5
)
SELECT locationid, min(hour_start) AS episode_start, max(hour_start) + INTERVAL 1 HOUR AS episode_end,
       sum(hour_trips)::BIGINT AS trip_count, max(ratio) AS peak_ratio
FROM surging
GROUP BY locationid, run
