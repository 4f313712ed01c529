WITH ends (locationid, moment, arrives) AS (
    SELECT pulocationid, pickup_datetime, false FROM trips
    UNION ALL
    SELECT dolocationid, dropoff_datetime, true FROM trips
),
hourly AS (
    SELECT locationid, date_trunc('hour', moment) AS hour_start,
           count(*) FILTER (NOT arrives) AS departures, count(*) FILTER (arrives) AS arrivals
    FROM ends JOIN zones USING (locationid)
    WHERE moment IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(arrivals - departures) OVER day_so_far)::BIGINT AS running_balance
FROM hourly
WINDOW day_so_far AS (PARTITION BY locationid, hour_start::DATE ORDER BY hour_start)
