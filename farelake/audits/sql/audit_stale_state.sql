WITH versions AS (FROM trips UNION ALL FROM republished_trips),
newest AS (
    FROM versions QUALIFY rank() OVER (PARTITION BY filename ORDER BY published_at DESC, etag DESC) = 1
),
sides AS (
    SELECT true AS served, * FROM versions SEMI JOIN file_tracking USING (filename, etag)
    UNION ALL
    SELECT false, * FROM newest
),
totals AS (
    SELECT filename, hvfhs_license_num,
           count(*) FILTER (served) AS served_trips, count(*) FILTER (NOT served) AS current_trips,
           coalesce(sum(round(base_passenger_fare * 100)) FILTER (served), 0)::BIGINT AS served_fare_cents,
           coalesce(sum(round(base_passenger_fare * 100)) FILTER (NOT served), 0)::BIGINT
               AS current_fare_cents
    FROM sides
    GROUP BY ALL
)
SELECT *, CASE WHEN served_trips = 0 THEN 'missing'
               WHEN served_trips <> current_trips OR served_fare_cents <> current_fare_cents THEN 'stale'
               ELSE 'current' END AS status
FROM totals
