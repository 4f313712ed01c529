WITH rides AS (FROM trips WHERE dropoff_datetime > pickup_datetime),
changes (hvfhs_license_num, moment, change) AS (
    SELECT hvfhs_license_num, pickup_datetime, 1 FROM rides
    UNION ALL
    SELECT hvfhs_license_num, dropoff_datetime, -1 FROM rides
    UNION ALL
    SELECT hvfhs_license_num, unnest(range(TIMESTAMP '2024-09-01', TIMESTAMP '2025-01-01', INTERVAL 1 DAY)), 0
    FROM (SELECT DISTINCT hvfhs_license_num FROM rides)
),
levels AS (
    SELECT hvfhs_license_num, moment::DATE AS service_date,
           (sum(sum(change)) OVER (PARTITION BY hvfhs_license_num ORDER BY moment))::BIGINT AS peak_trips,
           moment AS peak_at
    FROM changes
    GROUP BY hvfhs_license_num, moment
)
SELECT * FROM levels
WHERE peak_trips > 0 AND service_date BETWEEN DATE '2024-09-01' AND DATE '2024-12-31'
QUALIFY row_number() OVER (PARTITION BY hvfhs_license_num, service_date ORDER BY peak_trips DESC, peak_at) = 1
