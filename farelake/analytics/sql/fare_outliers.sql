WITH fares AS (
    SELECT filename, pickup_datetime, pulocationid, dolocationid,
           round(base_passenger_fare * 100)::BIGINT AS fare_cents
    FROM trips JOIN zones pu ON pu.locationid = pulocationid JOIN zones dz ON dz.locationid = dolocationid
    WHERE base_passenger_fare IS NOT NULL
),
centred AS (
    SELECT *, median(fare_cents) OVER route AS median_cents FROM fares
    WINDOW route AS (PARTITION BY pulocationid, dolocationid)
    QUALIFY count(*) OVER route >= 30
)
SELECT *, median(abs(fare_cents - median_cents)) OVER (PARTITION BY pulocationid, dolocationid)
              AS deviation_cents
FROM centred
QUALIFY deviation_cents > 0 AND abs(fare_cents - median_cents) > 6 * deviation_cents
