WITH versions AS (FROM trips UNION ALL FROM republished_trips),
chain AS (
    SELECT filename, etag, lag(etag) OVER (PARTITION BY filename ORDER BY published_at, etag) AS previous_etag
    FROM (SELECT DISTINCT filename, etag, published_at FROM versions)
    QUALIFY previous_etag IS NOT NULL
),
by_fare AS (
    SELECT chain.*, versions.* EXCLUDE (filename, etag, published_at),
           count(*) FILTER (versions.etag = previous_etag) AS old_rows,
           count(*) FILTER (versions.etag = chain.etag) AS new_rows
    FROM chain
    JOIN versions ON versions.filename = chain.filename AND versions.etag IN (chain.etag, previous_etag)
    GROUP BY ALL
),
by_trip AS (
    SELECT * EXCLUDE (base_passenger_fare, old_rows, new_rows),
           sum(least(old_rows, new_rows)) AS same, sum(old_rows) AS olds, sum(new_rows) AS news,
           sum((new_rows - old_rows) * coalesce(round(base_passenger_fare * 100)::BIGINT, 0)) AS cents
    FROM by_fare
    GROUP BY ALL
)
SELECT filename, etag, previous_etag, sum(same)::BIGINT AS unchanged,
       sum(least(olds, news) - same)::BIGINT AS repriced,
       sum(greatest(news - olds, 0))::BIGINT AS added, sum(greatest(olds - news, 0))::BIGINT AS removed,
       sum(cents)::BIGINT AS fare_change_cents
FROM by_trip
GROUP BY ALL
