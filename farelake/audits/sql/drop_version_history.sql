WITH polls AS (
    SELECT listed_at, row_number() OVER in_time AS poll_no, lead(listed_at) OVER in_time AS next_poll
    FROM (SELECT DISTINCT listed_at FROM bucket_listings)
    WINDOW in_time AS (ORDER BY listed_at)
),
sightings AS (
    SELECT *, poll_no - row_number() OVER (PARTITION BY filename, etag ORDER BY poll_no) AS run
    FROM bucket_listings JOIN polls USING (listed_at)
),
runs AS (
    SELECT filename, etag, min(listed_at) AS valid_from, last(next_poll ORDER BY poll_no) AS valid_to,
           count(*) AS poll_count
    FROM sightings
    GROUP BY filename, etag, run
)
SELECT runs.filename, (row_number() OVER (PARTITION BY runs.filename ORDER BY valid_from))::INT AS version_no,
       runs.etag, valid_from, valid_to, poll_count,
       CASE WHEN later.etag IS NOT NULL THEN 'replaced' WHEN valid_to IS NOT NULL THEN 'vanished' END
           AS ended_by
FROM runs LEFT JOIN bucket_listings later ON later.filename = runs.filename AND later.listed_at = valid_to
