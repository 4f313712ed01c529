WITH versions AS (FROM trips UNION ALL FROM republished_trips),
listing AS (
    SELECT filename, etag FROM bucket_listings
    WHERE listed_at = (SELECT max(listed_at) FROM bucket_listings) AND suffix(filename, '.parquet')
),
due AS (FROM listing ANTI JOIN file_tracking USING (filename, etag)),
grossed AS (
    SELECT *, base_passenger_fare + tolls + bcf + sales_tax + congestion_surcharge + airport_fee + tips AS gross
    FROM versions SEMI JOIN due USING (filename, etag)
),
ingested AS (SELECT filename, etag, count(*) AS trip_count, sum(gross) AS gross_fare FROM grossed GROUP BY ALL)
SELECT filename,
       CASE WHEN listing.etag IS NULL THEN 'unlisted'
            WHEN listing.etag = file_tracking.etag THEN 'unchanged'
            WHEN ingested.etag IS NULL THEN 'failed'
            WHEN file_tracking.etag IS NULL THEN 'new'
            ELSE 'updated' END AS outcome,
       coalesce(ingested.etag, file_tracking.etag) AS ledger_etag, trip_count, gross_fare
FROM listing FULL JOIN file_tracking USING (filename) LEFT JOIN ingested USING (filename)
