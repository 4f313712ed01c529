WITH listing AS (
    SELECT filename, etag FROM bucket_listings
    WHERE listed_at = (SELECT max(listed_at) FROM bucket_listings) AND suffix(filename, '.parquet')
)
SELECT filename, listing.etag, file_tracking.etag AS ledger_etag,
       CASE WHEN file_tracking.etag IS NULL THEN 'new' ELSE 'updated' END AS reason,
       min(listed_at) AS first_listed_at, count(DISTINCT listed_at) AS polls_waiting
FROM listing JOIN bucket_listings USING (filename, etag) LEFT JOIN file_tracking USING (filename)
WHERE listing.etag IS DISTINCT FROM file_tracking.etag
GROUP BY ALL
