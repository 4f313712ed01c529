WITH versions AS (FROM trips UNION ALL FROM republished_trips),
entries AS (
    SELECT filename, etag, processed_at, true AS inherited FROM file_tracking
    UNION
    SELECT filename, etag, published_at, false FROM versions
)
SELECT filename, etag, processed_at,
       CASE WHEN inherited THEN 'kept'
            WHEN filename IN (SELECT filename FROM file_tracking) THEN 'updated'
            ELSE 'inserted' END AS action
FROM entries
QUALIFY row_number() OVER (PARTITION BY filename ORDER BY processed_at DESC, etag DESC, inherited DESC) = 1
