WITH filed AS (
    SELECT substr(filename, 16, 7) AS file_month, strftime(pickup_datetime, '%Y-%m') AS pickup_month,
           struct_pack(*COLUMNS(* EXCLUDE (filename, etag, published_at))) AS trip
    FROM trips
),
traced AS (SELECT *, file_month > min(file_month) OVER (PARTITION BY trip) AS filed_before FROM filed)
SELECT file_month, pickup_month,
       date_diff('month', (pickup_month || '-01')::DATE, (file_month || '-01')::DATE)::INT AS months_late,
       count(*) AS row_count,
       count(DISTINCT trip) FILTER (NOT filed_before) AS first_filed,
       count(DISTINCT trip) FILTER (filed_before) AS refiled,
       count(*) - count(DISTINCT trip) AS repeated
FROM traced
GROUP BY file_month, pickup_month
