WITH split AS (
    SELECT line_no, regexp_extract(
        raw_line,
        '^([0-9]{1,18}|"[0-9]{1,18}")' || repeat(',("(?:[^"]|"")*"|[^",]*)', 3) || '$',
        ['id', 'borough', 'name', 'service']
    ) AS field
    FROM zone_csv_lines
    WHERE line_no > (SELECT min(line_no) FROM zone_csv_lines)
),
edition AS (
    SELECT nullif(trim(field.id, '"'), '')::BIGINT AS locationid,
           nullif(replace(regexp_replace(field.name, '^"|"$', '', 'g'), '""', '"'), '') AS zone_name
    FROM split
    QUALIFY line_no = min(line_no) OVER (PARTITION BY locationid)
),
newest AS (
    SELECT * FROM (FROM trips UNION ALL FROM republished_trips)
    QUALIFY rank() OVER (PARTITION BY filename ORDER BY published_at DESC, etag DESC) = 1
)
SELECT substr(filename, 16, 7) AS month, zone_name AS pickup_zone,
       hour(pickup_datetime)::INT AS hour_of_day, isodow(pickup_datetime)::INT AS day_of_week,
       median(base_passenger_fare / trip_miles) AS median_dollars_per_mile, count(*) AS trip_count
FROM newest JOIN edition ON locationid = pulocationid
WHERE base_passenger_fare IS NOT NULL AND trip_miles > 0
GROUP BY ALL
