WITH split AS (
    SELECT line_no, regexp_extract(
        raw_line,
        '^([0-9]{1,18}|"[0-9]{1,18}")' || repeat(',("(?:[^"]|"")*"|[^",]*)', 3) || '$',
        ['id', 'borough', 'name', 'service']
    ) AS field
    FROM zone_csv_lines
    WHERE line_no > (SELECT min(line_no) FROM zone_csv_lines)
),
parsed AS (
    SELECT line_no, nullif(trim(field.id, '"'), '')::BIGINT AS locationid,
           nullif(replace(regexp_replace(field.borough, '^"|"$', '', 'g'), '""', '"'), '') AS borough,
           nullif(replace(regexp_replace(field.name, '^"|"$', '', 'g'), '""', '"'), '') AS zone_name,
           nullif(replace(regexp_replace(field.service, '^"|"$', '', 'g'), '""', '"'), '') AS service_zone
    FROM split
),
edition AS (
    FROM parsed WHERE locationid IS NOT NULL QUALIFY line_no = min(line_no) OVER (PARTITION BY locationid)
),
changes AS (
    SELECT locationid,
           CASE WHEN zones.locationid IS NULL THEN 'added'
                WHEN edition.locationid IS NULL THEN 'removed'
                WHEN zones.borough IS DISTINCT FROM edition.borough THEN 'moved'
                WHEN zones.zone_name IS DISTINCT FROM edition.zone_name THEN 'renamed' END AS change,
           zones.zone_name AS old_zone, edition.zone_name AS new_zone
    FROM zones FULL JOIN edition USING (locationid)
)
SELECT locationid, change, old_zone, new_zone, count(filename) AS trip_count,
       list_sort(list_distinct(list(substr(filename, 16, 7)))) AS months
FROM changes LEFT JOIN trips ON locationid IN (pulocationid, dolocationid)
WHERE change IS NOT NULL
GROUP BY ALL
