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
)
SELECT line_no,
       CASE WHEN locationid IS NULL THEN 'malformed'
            WHEN line_no > min(line_no) OVER (PARTITION BY locationid) THEN 'repeated'
            ELSE 'ok' END AS status,
       locationid, borough, zone_name, service_zone
FROM parsed
