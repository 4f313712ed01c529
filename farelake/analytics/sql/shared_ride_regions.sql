WITH RECURSIVE pooled AS (
    SELECT pulocationid, dolocationid
    FROM trips JOIN zones pu ON pu.locationid = pulocationid JOIN zones dz ON dz.locationid = dolocationid
    WHERE shared_request_flag = 'Y' AND shared_match_flag = 'Y' AND pulocationid <> dolocationid
),
ends (locationid, partner_id) AS (FROM pooled UNION ALL SELECT dolocationid, pulocationid FROM pooled),
partners AS (
    SELECT locationid, partner_id FROM ends
    GROUP BY locationid, partner_id
    QUALIFY row_number() OVER (PARTITION BY locationid ORDER BY count(*) DESC, partner_id) = 1
),
links (here, there) AS (FROM partners UNION SELECT partner_id, locationid FROM partners),
reach (locationid, reached) AS (
    SELECT locationid, locationid FROM zones
    UNION
    SELECT locationid, there FROM reach JOIN links ON here = reached
)
SELECT locationid, partner_id, min(reached) AS region_id, count(*) AS region_size
FROM reach LEFT JOIN partners USING (locationid)
GROUP BY ALL
