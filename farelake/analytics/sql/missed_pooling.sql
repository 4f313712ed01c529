WITH asked AS (
    SELECT pulocationid, dolocationid, hvfhs_license_num, request_datetime,
           shared_match_flag IS DISTINCT FROM 'Y' AS alone
    FROM trips JOIN zones pu ON pu.locationid = pulocationid JOIN zones dz ON dz.locationid = dolocationid
    WHERE shared_request_flag = 'Y' AND request_datetime IS NOT NULL
),
neighbours AS (
    SELECT *,
           count(*) FILTER (alone) OVER (
               PARTITION BY pulocationid, dolocationid ORDER BY request_datetime
               RANGE BETWEEN INTERVAL 300 SECOND PRECEDING AND INTERVAL 300 SECOND FOLLOWING
           ) AS near,
           count(hvfhs_license_num) FILTER (alone) OVER (
               PARTITION BY pulocationid, dolocationid, hvfhs_license_num ORDER BY request_datetime
               RANGE BETWEEN INTERVAL 300 SECOND PRECEDING AND INTERVAL 300 SECOND FOLLOWING
           ) AS near_of_licensee
    FROM asked
)
SELECT pulocationid, dolocationid, count(*) AS requests, count(*) FILTER (alone) AS unmatched,
       count(*) FILTER (alone AND near > 1) AS missed_any,
       count(*) FILTER (alone AND near_of_licensee > 1) AS missed_same_licensee
FROM neighbours
GROUP BY ALL
