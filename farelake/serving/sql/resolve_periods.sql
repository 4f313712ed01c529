WITH checked AS (
    SELECT request_id, asked_at::DATE AS today,
           CASE WHEN asked_at IS NULL THEN 'no_clock'
                WHEN question IN ('1', '2', '3', '4', '5') THEN 'ok'
                ELSE 'unknown_question' END AS status,
           CASE WHEN status = 'ok' THEN question END AS asked
    FROM view_requests
)
SELECT request_id, status,
       CASE WHEN asked = '1' THEN (date_trunc('month', today) - INTERVAL 1 MONTH)::DATE
            WHEN asked = '2' THEN today - 30
            WHEN asked = '3' THEN today - 90
            WHEN asked IN ('4', '5') THEN DATE '2024-09-01' END AS period_start,
       CASE WHEN asked = '1' THEN date_trunc('month', today)::DATE
            WHEN asked IN ('2', '3') THEN today
            WHEN asked IN ('4', '5') THEN DATE '2025-01-01' END AS period_end,
       CASE WHEN asked = '5' THEN DATE '2024-11-01' END AS split_date
FROM checked
