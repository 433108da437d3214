-- Each measure's validity spread over calendar quarters up to 2025-06-30.

WITH m AS (
    SELECT DISTINCT id, CASE WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS sd, CASE WHEN regexp_full_match(end_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END AS ed FROM policy_measures
), spans AS (
    SELECT id, sd, ed, CASE WHEN ed IS NULL OR ed > DATE '2025-07-01' THEN DATE '2025-07-01' ELSE ed END AS e
    FROM m WHERE sd IS NOT NULL
), quarters AS (
    SELECT id, sd, ed, e, CAST(unnest(generate_series(CAST(date_trunc('quarter', sd) AS TIMESTAMP), CAST(e AS TIMESTAMP) - INTERVAL 1 DAY, INTERVAL 3 MONTH)) AS DATE) AS quarter FROM spans WHERE sd < e
), days AS (
    SELECT id, sd, ed, quarter,
           CAST(date_diff('day', greatest(sd, quarter), least(e, CAST(quarter + INTERVAL 3 MONTH AS DATE))) AS INTEGER) AS overlap_days,
           CAST(date_diff('day', quarter, CAST(quarter + INTERVAL 3 MONTH AS DATE)) AS INTEGER) AS quarter_days
    FROM quarters
)
SELECT id, sd AS start_date, ed AS end_date, quarter, overlap_days, quarter_days,
       overlap_days / quarter_days AS frac_of_quarter
FROM days
