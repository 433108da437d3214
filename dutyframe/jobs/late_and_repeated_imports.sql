-- Per year: records, late first deliveries (90 days after period end), repeats and late value.

WITH per AS (
    SELECT record_id, any_value(year) AS year, any_value(month) AS month, max(gen_val_yr) AS gen_val_yr,
           min(received_at) AS first_received, count(*) AS n_rows
    FROM import_records GROUP BY record_id
), flagged AS (
    SELECT *, first_received > timezone('UTC', CAST(CAST(make_date(year, month, 1) + INTERVAL 1 MONTH AS DATE) + INTERVAL 90 DAY AS TIMESTAMP)) AS late
    FROM per
)
SELECT year, count(*) AS n_records, count(*) FILTER (WHERE late) AS n_late,
       count(*) FILTER (WHERE n_rows > 1) AS n_repeated,
       coalesce(sum(gen_val_yr) FILTER (WHERE late), 0.0) AS late_value
FROM flagged GROUP BY year
