-- Minimum, median and maximum HTS8 lines per HS6 group of the 2012 weights.

WITH once AS (
    SELECT DISTINCT record_id, year, commodity, gen_val_yr FROM import_records WHERE year = 2012
), coded AS (
    SELECT year, lpad(CAST(CAST(floor(commodity) AS BIGINT) AS VARCHAR), 10, '0') AS hts10, gen_val_yr FROM once WHERE gen_val_yr > 0
), v8 AS (
    SELECT year, left(hts10, 8) AS hts8, left(hts10, 6) AS hs6, sum(gen_val_yr) AS v8 FROM coded GROUP BY 1, 2, 3
), w8 AS (
    SELECT hs6, hts8, avg(v8) AS w8_main FROM v8 GROUP BY 1, 2
), weights AS (
    SELECT hs6, hts8, count(*) OVER (PARTITION BY hs6) AS n_h8, w8_main,
           sum(w8_main) OVER (PARTITION BY hs6) AS w6
    FROM w8
), per AS (
    SELECT hs6, count(DISTINCT hts8) AS n FROM weights GROUP BY hs6
)
SELECT count(*) AS n_hs6, min(n) AS min_lines, median(CAST(n AS DOUBLE)) AS median_lines, max(n) AS max_lines
FROM per
