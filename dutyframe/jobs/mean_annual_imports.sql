-- Mean of yearly positive import value per HTS8 line, 2010-2024.

WITH once AS (
    SELECT DISTINCT record_id, year, commodity, gen_val_yr FROM import_records WHERE year BETWEEN 2010 AND 2024
), v8 AS (
    SELECT year, left(lpad(CAST(CAST(floor(commodity) AS BIGINT) AS VARCHAR), 10, '0'), 8) AS hts8, sum(gen_val_yr) AS v8
    FROM once WHERE gen_val_yr > 0
    GROUP BY 1, 2
)
SELECT hts8, avg(v8) AS w8_main, count(*) AS n_years FROM v8 GROUP BY hts8
