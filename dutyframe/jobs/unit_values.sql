-- Median unit value per HTS8 line and quantity code; codes from the 2011 schedule.

WITH once AS (
    SELECT DISTINCT record_id, year, commodity, gen_qy1_yr, gen_qy2_yr, dut_val_yr
    FROM import_records
    WHERE year BETWEEN 2010 AND 2012
), uv AS (
    SELECT left(lpad(CAST(CAST(floor(commodity) AS BIGINT) AS VARCHAR), 10, '0'), 8) AS hts8,
           CASE WHEN gen_qy1_yr > 0 THEN dut_val_yr / gen_qy1_yr END AS u1,
           CASE WHEN gen_qy2_yr > 0 THEN dut_val_yr / gen_qy2_yr END AS u2
    FROM once
    WHERE dut_val_yr > 0
), med AS (
    SELECT hts8, median(u1) AS m1, median(u2) AS m2 FROM uv GROUP BY hts8
), codes AS (
    SELECT DISTINCT lpad(hts8, 8, '0') AS hts8, quantity_1_code, quantity_2_code
    FROM tariff_schedule WHERE schedule_year = 2011
), pairs AS (
    SELECT med.hts8, codes.quantity_1_code AS quantity_code, med.m1 AS unit_value FROM med JOIN codes ON med.hts8 = codes.hts8
    UNION ALL
    SELECT med.hts8, codes.quantity_2_code, med.m2 FROM med JOIN codes ON med.hts8 = codes.hts8
)
SELECT DISTINCT hts8, quantity_code, unit_value
FROM pairs
WHERE quantity_code IS NOT NULL AND unit_value IS NOT NULL
