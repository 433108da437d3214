-- Exact median unit values per HTS8 line, records of 2010-2012.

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
)
SELECT hts8, median(u1) AS median_uv_q1, median(u2) AS median_uv_q2, count(*) AS n_records
FROM uv
GROUP BY hts8
