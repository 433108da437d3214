-- Per record with a positive dutiable value: value per unit of each quantity.

WITH once AS (
    SELECT DISTINCT record_id, year, commodity, gen_qy1_yr, gen_qy2_yr, dut_val_yr FROM import_records
)
SELECT record_id, year, left(lpad(CAST(CAST(floor(commodity) AS BIGINT) AS VARCHAR), 10, '0'), 8) AS hts8,
       CASE WHEN gen_qy1_yr > 0 THEN dut_val_yr / gen_qy1_yr END AS uv_q1,
       CASE WHEN gen_qy2_yr > 0 THEN dut_val_yr / gen_qy2_yr END AS uv_q2
FROM once
WHERE dut_val_yr > 0
