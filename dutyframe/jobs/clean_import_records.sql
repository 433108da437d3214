-- One current row per record: the delivery with the latest received_at.

WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC) AS rk FROM import_records
), latest AS (
    SELECT *, lpad(CAST(CAST(floor(commodity) AS BIGINT) AS VARCHAR), 10, '0') AS hts10 FROM ranked WHERE rk = 1
)
SELECT record_id, year, month, hts10, left(hts10, 8) AS hts8, left(hts10, 6) AS hs6, cty_code,
       gen_qy1_yr, gen_qy2_yr, dut_val_yr, gen_val_yr, con_val_yr, received_at
FROM latest
