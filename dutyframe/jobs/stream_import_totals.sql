-- Import value and distinct records per year and HTS8 line, each record once.

WITH once AS (
    SELECT DISTINCT record_id, year, commodity, dut_val_yr, gen_val_yr FROM import_records
)
SELECT year, left(lpad(CAST(CAST(floor(commodity) AS BIGINT) AS VARCHAR), 10, '0'), 8) AS hts8, count(*) AS n_records, sum(dut_val_yr) AS dut_val, sum(gen_val_yr) AS gen_val
FROM once GROUP BY 1, 2
