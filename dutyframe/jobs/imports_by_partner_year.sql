-- Import value per partner ISO3 code and year, each record once.

WITH once AS (
    SELECT DISTINCT record_id, year, cty_code, gen_val_yr, con_val_yr, dut_val_yr FROM import_records
), totals AS (
    SELECT o.year, p.i_iso3, count(*) AS n_records, sum(o.gen_val_yr) AS gen_val,
           sum(o.con_val_yr) AS con_val, sum(o.dut_val_yr) AS dut_val
    FROM once o LEFT JOIN partner_countries p ON o.cty_code = p.cty_code
    GROUP BY 1, 2
)
SELECT year, i_iso3, n_records, gen_val, con_val, dut_val FROM totals
