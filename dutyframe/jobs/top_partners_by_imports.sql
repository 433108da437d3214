-- The ten largest partners by general import value in each year.

WITH once AS (
    SELECT DISTINCT record_id, year, cty_code, gen_val_yr, con_val_yr, dut_val_yr FROM import_records
), totals AS (
    SELECT o.year, p.i_iso3, count(*) AS n_records, sum(o.gen_val_yr) AS gen_val,
           sum(o.con_val_yr) AS con_val, sum(o.dut_val_yr) AS dut_val
    FROM once o LEFT JOIN partner_countries p ON o.cty_code = p.cty_code
    GROUP BY 1, 2
), ranked AS (
    SELECT year, i_iso3, gen_val AS value,
           row_number() OVER (PARTITION BY year ORDER BY gen_val DESC, i_iso3 ASC) AS rk
    FROM totals WHERE i_iso3 IS NOT NULL AND gen_val IS NOT NULL
)
SELECT year, CAST(rk AS INTEGER) AS partner_rank, i_iso3, value FROM ranked WHERE rk <= 10
