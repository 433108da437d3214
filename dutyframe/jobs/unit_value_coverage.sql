-- Lines with a per-unit duty per schedule year, and those with a median unit value for every unit they need.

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
), measured AS (
    SELECT DISTINCT hts8, quantity_code FROM pairs WHERE quantity_code IS NOT NULL AND unit_value IS NOT NULL
), duties AS (
    SELECT schedule_year, lpad(hts8, 8, '0') AS hts8, trim(mfn_rate_type_code) AS type, quantity_1_code, quantity_2_code
    FROM tariff_schedule
    WHERE trim(mfn_rate_type_code) IN ('1', '2', '3', '4', '5', '6') AND left(lpad(hts8, 8, '0'), 2) <> '99'
), lines AS (
    SELECT d.schedule_year, d.hts8,
           bool_and((d.type IN ('2', '5') OR m1.hts8 IS NOT NULL) AND (d.type IN ('1', '4') OR m2.hts8 IS NOT NULL)) AS complete
    FROM duties d
    LEFT JOIN measured m1 ON m1.hts8 = d.hts8 AND m1.quantity_code = d.quantity_1_code
    LEFT JOIN measured m2 ON m2.hts8 = d.hts8 AND m2.quantity_code = d.quantity_2_code
    GROUP BY 1, 2
)
SELECT y.schedule_year, count(l.hts8) AS n_lines, count(*) FILTER (l.complete) AS n_measured
FROM (SELECT DISTINCT schedule_year FROM tariff_schedule) y LEFT JOIN lines l ON l.schedule_year = y.schedule_year
GROUP BY 1
