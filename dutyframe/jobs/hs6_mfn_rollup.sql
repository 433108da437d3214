-- Trade-weighted and simple mean MFN rate per HS6 on 2020-01-01.

WITH snap AS (
    SELECT lpad(hts8, 8, '0') AS hts8, CASE trim(mfn_rate_type_code) WHEN '0' THEN 0.0 WHEN '1' THEN mfn_specific_rate / 10.0 WHEN '2' THEN mfn_specific_rate / 20.0 WHEN '3' THEN mfn_specific_rate / 10.0 + mfn_other_rate / 20.0 WHEN '4' THEN mfn_specific_rate / 10.0 + mfn_ad_val_rate WHEN '5' THEN mfn_specific_rate / 20.0 + mfn_ad_val_rate WHEN '6' THEN mfn_specific_rate / 10.0 + mfn_other_rate / 20.0 + mfn_ad_val_rate WHEN '7' THEN mfn_ad_val_rate END AS ave
    FROM tariff_schedule
    WHERE schedule_year = 2020 AND CAST(try_strptime(regexp_extract(begin_effect_date, '^\s*(\d{1,2}/\d{1,2}/\d{4})(\s|$)', 1), '%m/%d/%Y') AS DATE) <= DATE '2020-01-01' AND CAST(try_strptime(regexp_extract(end_effective_date, '^\s*(\d{1,2}/\d{1,2}/\d{4})(\s|$)', 1), '%m/%d/%Y') AS DATE) > DATE '2020-01-01'
), lines AS (
    SELECT hts8, min(ave) AS r FROM snap WHERE left(hts8, 2) <> '99' GROUP BY hts8
), once AS (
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
), joined AS (
    SELECT l.hts8, left(l.hts8, 6) AS hs6, l.r,
           CASE WHEN w.w6 > 0 THEN w.w8_main / w.w6 END AS w
    FROM lines l LEFT JOIN weights w ON l.hts8 = w.hts8
), rollup AS (
    SELECT hs6, count(r) AS n_hts8,
           sum(CASE WHEN r IS NOT NULL AND w IS NOT NULL THEN w * r END)
             / sum(CASE WHEN r IS NOT NULL AND w IS NOT NULL THEN w END) AS weighted,
           avg(r) AS simple
    FROM joined GROUP BY hs6
)
SELECT hs6, n_hts8, weighted, simple FROM rollup
