-- Import value times the January-first MFN rate, per HS6 and year, 2013-2024.

WITH dates AS (SELECT make_date(y, 1, 1) AS snap_date FROM range(2013, 2025) t(y)), rows AS (
    SELECT schedule_year, lpad(hts8, 8, '0') AS hts8, CAST(try_strptime(regexp_extract(begin_effect_date, '^\s*(\d{1,2}/\d{1,2}/\d{4})(\s|$)', 1), '%m/%d/%Y') AS DATE) AS begin_date, CAST(try_strptime(regexp_extract(end_effective_date, '^\s*(\d{1,2}/\d{1,2}/\d{4})(\s|$)', 1), '%m/%d/%Y') AS DATE) AS end_date, CASE trim(mfn_rate_type_code) WHEN '0' THEN 0.0 WHEN '1' THEN mfn_specific_rate / 10.0 WHEN '2' THEN mfn_specific_rate / 20.0 WHEN '3' THEN mfn_specific_rate / 10.0 + mfn_other_rate / 20.0 WHEN '4' THEN mfn_specific_rate / 10.0 + mfn_ad_val_rate WHEN '5' THEN mfn_specific_rate / 20.0 + mfn_ad_val_rate WHEN '6' THEN mfn_specific_rate / 10.0 + mfn_other_rate / 20.0 + mfn_ad_val_rate WHEN '7' THEN mfn_ad_val_rate END AS ave
    FROM tariff_schedule
), per AS (
    SELECT d.snap_date AS snap_date, r.hts8, min(r.ave) AS mfn_ave
    FROM rows r JOIN dates d
      ON r.schedule_year = year(d.snap_date) AND r.begin_date <= d.snap_date AND r.end_date > d.snap_date
    GROUP BY 1, 2
), rates AS (
    SELECT CAST(year(snap_date) AS INTEGER) AS year, hts8, mfn_ave FROM per
), once AS (
    SELECT DISTINCT record_id, year, commodity, gen_val_yr FROM import_records WHERE year BETWEEN 2013 AND 2024
), lines AS (
    SELECT year, left(lpad(CAST(CAST(floor(commodity) AS BIGINT) AS VARCHAR), 10, '0'), 8) AS hts8, gen_val_yr AS v FROM once WHERE gen_val_yr IS NOT NULL
)
SELECT l.year, left(l.hts8, 6) AS hs6, sum(l.v) AS value,
       coalesce(sum(CASE WHEN r.mfn_ave IS NOT NULL THEN l.v END), 0.0) AS rated_value,
       coalesce(sum(l.v * r.mfn_ave), 0.0) AS duty
FROM lines l LEFT JOIN rates r ON l.year = r.year AND l.hts8 = r.hts8
GROUP BY 1, 2
