-- Mean of the four quarter-start MFN rates per line and year, 2013-2024.

WITH dates AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2013-01-01', TIMESTAMP '2024-10-01', INTERVAL 3 MONTH)) AS DATE) AS snap_date), rows AS (
    SELECT schedule_year, lpad(hts8, 8, '0') AS hts8, CAST(try_strptime(regexp_extract(begin_effect_date, '^\s*(\d{1,2}/\d{1,2}/\d{4})(\s|$)', 1), '%m/%d/%Y') AS DATE) AS begin_date, CAST(try_strptime(regexp_extract(end_effective_date, '^\s*(\d{1,2}/\d{1,2}/\d{4})(\s|$)', 1), '%m/%d/%Y') AS DATE) AS end_date, CASE trim(mfn_rate_type_code) WHEN '0' THEN 0.0 WHEN '1' THEN mfn_specific_rate / 10.0 WHEN '2' THEN mfn_specific_rate / 20.0 WHEN '3' THEN mfn_specific_rate / 10.0 + mfn_other_rate / 20.0 WHEN '4' THEN mfn_specific_rate / 10.0 + mfn_ad_val_rate WHEN '5' THEN mfn_specific_rate / 20.0 + mfn_ad_val_rate WHEN '6' THEN mfn_specific_rate / 10.0 + mfn_other_rate / 20.0 + mfn_ad_val_rate WHEN '7' THEN mfn_ad_val_rate END AS ave
    FROM tariff_schedule
), per AS (
    SELECT d.snap_date AS snap_date, r.hts8, min(r.ave) AS mfn_ave
    FROM rows r JOIN dates d
      ON r.schedule_year = year(d.snap_date) AND r.begin_date <= d.snap_date AND r.end_date > d.snap_date
    GROUP BY 1, 2
)
SELECT CAST(year(snap_date) AS INTEGER) AS year, hts8, avg(mfn_ave) AS mfn_mean, count(mfn_ave) AS n_quarters
FROM per GROUP BY 1, 2
