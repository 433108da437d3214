-- MFN rates of the lines in force each January 1, summed up per chapter, 2013 to 2025.

WITH rows AS (
    SELECT schedule_year AS year, lpad(hts8, 8, '0') AS hts8, mfn_rate_type_code AS type, mfn_ad_val_rate AS ad_val,
           mfn_specific_rate AS specific, mfn_other_rate AS other,
           CAST(try_strptime(regexp_extract(begin_effect_date, '^\s*(\d{1,2}/\d{1,2}/\d{4})(\s|$)', 1), '%m/%d/%Y') AS DATE) AS begin_date,
           CAST(try_strptime(regexp_extract(end_effective_date, '^\s*(\d{1,2}/\d{1,2}/\d{4})(\s|$)', 1), '%m/%d/%Y') AS DATE) AS end_date
    FROM tariff_schedule
    WHERE schedule_year BETWEEN 2013 AND 2025
), lines AS (
    SELECT year, hts8, min(CASE trim(type)
               WHEN '0' THEN 0.0 WHEN '1' THEN specific / 10.0 WHEN '2' THEN specific / 20.0
               WHEN '3' THEN specific / 10.0 + other / 20.0 WHEN '4' THEN specific / 10.0 + ad_val
               WHEN '5' THEN specific / 20.0 + ad_val WHEN '6' THEN specific / 10.0 + other / 20.0 + ad_val
               WHEN '7' THEN ad_val END) AS rate
    FROM rows
    WHERE begin_date <= make_date(year, 1, 1) AND end_date > make_date(year, 1, 1) AND left(hts8, 2) <> '99'
    GROUP BY 1, 2
)
SELECT year, left(hts8, 2) AS chapter, count(*) AS n_lines, count(rate) AS n_rated,
       count(*) FILTER (rate = 0) AS n_free, count(*) FILTER (rate > 0.15 + 1e-9) AS n_peaks,
       avg(rate) AS mean_rate, max(rate) AS max_rate
FROM lines
GROUP BY 1, 2
