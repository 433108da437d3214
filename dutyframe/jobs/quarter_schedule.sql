-- Schedule rows in force at each quarter start, 2013 Q1 to 2025 Q2.

WITH quarters AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2013-01-01', TIMESTAMP '2025-04-01', INTERVAL 3 MONTH)) AS DATE) AS quarter), rows AS (
    SELECT schedule_year, lpad(hts8, 8, '0') AS hts8, CAST(try_strptime(regexp_extract(begin_effect_date, '^\s*(\d{1,2}/\d{1,2}/\d{4})(\s|$)', 1), '%m/%d/%Y') AS DATE) AS begin_date, CAST(try_strptime(regexp_extract(end_effective_date, '^\s*(\d{1,2}/\d{1,2}/\d{4})(\s|$)', 1), '%m/%d/%Y') AS DATE) AS end_date,
           mfn_rate_type_code, mfn_ad_val_rate
    FROM tariff_schedule
)
SELECT q.quarter, r.hts8, r.begin_date, r.end_date, r.mfn_rate_type_code, r.mfn_ad_val_rate
FROM rows r JOIN quarters q
  ON r.schedule_year = year(q.quarter) AND r.begin_date <= q.quarter AND r.end_date > q.quarter
