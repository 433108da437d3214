-- Schedule rows whose validity starts after the first day of its quarter.

WITH rows AS (
    SELECT schedule_year, lpad(hts8, 8, '0') AS hts8, CAST(try_strptime(regexp_extract(begin_effect_date, '^\s*(\d{1,2}/\d{1,2}/\d{4})(\s|$)', 1), '%m/%d/%Y') AS DATE) AS begin_date FROM tariff_schedule
), q AS (
    SELECT *, CAST(date_trunc('quarter', begin_date) AS DATE) AS quarter FROM rows WHERE begin_date IS NOT NULL
)
SELECT schedule_year, hts8, begin_date, quarter, CAST(date_diff('day', quarter, begin_date) AS INTEGER) AS days_late
FROM q WHERE begin_date <> quarter
