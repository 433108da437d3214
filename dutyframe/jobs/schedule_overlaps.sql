-- Pairs of schedule rows of one year file and line whose validity intervals overlap.

WITH rows AS (
    SELECT row_number() OVER () AS rid, schedule_year, lpad(hts8, 8, '0') AS hts8, CAST(try_strptime(regexp_extract(begin_effect_date, '^\s*(\d{1,2}/\d{1,2}/\d{4})(\s|$)', 1), '%m/%d/%Y') AS DATE) AS b, CAST(try_strptime(regexp_extract(end_effective_date, '^\s*(\d{1,2}/\d{1,2}/\d{4})(\s|$)', 1), '%m/%d/%Y') AS DATE) AS e
    FROM tariff_schedule
), dated AS (
    SELECT * FROM rows WHERE b IS NOT NULL AND e IS NOT NULL
)
SELECT x.schedule_year, x.hts8, x.b AS begin_1, y.b AS begin_2,
       CAST(max(date_diff('day', greatest(x.b, y.b), least(x.e, y.e))) AS INTEGER) AS overlap_days
FROM dated x JOIN dated y
  ON x.schedule_year = y.schedule_year AND x.hts8 = y.hts8 AND x.rid <> y.rid
 AND x.b < y.e AND y.b < x.e AND (x.b < y.b OR (x.b = y.b AND x.rid < y.rid))
GROUP BY 1, 2, 3, 4
