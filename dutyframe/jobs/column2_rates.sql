-- Column-2 rate per quarter, line and column-2 partner.

WITH quarters AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2013-01-01', TIMESTAMP '2025-04-01', INTERVAL 3 MONTH)) AS DATE) AS quarter), rows AS (
    SELECT schedule_year, lpad(hts8, 8, '0') AS hts8, CAST(try_strptime(regexp_extract(begin_effect_date, '^\s*(\d{1,2}/\d{1,2}/\d{4})(\s|$)', 1), '%m/%d/%Y') AS DATE) AS begin_date, CAST(try_strptime(regexp_extract(end_effective_date, '^\s*(\d{1,2}/\d{1,2}/\d{4})(\s|$)', 1), '%m/%d/%Y') AS DATE) AS end_date, CASE trim(col2_rate_type_code) WHEN '0' THEN 0.0 WHEN '1' THEN col2_specific_rate / 10.0 WHEN '2' THEN col2_specific_rate / 20.0 WHEN '3' THEN col2_specific_rate / 10.0 + col2_other_rate / 20.0 WHEN '4' THEN col2_specific_rate / 10.0 + col2_ad_val_rate WHEN '5' THEN col2_specific_rate / 20.0 + col2_ad_val_rate WHEN '6' THEN col2_specific_rate / 10.0 + col2_other_rate / 20.0 + col2_ad_val_rate WHEN '7' THEN col2_ad_val_rate END AS col2_ave
    FROM tariff_schedule
), snap AS (
    SELECT q.quarter, r.hts8, r.col2_ave FROM rows r JOIN quarters q
      ON r.schedule_year = year(q.quarter) AND r.begin_date <= q.quarter AND r.end_date > q.quarter
), listed AS (
    SELECT * FROM (VALUES ('PRK', 2013), ('CUB', 2013), ('BLR', 2023), ('RUS', 2023)) t(i_iso3, from_year)
    WHERE i_iso3 IN (SELECT i_iso3 FROM partner_countries WHERE i_iso3 IS NOT NULL)
)
SELECT DISTINCT s.quarter, s.hts8, l.i_iso3, s.col2_ave
FROM snap s JOIN listed l ON year(s.quarter) >= l.from_year
