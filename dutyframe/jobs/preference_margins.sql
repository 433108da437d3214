-- Mean distance of preference rates below the MFN rate per quarter and partner.

WITH quarters AS (
    SELECT CAST(unnest(generate_series(TIMESTAMP '2013-01-01', TIMESTAMP '2025-04-01', INTERVAL 3 MONTH)) AS DATE) AS quarter
), rows AS (
    SELECT * REPLACE (lpad(hts8, 8, '0') AS hts8),
           CAST(try_strptime(regexp_extract(begin_effect_date, '^\s*(\d{1,2}/\d{1,2}/\d{4})(\s|$)', 1), '%m/%d/%Y') AS DATE) AS begin_date,
           CAST(try_strptime(regexp_extract(end_effective_date, '^\s*(\d{1,2}/\d{1,2}/\d{4})(\s|$)', 1), '%m/%d/%Y') AS DATE) AS end_date
    FROM tariff_schedule
), snap AS (
    SELECT q.quarter, r.*
    FROM rows r JOIN quarters q ON r.schedule_year = year(q.quarter) AND r.begin_date <= q.quarter AND r.end_date > q.quarter
    WHERE left(r.hts8, 2) <> '99'
), regimes AS (
    SELECT quarter, hts8, 'mfn' AS indicator, mfn_rate_type_code AS type, mfn_ad_val_rate AS ad_val, mfn_specific_rate AS specific, mfn_other_rate AS other FROM snap
    UNION ALL
    SELECT quarter, hts8, tka_indicator AS indicator, tka_rate_type_code AS type, tka_ad_val_rate AS ad_val, tka_specific_rate AS specific, tka_other_rate AS other FROM snap
    UNION ALL
    SELECT quarter, hts8, pla_indicator AS indicator, pla_rate_type_code AS type, pla_ad_val_rate AS ad_val, pla_specific_rate AS specific, pla_other_rate AS other FROM snap
    UNION ALL
    SELECT quarter, hts8, rbx_ind AS indicator, rbx_rate_type_code AS type, rbx_ad_val_rate AS ad_val, rbx_specific_rate AS specific, rbx_other_rate AS other FROM snap
    UNION ALL
    SELECT quarter, hts8, gsx_indicator, '0', NULL, NULL, NULL FROM snap
    UNION ALL
    SELECT quarter, hts8, mza_ind, '0', NULL, NULL, NULL FROM snap
), rates AS (
    SELECT quarter, hts8, indicator,
           min(CASE trim(type)
               WHEN '0' THEN 0.0 WHEN '1' THEN specific / 10.0 WHEN '2' THEN specific / 20.0
               WHEN '3' THEN specific / 10.0 + other / 20.0 WHEN '4' THEN specific / 10.0 + ad_val
               WHEN '5' THEN specific / 20.0 + ad_val WHEN '6' THEN specific / 10.0 + other / 20.0 + ad_val
               WHEN '7' THEN ad_val END) AS rate
    FROM regimes
    WHERE indicator IS NOT NULL
    GROUP BY 1, 2, 3
    HAVING rate IS NOT NULL
), members AS (
    SELECT DISTINCT q.quarter, p.i_iso3, p.indicator
    FROM scheme_periods p JOIN quarters q
      ON (p.joined_on IS NULL OR p.joined_on <= q.quarter) AND (p.left_on IS NULL OR q.quarter < p.left_on)
), prefs AS (
    SELECT m.quarter, m.i_iso3, r.hts8, min(r.rate) AS pref_ave
    FROM members m JOIN rates r ON m.quarter = r.quarter AND m.indicator = r.indicator
    GROUP BY 1, 2, 3
)
SELECT p.quarter, p.i_iso3, count(*) AS n_lines, count(*) FILTER (m.rate - p.pref_ave > 1e-9) AS n_lower,
       avg(greatest(m.rate - p.pref_ave, 0)) AS mean_margin
FROM prefs p JOIN rates m ON m.quarter = p.quarter AND m.hts8 = p.hts8 AND m.indicator = 'mfn'
GROUP BY 1, 2
