-- Per schedule year and scheme indicator: lines carrying it and known member partners.

WITH cells AS (
    SELECT schedule_year, gsx_indicator AS indicator, 'gsx' AS scheme, lpad(hts8, 8, '0') AS hts8 FROM tariff_schedule
    UNION ALL
    SELECT schedule_year, tka_indicator AS indicator, 'tka' AS scheme, lpad(hts8, 8, '0') AS hts8 FROM tariff_schedule
    UNION ALL
    SELECT schedule_year, mza_ind AS indicator, 'mza' AS scheme, lpad(hts8, 8, '0') AS hts8 FROM tariff_schedule
    UNION ALL
    SELECT schedule_year, pla_indicator AS indicator, 'pla' AS scheme, lpad(hts8, 8, '0') AS hts8 FROM tariff_schedule
    UNION ALL
    SELECT schedule_year, rbx_ind AS indicator, 'rbx' AS scheme, lpad(hts8, 8, '0') AS hts8 FROM tariff_schedule
), lines AS (
    SELECT schedule_year, indicator, count(DISTINCT hts8) AS n_lines FROM cells WHERE indicator IS NOT NULL GROUP BY 1, 2
), known AS (
    SELECT m.indicator, count(DISTINCT m.i_iso3) AS n FROM scheme_members m
    WHERE m.i_iso3 IN (SELECT i_iso3 FROM partner_countries WHERE i_iso3 IS NOT NULL)
    GROUP BY 1
)
SELECT l.schedule_year, l.indicator, l.n_lines, coalesce(k.n, 0) AS n_members
FROM lines l LEFT JOIN known k ON l.indicator = k.indicator
