-- Preference schemes flagged in the schedule, the column stem holding each, and line counts.

WITH cells AS (
    SELECT gsx_indicator AS indicator, 'gsx' AS scheme, lpad(hts8, 8, '0') AS hts8 FROM tariff_schedule
    UNION ALL
    SELECT tka_indicator AS indicator, 'tka' AS scheme, lpad(hts8, 8, '0') AS hts8 FROM tariff_schedule
    UNION ALL
    SELECT mza_ind AS indicator, 'mza' AS scheme, lpad(hts8, 8, '0') AS hts8 FROM tariff_schedule
    UNION ALL
    SELECT pla_indicator AS indicator, 'pla' AS scheme, lpad(hts8, 8, '0') AS hts8 FROM tariff_schedule
    UNION ALL
    SELECT rbx_ind AS indicator, 'rbx' AS scheme, lpad(hts8, 8, '0') AS hts8 FROM tariff_schedule
)
SELECT indicator, scheme, scheme IN ('mfn', 'col2', 'tka', 'pla', 'rbx') AS has_rates, count(DISTINCT hts8) AS n_lines
FROM cells WHERE indicator IS NOT NULL
GROUP BY 1, 2
