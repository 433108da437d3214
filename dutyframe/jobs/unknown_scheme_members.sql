-- Scheme members whose partner code or scheme indicator is unknown.

WITH pairs AS (
    SELECT indicator, i_iso3, count(*) AS n_rows FROM scheme_members GROUP BY 1, 2
), cells AS (
    SELECT gsx_indicator AS indicator, 'gsx' AS scheme, lpad(hts8, 8, '0') AS hts8 FROM tariff_schedule
    UNION ALL
    SELECT tka_indicator AS indicator, 'tka' AS scheme, lpad(hts8, 8, '0') AS hts8 FROM tariff_schedule
    UNION ALL
    SELECT mza_ind AS indicator, 'mza' AS scheme, lpad(hts8, 8, '0') AS hts8 FROM tariff_schedule
    UNION ALL
    SELECT pla_indicator AS indicator, 'pla' AS scheme, lpad(hts8, 8, '0') AS hts8 FROM tariff_schedule
    UNION ALL
    SELECT rbx_ind AS indicator, 'rbx' AS scheme, lpad(hts8, 8, '0') AS hts8 FROM tariff_schedule
), flagged AS (
    SELECT p.indicator, p.i_iso3,
           NOT EXISTS (SELECT 1 FROM partner_countries c WHERE c.i_iso3 = p.i_iso3) AS unknown_partner,
           NOT EXISTS (SELECT 1 FROM cells s WHERE s.indicator = p.indicator) AS unknown_scheme,
           p.n_rows
    FROM pairs p
)
SELECT * FROM flagged WHERE unknown_partner OR unknown_scheme
