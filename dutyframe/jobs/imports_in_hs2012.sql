-- Import value per year, partner and HS6 code, later years divided over the HS2012 codes their codes link to.

WITH links AS (
    SELECT DISTINCT hs_version, CASE WHEN regexp_replace(hs6_from, '[^0-9]', '', 'g') <> '' THEN lpad(left(regexp_replace(hs6_from, '[^0-9]', '', 'g'), 6), 6, '0') END AS hs6_from, CASE WHEN regexp_replace(hs6_to, '[^0-9]', '', 'g') <> '' THEN lpad(left(regexp_replace(hs6_to, '[^0-9]', '', 'g'), 6), 6, '0') END AS hs6_to, relationship
    FROM vintage_correlation
), targets AS (
    SELECT hs_version, hs6_from, count(DISTINCT hs6_to) AS n_targets FROM links GROUP BY 1, 2
), shares AS (
    SELECT l.hs_version, l.hs6_from, l.hs6_to,
           max(CASE WHEN l.relationship IN ('1:1', 'n:1') THEN 1.0 ELSE 1.0 / t.n_targets END) AS share
    FROM links l JOIN targets t ON l.hs_version = t.hs_version AND l.hs6_from = t.hs6_from
    GROUP BY 1, 2, 3
), once AS (
    SELECT DISTINCT record_id, year, commodity, cty_code, gen_val_yr FROM import_records WHERE gen_val_yr IS NOT NULL
), coded AS (
    SELECT o.year, p.i_iso3, left(lpad(CAST(CAST(floor(o.commodity) AS BIGINT) AS VARCHAR), 10, '0'), 6) AS hs6, o.gen_val_yr,
           CASE WHEN o.year >= 2022 THEN 'HS2022' WHEN o.year >= 2017 THEN 'HS2017' END AS edition
    FROM once o LEFT JOIN partner_countries p ON o.cty_code = p.cty_code
), restated AS (
    SELECT year, i_iso3, hs6, gen_val_yr AS value FROM coded WHERE edition IS NULL
    UNION ALL
    SELECT c.year, c.i_iso3, s.hs6_to, c.gen_val_yr * coalesce(s.share, 1)
    FROM coded c LEFT JOIN shares s ON s.hs_version = c.edition AND s.hs6_from = c.hs6
    WHERE c.edition IS NOT NULL
)
SELECT year, i_iso3, hs6, sum(value) AS value FROM restated GROUP BY 1, 2, 3
