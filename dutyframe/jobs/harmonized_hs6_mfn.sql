-- HS2022 mean MFN rates per HS6 restated in HS2012 codes through shared direct links.

WITH snap AS (
    SELECT lpad(hts8, 8, '0') AS hts8,
           CASE trim(mfn_rate_type_code) WHEN '7' THEN mfn_ad_val_rate WHEN '0' THEN 0.0 END AS ave
    FROM tariff_schedule
    WHERE schedule_year = 2023 AND CAST(try_strptime(regexp_extract(begin_effect_date, '^\s*(\d{1,2}/\d{1,2}/\d{4})(\s|$)', 1), '%m/%d/%Y') AS DATE) <= DATE '2023-01-01' AND CAST(try_strptime(regexp_extract(end_effective_date, '^\s*(\d{1,2}/\d{1,2}/\d{4})(\s|$)', 1), '%m/%d/%Y') AS DATE) > DATE '2023-01-01'
), x AS (
    SELECT left(hts8, 6) AS hs6, avg(ave) AS x, count(ave) AS n FROM snap GROUP BY 1
), links AS (
    SELECT DISTINCT hs_version, CASE WHEN regexp_replace(hs6_from, '[^0-9]', '', 'g') <> '' THEN lpad(left(regexp_replace(hs6_from, '[^0-9]', '', 'g'), 6), 6, '0') END AS hs6_from, CASE WHEN regexp_replace(hs6_to, '[^0-9]', '', 'g') <> '' THEN lpad(left(regexp_replace(hs6_to, '[^0-9]', '', 'g'), 6), 6, '0') END AS hs6_to, relationship
    FROM vintage_correlation
), targets AS (
    SELECT hs_version, hs6_from, count(DISTINCT hs6_to) AS n_targets FROM links GROUP BY 1, 2
), shares AS (
    SELECT l.hs_version, l.hs6_from, l.hs6_to,
           max(CASE WHEN l.relationship IN ('1:1', 'n:1') THEN 1.0 ELSE 1.0 / t.n_targets END) AS share
    FROM links l JOIN targets t ON l.hs_version = t.hs_version AND l.hs6_from = t.hs6_from
    GROUP BY 1, 2, 3
)
SELECT s.hs6_to AS hs6,
       sum(CASE WHEN x.x IS NOT NULL THEN x.x * s.share END) / sum(CASE WHEN x.x IS NOT NULL THEN s.share END) AS rate,
       CAST(sum(x.n) AS BIGINT) AS n_hts8
FROM x JOIN shares s ON s.hs_version = 'HS2022' AND s.hs6_from = x.hs6
GROUP BY s.hs6_to
