-- HS2022-to-HS2012 links composed through HS2017 against the direct correlation.

WITH c AS (
    SELECT DISTINCT from_vintage, to_vintage, CASE WHEN regexp_replace(hs6_from, '[^0-9]', '', 'g') <> '' THEN lpad(left(regexp_replace(hs6_from, '[^0-9]', '', 'g'), 6), 6, '0') END AS f, CASE WHEN regexp_replace(hs6_to, '[^0-9]', '', 'g') <> '' THEN lpad(left(regexp_replace(hs6_to, '[^0-9]', '', 'g'), 6), 6, '0') END AS t FROM vintage_concordance
), chain AS (
    SELECT DISTINCT a.f AS hs6_2022, b.t AS hs6_2012
    FROM c a JOIN c b ON a.t = b.f
    WHERE a.from_vintage = 'HS2022' AND a.to_vintage = 'HS2017' AND b.from_vintage = 'HS2017' AND b.to_vintage = 'HS2012'
), direct AS (
    SELECT DISTINCT CASE WHEN regexp_replace(hs6_from, '[^0-9]', '', 'g') <> '' THEN lpad(left(regexp_replace(hs6_from, '[^0-9]', '', 'g'), 6), 6, '0') END AS hs6_2022, CASE WHEN regexp_replace(hs6_to, '[^0-9]', '', 'g') <> '' THEN lpad(left(regexp_replace(hs6_to, '[^0-9]', '', 'g'), 6), 6, '0') END AS hs6_2012 FROM vintage_correlation WHERE hs_version = 'HS2022'
)
SELECT hs6_2022, hs6_2012, 'chain_only' AS side FROM (SELECT * FROM chain EXCEPT SELECT * FROM direct)
UNION ALL
SELECT hs6_2022, hs6_2012, 'direct_only' AS side FROM (SELECT * FROM direct EXCEPT SELECT * FROM chain)
