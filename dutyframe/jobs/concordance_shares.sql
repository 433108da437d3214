-- Share of each direct link to HS2012: 1 for one-to-one and many-to-one, else an equal split.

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
)
SELECT hs_version, hs6_from, hs6_to, share FROM shares
