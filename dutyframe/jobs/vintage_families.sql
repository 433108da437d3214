-- Connected families of (vintage, HS6) nodes over concordance links.

WITH RECURSIVE links AS (
    SELECT DISTINCT from_vintage || ':' || CASE WHEN regexp_replace(hs6_from, '[^0-9]', '', 'g') <> '' THEN lpad(left(regexp_replace(hs6_from, '[^0-9]', '', 'g'), 6), 6, '0') END AS a, to_vintage || ':' || CASE WHEN regexp_replace(hs6_to, '[^0-9]', '', 'g') <> '' THEN lpad(left(regexp_replace(hs6_to, '[^0-9]', '', 'g'), 6), 6, '0') END AS b
    FROM vintage_concordance
), edges AS (
    SELECT a, b FROM links UNION SELECT b, a FROM links
), nodes AS (
    SELECT DISTINCT a AS n FROM edges
), reach(n, m) AS (
    SELECT n, n FROM nodes
    UNION
    SELECT r.n, e.b FROM reach r JOIN edges e ON r.m = e.a
)
SELECT split_part(n, ':', 1) AS vintage, split_part(n, ':', 2) AS hs6, min(m) AS family, count(DISTINCT m) AS family_size
FROM reach GROUP BY n
