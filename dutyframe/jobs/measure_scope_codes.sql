-- Product codes of each measure's two scope strings, wildcards and ranges expanded.

WITH measures AS (
    SELECT 0 AS rid, id, hs_scope_1, hs_scope_2 FROM policy_measures
), scopes AS (
    SELECT rid, id, translate(hs_scope_1, '‒–—―', '----') AS sc FROM measures
    UNION ALL
    SELECT rid, id, translate(hs_scope_2, '‒–—―', '----') FROM measures
), live AS (
    SELECT rid, id, sc, lower(trim(regexp_replace(sc, '\s+', ' ', 'g'))) IN ('all', 'all products', 'all tariff lines') AS wild,
           CASE WHEN regexp_matches(sc, '^\s*hs6\s*:') THEN 'hs6' ELSE 'hts8' END AS level,
           regexp_replace(sc, '^\s*hs[68]\s*:', '') AS body
    FROM scopes WHERE sc IS NOT NULL AND trim(sc) <> ''
), items AS (
    SELECT rid, id, level, trim(unnest(regexp_split_to_array(body, '[,;]'))) AS item FROM live WHERE NOT wild
), parsed AS (
    SELECT rid, id, level, item, contains(item, '-') AS is_range,
           regexp_extract(item, '^[0-9]+') AS lo, regexp_extract(item, '[0-9]+$') AS hi
    FROM items
), codes AS (
    SELECT id, level, regexp_replace(item, '[^0-9]', '', 'g') AS code FROM parsed WHERE NOT is_range
    UNION ALL
    SELECT id, level, lpad(CAST(unnest(CASE WHEN CAST(lo AS BIGINT) <= CAST(hi AS BIGINT)
                                            THEN generate_series(CAST(lo AS BIGINT), CAST(hi AS BIGINT))
                                            ELSE generate_series(CAST(lo AS BIGINT), CAST(hi AS BIGINT), -1) END) AS VARCHAR),
                       CAST(length(lo) AS INTEGER), '0')
    FROM parsed WHERE is_range AND lo <> '' AND hi <> '' AND length(lo) = length(hi)
)
SELECT DISTINCT id, level, code FROM codes WHERE code <> ''
UNION
SELECT DISTINCT id, 'ALL', CAST(NULL AS VARCHAR) FROM live WHERE wild
