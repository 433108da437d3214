-- Measure rows with a bad scope range, an impossible revision, no start date or an unparsable rate.

WITH measures AS (
    SELECT row_number() OVER () AS rid, * FROM policy_measures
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
), bad_ranges AS (
    SELECT DISTINCT rid FROM parsed WHERE is_range AND lo <> '' AND hi <> '' AND length(lo) <> length(hi)
), flags AS (
    SELECT m.id, m.start_date AS start_text,
           m.rid IN (SELECT rid FROM bad_ranges) AS bad_range,
           coalesce(trim(m.hs_revision) <> '' AND upper(trim(m.hs_revision)) <> 'HS2022'
                    AND CASE WHEN regexp_full_match(m.start_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(m.start_date, '%Y-%m-%d') AS DATE) END >= DATE '2022-01-01', false) AS bad_revision,
           CASE WHEN regexp_full_match(m.start_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(m.start_date, '%Y-%m-%d') AS DATE) END IS NULL AS no_start,
           NOT coalesce(regexp_full_match(trim(m.rate_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) AS bad_rate
    FROM measures m
)
SELECT * FROM flags WHERE bad_range OR bad_revision OR no_start OR bad_rate
