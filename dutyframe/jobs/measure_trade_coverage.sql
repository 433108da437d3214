-- Import value that each measure hits in the calendar year before it starts, and partner names nobody knows.

WITH typed AS (
    SELECT DISTINCT id, partners, hs_scope_1, hs_scope_2, CASE WHEN trim(hs_revision) <> '' THEN upper(trim(hs_revision)) END AS declared,
           CASE WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS sd
    FROM policy_measures
), m AS MATERIALIZED (
    SELECT row_number() OVER () AS rid, *, CAST(year(sd) - 1 AS INTEGER) AS base_year,
           CASE WHEN year(sd) - 1 < 2017 THEN 'HS2012' WHEN year(sd) - 1 < 2022 THEN 'HS2017' ELSE 'HS2022' END AS vintage,
           coalesce(declared, CASE WHEN sd >= DATE '2022-01-01' THEN 'HS2022' ELSE 'HS2017' END) AS anchor
    FROM typed WHERE sd IS NOT NULL
), tree AS MATERIALIZED (
    SELECT DISTINCT vintage, lpad(left(regexp_replace(hs6, '[^0-9]', '', 'g'), 6), 6, '0') AS hs6,
           lpad(left(regexp_replace(hts8, '[^0-9]', '', 'g'), 8), 8, '0') AS hts8 FROM code_tree
), link AS (
    SELECT from_vintage AS v, lpad(left(regexp_replace(hs6_from, '[^0-9]', '', 'g'), 6), 6, '0') AS c,
           to_vintage AS w, lpad(left(regexp_replace(hs6_to, '[^0-9]', '', 'g'), 6), 6, '0') AS d FROM vintage_concordance
), both_ways AS (
    SELECT v, c, w, d FROM link UNION SELECT w, d, v, c FROM link
), paths AS MATERIALIZED (
    SELECT v, c, w, d FROM both_ways
    UNION SELECT a.v, a.c, b.w, b.d FROM both_ways a JOIN both_ways b ON a.w = b.v AND a.d = b.c WHERE a.v <> b.w
), scopes AS (
    SELECT rid, anchor, vintage, translate(hs_scope_1, '‒–—―', '----') AS sc FROM m
    UNION ALL SELECT rid, anchor, vintage, translate(hs_scope_2, '‒–—―', '----') FROM m
), live AS (
    SELECT rid, anchor, vintage, lower(trim(regexp_replace(sc, '\s+', ' ', 'g'))) IN ('all', 'all products', 'all tariff lines') AS wild,
           regexp_matches(sc, '^\s*hs6\s*:') AS six, regexp_replace(sc, '^\s*hs[68]\s*:', '') AS body
    FROM scopes WHERE sc IS NOT NULL AND trim(sc) <> ''
), items AS (
    SELECT rid, anchor, vintage, six, trim(unnest(regexp_split_to_array(body, '[,;]'))) AS item FROM live WHERE NOT wild
), ends AS (
    SELECT *, regexp_extract(item, '^[0-9]+') AS lo, regexp_extract(item, '[0-9]+$') AS hi FROM items
), codes AS (
    SELECT rid, anchor, vintage, six, regexp_replace(item, '[^0-9]', '', 'g') AS code FROM ends WHERE NOT contains(item, '-')
    UNION ALL
    SELECT rid, anchor, vintage, six, lpad(CAST(unnest(generate_series(least(CAST(lo AS BIGINT), CAST(hi AS BIGINT)), greatest(CAST(lo AS BIGINT), CAST(hi AS BIGINT)))) AS VARCHAR), CAST(length(lo) AS INTEGER), '0')
    FROM ends WHERE contains(item, '-') AND lo <> '' AND hi <> '' AND length(lo) = length(hi)
), fixed AS MATERIALIZED (
    SELECT DISTINCT rid, anchor, vintage, six, lpad(left(code, CASE WHEN six THEN 6 ELSE 8 END), CASE WHEN six THEN 6 ELSE 8 END, '0') AS code
    FROM codes WHERE code <> ''
), moved AS MATERIALIZED (
    SELECT DISTINCT f.rid, p.w, p.d FROM fixed f JOIN paths p ON p.v = f.anchor AND p.c = left(f.code, 6) WHERE p.w = f.vintage
), lines AS MATERIALIZED (
    SELECT f.rid, t.hts8 FROM fixed f JOIN tree t ON t.vintage = f.vintage AND t.hts8 = f.code WHERE NOT six AND f.anchor = f.vintage
    UNION SELECT f.rid, t.hts8 FROM fixed f JOIN tree t ON t.vintage = f.vintage AND t.hs6 = f.code WHERE six AND f.anchor = f.vintage
    UNION SELECT v.rid, t.hts8 FROM moved v JOIN tree t ON t.vintage = v.w AND t.hs6 = v.d
    UNION SELECT l.rid, t.hts8 FROM live l JOIN tree t ON t.vintage = l.vintage WHERE l.wild
), official AS (
    SELECT DISTINCT lower(trim(regexp_replace(i_name, '\s+', ' ', 'g'))) AS name, i_iso3 FROM partner_countries WHERE i_iso3 IS NOT NULL
), known AS (
    SELECT name, i_iso3 FROM official
    UNION SELECT lower(trim(regexp_replace(alias, '\s+', ' ', 'g'))), i_iso3 FROM partner_aliases
    WHERE lower(trim(regexp_replace(alias, '\s+', ' ', 'g'))) NOT IN (SELECT name FROM official)
), names AS (
    SELECT rid, id, base_year, lower(trim(unnest(regexp_split_to_array(regexp_replace(partners, '\s+', ' ', 'g'), '[,;]')))) AS name FROM m
), held AS MATERIALIZED (
    SELECT rid, id, base_year, name, i_iso3 FROM names LEFT JOIN known USING (name) WHERE name <> ''
), records AS (
    SELECT DISTINCT record_id, year, cty_code, gen_val_yr, left(lpad(CAST(CAST(floor(commodity) AS BIGINT) AS VARCHAR), 10, '0'), 8) AS hts8 FROM import_records
), trade AS (
    SELECT year, i_iso3, hts8, sum(gen_val_yr) AS value FROM records JOIN partner_countries USING (cty_code) WHERE i_iso3 IS NOT NULL GROUP BY ALL
), hit AS (
    SELECT DISTINCT h.id, h.base_year, h.i_iso3, l.hts8 FROM held h JOIN lines l USING (rid) WHERE h.i_iso3 IS NOT NULL
), sums AS (
    SELECT h.id, h.base_year, sum(t.value) AS value FROM hit h JOIN trade t ON t.year = h.base_year AND t.i_iso3 = h.i_iso3 AND t.hts8 = h.hts8 GROUP BY ALL
), unknown AS (
    SELECT id, base_year, count(DISTINCT name) AS n FROM held WHERE i_iso3 IS NULL GROUP BY ALL
)
SELECT a.id, a.base_year, coalesce(s.value, 0) AS value, coalesce(u.n, 0) AS n_unresolved
FROM (SELECT DISTINCT id, base_year FROM m) a
LEFT JOIN sums s ON s.id = a.id AND s.base_year = a.base_year
LEFT JOIN unknown u ON u.id = a.id AND u.base_year = a.base_year
