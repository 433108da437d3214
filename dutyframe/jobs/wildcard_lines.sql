-- Every HTS8 line of each quarter's vintage for measures covering all products.

WITH m AS (
    SELECT DISTINCT id, CASE WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS sd, CASE WHEN regexp_full_match(end_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END AS ed FROM policy_measures WHERE lower(trim(regexp_replace(hs_scope_1, '\s+', ' ', 'g'))) IN ('all', 'all products', 'all tariff lines') OR lower(trim(regexp_replace(hs_scope_2, '\s+', ' ', 'g'))) IN ('all', 'all products', 'all tariff lines')
), spans AS (
    SELECT id, sd, ed, CASE WHEN ed IS NULL OR ed > DATE '2025-07-01' THEN DATE '2025-07-01' ELSE ed END AS e
    FROM m WHERE sd IS NOT NULL
), quarters AS (
    SELECT id, sd, ed, e, CAST(unnest(generate_series(CAST(date_trunc('quarter', sd) AS TIMESTAMP), CAST(e AS TIMESTAMP) - INTERVAL 1 DAY, INTERVAL 3 MONTH)) AS DATE) AS quarter FROM spans WHERE sd < e
), tree AS (
    SELECT DISTINCT vintage, CASE WHEN regexp_replace(hts8, '[^0-9]', '', 'g') <> '' THEN lpad(left(regexp_replace(hts8, '[^0-9]', '', 'g'), 8), 8, '0') END AS hts8 FROM code_tree
)
SELECT DISTINCT q.id, q.quarter, t.hts8
FROM quarters q JOIN tree t
  ON t.vintage = CASE WHEN q.quarter < DATE '2017-01-01' THEN 'HS2012' WHEN q.quarter < DATE '2022-01-01' THEN 'HS2017' ELSE 'HS2022' END
WHERE t.hts8 IS NOT NULL
