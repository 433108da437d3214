-- Measure partner names resolved to ISO3 codes by case- and space-insensitive name match.

WITH squeezed AS (
    SELECT id, trim(regexp_replace(partners, '\s+', ' ', 'g')) AS ps FROM policy_measures
), pieces AS (
    SELECT id, unnest(CASE WHEN ps IS NULL OR ps = '' THEN [NULL] ELSE regexp_split_to_array(ps, '\s*[,;]\s*') END) AS piece
    FROM squeezed
), names AS (
    SELECT DISTINCT id, CASE WHEN trim(regexp_replace(piece, '\s+', ' ', 'g')) <> '' THEN trim(regexp_replace(piece, '\s+', ' ', 'g')) END AS partner FROM pieces
), dim AS (
    SELECT DISTINCT lower(trim(regexp_replace(i_name, '\s+', ' ', 'g'))) AS k, i_iso3 FROM partner_countries WHERE i_iso3 IS NOT NULL
)
SELECT n.id, n.partner, d.i_iso3
FROM names n LEFT JOIN dim d ON lower(n.partner) = d.k
WHERE n.partner IS NOT NULL
