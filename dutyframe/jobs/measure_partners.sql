-- One row per measure id and partner name in its partner list.

WITH squeezed AS (
    SELECT id, trim(regexp_replace(partners, '\s+', ' ', 'g')) AS ps FROM policy_measures
), pieces AS (
    SELECT id, unnest(CASE WHEN ps IS NULL OR ps = '' THEN [NULL] ELSE regexp_split_to_array(ps, '\s*[,;]\s*') END) AS piece
    FROM squeezed
), names AS (
    SELECT DISTINCT id, CASE WHEN trim(regexp_replace(piece, '\s+', ' ', 'g')) <> '' THEN trim(regexp_replace(piece, '\s+', ' ', 'g')) END AS partner FROM pieces
)
SELECT id, partner FROM names
