-- Per HS6 code listed among affected products: distinct interventions and first implementation.

WITH pieces AS (
    SELECT intervention_id, date_implemented, unnest(string_split(affected_products, ',')) AS piece
    FROM trade_interventions WHERE affected_products IS NOT NULL
), codes AS (
    SELECT intervention_id, date_implemented, regexp_replace(trim(piece), '[^0-9]', '', 'g') AS d FROM pieces
)
SELECT lpad(left(d, 6), 6, '0') AS hs6, count(DISTINCT intervention_id) AS n_interventions,
       min(date_implemented) AS first_implemented
FROM codes WHERE d <> ''
GROUP BY 1
