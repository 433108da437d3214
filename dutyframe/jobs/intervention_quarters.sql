-- Interventions open to all firms in force per jurisdiction and quarter, weighted by quarter coverage.

WITH rows AS (
    SELECT intervention_id, implementing_jurisdictions, date_implemented, date_removed
    FROM trade_interventions WHERE eligible_firm = 'all'
), per AS (
    SELECT intervention_id, min(date_implemented) AS imp,
           CASE WHEN count(date_removed) < count(*) THEN NULL ELSE max(date_removed) END AS removed
    FROM rows GROUP BY intervention_id
), spans AS (
    SELECT intervention_id, imp,
           CASE WHEN removed IS NULL OR removed > DATE '2025-07-01' THEN DATE '2025-07-01' ELSE removed END AS e
    FROM per WHERE imp IS NOT NULL
), quarters AS (
    SELECT intervention_id, imp, e, CAST(unnest(generate_series(CAST(date_trunc('quarter', imp) AS TIMESTAMP), CAST(e AS TIMESTAMP) - INTERVAL 1 DAY, INTERVAL 3 MONTH)) AS DATE) AS quarter FROM spans WHERE imp < e
), juris AS (
    SELECT DISTINCT intervention_id, implementing_jurisdictions FROM rows
)
SELECT j.implementing_jurisdictions, q.quarter, count(DISTINCT q.intervention_id) AS n_interventions,
       sum(date_diff('day', greatest(q.imp, q.quarter), least(q.e, CAST(q.quarter + INTERVAL 3 MONTH AS DATE)))
           / date_diff('day', q.quarter, CAST(q.quarter + INTERVAL 3 MONTH AS DATE))) AS coverage
FROM quarters q JOIN juris j ON q.intervention_id = j.intervention_id
GROUP BY 1, 2
