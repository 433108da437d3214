-- One current screened row per intervention, the latest extract winning.

WITH passing AS (
    SELECT intervention_id, state_act_id, date_implemented, date_removed, source_file
    FROM trade_interventions
    WHERE eligible_firm = 'all' AND state_act_title IS NOT NULL AND NOT (contains(state_act_title, 'Reclassification') OR contains(state_act_title, 'Import tariff changes in'))
      AND (date_removed IS NULL OR date_implemented IS NULL OR date_diff('day', date_implemented, date_removed) >= 1)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY intervention_id ORDER BY source_file DESC) AS rk FROM passing
)
SELECT intervention_id, state_act_id, date_implemented, date_removed, source_file FROM ranked WHERE rk = 1
