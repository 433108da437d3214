-- Tariff interventions open to all firms, without excluded titles, not removed within a day.

SELECT intervention_id, state_act_id, state_act_title, eligible_firm, date_implemented, date_removed,
       CAST(date_diff('day', date_implemented, date_removed) AS INTEGER) AS duration, source_file
FROM trade_interventions
WHERE eligible_firm = 'all' AND state_act_title IS NOT NULL AND NOT (contains(state_act_title, 'Reclassification') OR contains(state_act_title, 'GSP') OR contains(state_act_title, 'Generalized System of Preferences') OR contains(state_act_title, 'Import tariff changes in') OR contains(state_act_title, 'Termination of trade preferences for India and Turkiye') OR contains(state_act_title, 'Government to suspend import duties on baby formula') OR contains(state_act_title, 'The U.S. Administration supports revocation of the Most-Favoured-Nation tariff treatment for Russia'))
      AND (date_removed IS NULL OR date_implemented IS NULL OR date_diff('day', date_implemented, date_removed) >= 1)
