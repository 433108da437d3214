-- Declared, anchor and start-date vintage of each measure row, and revision conflicts.

WITH m AS (
    SELECT id, CASE WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS start_date,
           CASE WHEN trim(hs_revision) <> '' THEN upper(trim(hs_revision)) END AS declared
    FROM policy_measures
), v AS (
    SELECT id, start_date, declared,
           coalesce(declared, CASE WHEN start_date >= DATE '2022-01-01' THEN 'HS2022' ELSE 'HS2017' END) AS anchor_vintage,
           CASE WHEN start_date IS NULL THEN NULL WHEN start_date < DATE '2017-01-01' THEN 'HS2012'
                WHEN start_date < DATE '2022-01-01' THEN 'HS2017' ELSE 'HS2022' END AS start_vintage
    FROM m
)
SELECT id, start_date, declared, anchor_vintage, start_vintage,
       coalesce(start_date >= DATE '2022-01-01' AND anchor_vintage <> 'HS2022', false) AS conflict
FROM v
