-- Typed hand-coded measures: normalised case, parsed dates and numbers, bad values as nulls.

SELECT id, partners, CASE WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS start_date, CASE WHEN regexp_full_match(end_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END AS end_date,
       lower(trim(program)) AS program, lower(trim(effect)) AS effect, lower(trim(rate_type)) AS rate_type,
       CASE WHEN regexp_full_match(trim(rate_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(rate_value) AS DOUBLE) END AS rate_value,
       CASE WHEN trim(hs_revision) <> '' THEN upper(trim(hs_revision)) END AS hs_revision,
       hs_scope_1, hs_scope_2
FROM policy_measures
