-- Malformed product codes per checked column.

SELECT 'code_tree.hs6' AS checked_column,
       count(hs6) AS n_values,
           count(*) FILTER (WHERE length(hs6) < 6 AND regexp_full_match(hs6, '[0-9]+')) AS short,
           count(*) FILTER (WHERE regexp_matches(hs6, '[^0-9]')) AS separated,
           count(*) FILTER (WHERE starts_with(CASE WHEN regexp_replace(hs6, '[^0-9]', '', 'g') <> '' THEN lpad(left(regexp_replace(hs6, '[^0-9]', '', 'g'), 6), 6, '0') END, '00')) AS zero_chapter
FROM code_tree
UNION ALL
SELECT 'code_tree.hts8' AS checked_column,
       count(hts8) AS n_values,
           count(*) FILTER (WHERE length(hts8) < 8 AND regexp_full_match(hts8, '[0-9]+')) AS short,
           count(*) FILTER (WHERE regexp_matches(hts8, '[^0-9]')) AS separated,
           count(*) FILTER (WHERE starts_with(CASE WHEN regexp_replace(hts8, '[^0-9]', '', 'g') <> '' THEN lpad(left(regexp_replace(hts8, '[^0-9]', '', 'g'), 8), 8, '0') END, '00')) AS zero_chapter
FROM code_tree
UNION ALL
SELECT 'vintage_concordance.hs6_from' AS checked_column,
       count(hs6_from) AS n_values,
           count(*) FILTER (WHERE length(hs6_from) < 6 AND regexp_full_match(hs6_from, '[0-9]+')) AS short,
           count(*) FILTER (WHERE regexp_matches(hs6_from, '[^0-9]')) AS separated,
           count(*) FILTER (WHERE starts_with(CASE WHEN regexp_replace(hs6_from, '[^0-9]', '', 'g') <> '' THEN lpad(left(regexp_replace(hs6_from, '[^0-9]', '', 'g'), 6), 6, '0') END, '00')) AS zero_chapter
FROM vintage_concordance
UNION ALL
SELECT 'vintage_concordance.hs6_to' AS checked_column,
       count(hs6_to) AS n_values,
           count(*) FILTER (WHERE length(hs6_to) < 6 AND regexp_full_match(hs6_to, '[0-9]+')) AS short,
           count(*) FILTER (WHERE regexp_matches(hs6_to, '[^0-9]')) AS separated,
           count(*) FILTER (WHERE starts_with(CASE WHEN regexp_replace(hs6_to, '[^0-9]', '', 'g') <> '' THEN lpad(left(regexp_replace(hs6_to, '[^0-9]', '', 'g'), 6), 6, '0') END, '00')) AS zero_chapter
FROM vintage_concordance
UNION ALL
SELECT 'tariff_schedule.hts8' AS checked_column,
       count(hts8) AS n_values,
           count(*) FILTER (WHERE length(hts8) < 8 AND regexp_full_match(hts8, '[0-9]+')) AS short,
           count(*) FILTER (WHERE regexp_matches(hts8, '[^0-9]')) AS separated,
           count(*) FILTER (WHERE starts_with(CASE WHEN regexp_replace(hts8, '[^0-9]', '', 'g') <> '' THEN lpad(left(regexp_replace(hts8, '[^0-9]', '', 'g'), 8), 8, '0') END, '00')) AS zero_chapter
FROM tariff_schedule
