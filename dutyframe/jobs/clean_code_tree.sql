-- Distinct HS6 to HTS8 links per vintage with zero-padded digit codes.

SELECT DISTINCT vintage, CASE WHEN regexp_replace(hs6, '[^0-9]', '', 'g') <> '' THEN lpad(left(regexp_replace(hs6, '[^0-9]', '', 'g'), 6), 6, '0') END AS hs6, CASE WHEN regexp_replace(hts8, '[^0-9]', '', 'g') <> '' THEN lpad(left(regexp_replace(hts8, '[^0-9]', '', 'g'), 8), 8, '0') END AS hts8 FROM code_tree
