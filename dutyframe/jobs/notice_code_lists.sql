-- Cited HTS8 codes of each notice as a sorted scope string.

WITH found AS (
    SELECT doc_id, published, unnest(regexp_extract_all(regexp_replace(text, '([^0-9])', '\1\1', 'g'), '(?:^|[^0-9])([0-9]{4}\.\.[0-9]{2}\.\.[0-9]{2})(?:[^0-9]|$)', 1)) AS dotted FROM notice_texts
), codes AS (
    SELECT DISTINCT doc_id, published, replace(dotted, '.', '') AS hts8 FROM found
    WHERE NOT starts_with(replace(dotted, '.', ''), '99')
)
SELECT doc_id, count(*) AS n_codes, 'hs8: ' || string_agg(hts8, ', ' ORDER BY hts8) AS scope
FROM codes GROUP BY doc_id
