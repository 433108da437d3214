-- For each cited code, the first notice citing it in (published, doc_id) order.

WITH found AS (
    SELECT doc_id, published, unnest(regexp_extract_all(regexp_replace(text, '([^0-9])', '\1\1', 'g'), '(?:^|[^0-9])([0-9]{4}\.\.[0-9]{2}\.\.[0-9]{2})(?:[^0-9]|$)', 1)) AS dotted FROM notice_texts
), codes AS (
    SELECT DISTINCT doc_id, published, replace(dotted, '.', '') AS hts8 FROM found
    WHERE NOT starts_with(replace(dotted, '.', ''), '99')
), ranked AS (
    SELECT doc_id, published, hts8, row_number() OVER (PARTITION BY hts8 ORDER BY published, doc_id) AS rk FROM codes
)
SELECT doc_id, published, hts8 FROM ranked WHERE rk = 1
