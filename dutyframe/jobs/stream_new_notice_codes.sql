-- Each cited code with its first citing notice and the number of citing notices.

WITH found AS (
    SELECT doc_id, published, unnest(regexp_extract_all(regexp_replace(text, '([^0-9])', '\1\1', 'g'), '(?:^|[^0-9])([0-9]{4}\.\.[0-9]{2}\.\.[0-9]{2})(?:[^0-9]|$)', 1)) AS dotted FROM notice_texts
), codes AS (
    SELECT DISTINCT doc_id, published, replace(dotted, '.', '') AS hts8 FROM found
    WHERE NOT starts_with(replace(dotted, '.', ''), '99')
)
SELECT hts8, arg_min(doc_id, (published, doc_id)) AS first_doc_id, min(published) AS first_published,
       count(DISTINCT doc_id) AS n_docs
FROM codes GROUP BY hts8
