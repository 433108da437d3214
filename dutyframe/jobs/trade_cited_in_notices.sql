-- Import value on lines cited by notices published by each year end, against the year's total.

WITH found AS (
    SELECT doc_id, published, unnest(regexp_extract_all(regexp_replace(text, '([^0-9])', '\1\1', 'g'), '(?:^|[^0-9])([0-9]{4}\.\.[0-9]{2}\.\.[0-9]{2})(?:[^0-9]|$)', 1)) AS dotted FROM notice_texts
), codes AS (
    SELECT DISTINCT doc_id, published, replace(dotted, '.', '') AS hts8 FROM found
    WHERE NOT starts_with(replace(dotted, '.', ''), '99')
), first_cited AS (
    SELECT hts8, min(published) AS first_published FROM codes GROUP BY hts8
), once AS (
    SELECT DISTINCT record_id, year, commodity, gen_val_yr FROM import_records
), rows AS (
    SELECT year, left(lpad(CAST(CAST(floor(commodity) AS BIGINT) AS VARCHAR), 10, '0'), 8) AS hts8, gen_val_yr AS v FROM once
), per_year AS (
    SELECT r.year, coalesce(sum(r.v), 0.0) AS total_value,
           coalesce(sum(CASE WHEN f.first_published <= make_date(r.year, 12, 31) THEN r.v END), 0.0) AS cited_value
    FROM rows r LEFT JOIN first_cited f ON r.hts8 = f.hts8
    GROUP BY r.year
)
SELECT year, total_value, cited_value, CASE WHEN total_value <> 0 THEN cited_value / total_value END AS share
FROM per_year
