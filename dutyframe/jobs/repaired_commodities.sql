-- One row per distinct commodity: ten-digit text, its HTS8 and HS6 parents, distinct records.

WITH per AS (
    SELECT commodity, count(DISTINCT record_id) AS n_records
    FROM import_records
    GROUP BY commodity
), coded AS (
    SELECT commodity, lpad(CAST(CAST(floor(commodity) AS BIGINT) AS VARCHAR), 10, '0') AS hts10, n_records FROM per
)
SELECT commodity, hts10, left(hts10, 8) AS hts8, left(hts10, 6) AS hs6, n_records
FROM coded
