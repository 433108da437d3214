-- For partner names that no table knows, the three partners with the nearest spellings.

WITH names AS (
    SELECT DISTINCT id, lower(trim(unnest(regexp_split_to_array(regexp_replace(partners, '\s+', ' ', 'g'), '[,;]')))) AS name FROM policy_measures
), official AS (
    SELECT DISTINCT lower(trim(regexp_replace(i_name, '\s+', ' ', 'g'))) AS spelling, i_iso3 FROM partner_countries WHERE i_iso3 IS NOT NULL
), other AS (
    SELECT DISTINCT lower(trim(regexp_replace(alias, '\s+', ' ', 'g'))) AS spelling, i_iso3 FROM partner_aliases
), unknown AS (
    SELECT name, count(DISTINCT id) AS n_measures FROM names
    WHERE name <> '' AND name NOT IN (SELECT spelling FROM official) AND name NOT IN (SELECT spelling FROM other WHERE i_iso3 IS NOT NULL) GROUP BY name
), spellings AS (
    SELECT spelling, i_iso3 FROM official UNION SELECT spelling, i_iso3 FROM other WHERE i_iso3 IN (SELECT i_iso3 FROM official)
), nearest AS (
    SELECT name, n_measures, i_iso3, min(levenshtein(name, spelling)) AS distance FROM unknown CROSS JOIN spellings GROUP BY ALL
)
SELECT name, CAST(row_number() OVER (PARTITION BY name ORDER BY distance, i_iso3) AS INTEGER) AS rank, i_iso3, CAST(distance AS INTEGER) AS distance, n_measures
FROM nearest QUALIFY rank <= 3
