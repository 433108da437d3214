-- Clean partner table with a tidy name and a lower-case matching key.

SELECT cty_code, trim(regexp_replace(i_name, '\s+', ' ', 'g')) AS i_name, i_iso3, lower(trim(regexp_replace(i_name, '\s+', ' ', 'g'))) AS name_key
FROM partner_countries WHERE i_iso3 IS NOT NULL
