-- Lines with a known MFN rate on 2020-01-01 crossed with every partner.

WITH lines AS (
    SELECT DISTINCT lpad(hts8, 8, '0') AS hts8, CASE trim(mfn_rate_type_code) WHEN '0' THEN 0.0 WHEN '1' THEN mfn_specific_rate / 10.0 WHEN '2' THEN mfn_specific_rate / 20.0 WHEN '3' THEN mfn_specific_rate / 10.0 + mfn_other_rate / 20.0 WHEN '4' THEN mfn_specific_rate / 10.0 + mfn_ad_val_rate WHEN '5' THEN mfn_specific_rate / 20.0 + mfn_ad_val_rate WHEN '6' THEN mfn_specific_rate / 10.0 + mfn_other_rate / 20.0 + mfn_ad_val_rate WHEN '7' THEN mfn_ad_val_rate END AS mfn_ave
    FROM tariff_schedule
    WHERE schedule_year = 2020 AND CAST(try_strptime(regexp_extract(begin_effect_date, '^\s*(\d{1,2}/\d{1,2}/\d{4})(\s|$)', 1), '%m/%d/%Y') AS DATE) <= DATE '2020-01-01' AND CAST(try_strptime(regexp_extract(end_effective_date, '^\s*(\d{1,2}/\d{1,2}/\d{4})(\s|$)', 1), '%m/%d/%Y') AS DATE) > DATE '2020-01-01'
      AND left(lpad(hts8, 8, '0'), 2) <> '99'
), partners AS (
    SELECT DISTINCT i_iso3 FROM partner_countries WHERE i_iso3 IS NOT NULL
)
SELECT l.hts8, p.i_iso3, l.mfn_ave FROM lines l CROSS JOIN partners p WHERE l.mfn_ave IS NOT NULL
