-- Best preference rate per line and member partner on 2020-01-01.

WITH snap AS (
    SELECT lpad(hts8, 8, '0') AS hts8, mfn_rate_type_code, mfn_ad_val_rate, mfn_specific_rate, mfn_other_rate, col2_rate_type_code, col2_ad_val_rate, col2_specific_rate, col2_other_rate, tka_rate_type_code, tka_ad_val_rate, tka_specific_rate, tka_other_rate, pla_rate_type_code, pla_ad_val_rate, pla_specific_rate, pla_other_rate, rbx_rate_type_code, rbx_ad_val_rate, rbx_specific_rate, rbx_other_rate, gsx_indicator, tka_indicator, mza_ind, pla_indicator, rbx_ind
    FROM tariff_schedule
    WHERE schedule_year = 2020 AND CAST(try_strptime(regexp_extract(begin_effect_date, '^\s*(\d{1,2}/\d{1,2}/\d{4})(\s|$)', 1), '%m/%d/%Y') AS DATE) <= DATE '2020-01-01' AND CAST(try_strptime(regexp_extract(end_effective_date, '^\s*(\d{1,2}/\d{1,2}/\d{4})(\s|$)', 1), '%m/%d/%Y') AS DATE) > DATE '2020-01-01'
), scheme_rates AS (
    SELECT hts8, gsx_indicator AS indicator, 0.0 AS rate FROM snap WHERE gsx_indicator IS NOT NULL
    UNION ALL
    SELECT hts8, tka_indicator AS indicator, CASE trim(tka_rate_type_code) WHEN '0' THEN 0.0 WHEN '1' THEN tka_specific_rate / 10.0 WHEN '2' THEN tka_specific_rate / 20.0 WHEN '3' THEN tka_specific_rate / 10.0 + tka_other_rate / 20.0 WHEN '4' THEN tka_specific_rate / 10.0 + tka_ad_val_rate WHEN '5' THEN tka_specific_rate / 20.0 + tka_ad_val_rate WHEN '6' THEN tka_specific_rate / 10.0 + tka_other_rate / 20.0 + tka_ad_val_rate WHEN '7' THEN tka_ad_val_rate END AS rate FROM snap WHERE tka_indicator IS NOT NULL
    UNION ALL
    SELECT hts8, mza_ind AS indicator, 0.0 AS rate FROM snap WHERE mza_ind IS NOT NULL
    UNION ALL
    SELECT hts8, pla_indicator AS indicator, CASE trim(pla_rate_type_code) WHEN '0' THEN 0.0 WHEN '1' THEN pla_specific_rate / 10.0 WHEN '2' THEN pla_specific_rate / 20.0 WHEN '3' THEN pla_specific_rate / 10.0 + pla_other_rate / 20.0 WHEN '4' THEN pla_specific_rate / 10.0 + pla_ad_val_rate WHEN '5' THEN pla_specific_rate / 20.0 + pla_ad_val_rate WHEN '6' THEN pla_specific_rate / 10.0 + pla_other_rate / 20.0 + pla_ad_val_rate WHEN '7' THEN pla_ad_val_rate END AS rate FROM snap WHERE pla_indicator IS NOT NULL
    UNION ALL
    SELECT hts8, rbx_ind AS indicator, CASE trim(rbx_rate_type_code) WHEN '0' THEN 0.0 WHEN '1' THEN rbx_specific_rate / 10.0 WHEN '2' THEN rbx_specific_rate / 20.0 WHEN '3' THEN rbx_specific_rate / 10.0 + rbx_other_rate / 20.0 WHEN '4' THEN rbx_specific_rate / 10.0 + rbx_ad_val_rate WHEN '5' THEN rbx_specific_rate / 20.0 + rbx_ad_val_rate WHEN '6' THEN rbx_specific_rate / 10.0 + rbx_other_rate / 20.0 + rbx_ad_val_rate WHEN '7' THEN rbx_ad_val_rate END AS rate FROM snap WHERE rbx_ind IS NOT NULL
), members AS (
    SELECT DISTINCT indicator, i_iso3 FROM scheme_members
), prefs AS (
    SELECT s.hts8, m.i_iso3, min(s.rate) AS pref_ave
    FROM scheme_rates s JOIN members m ON s.indicator = m.indicator
    WHERE s.rate IS NOT NULL
    GROUP BY 1, 2
)
SELECT hts8, i_iso3, pref_ave FROM prefs
