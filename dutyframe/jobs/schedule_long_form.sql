-- Yearly schedules reshaped to one row per line, validity interval and rate regime.

SELECT schedule_year, lpad(hts8, 8, '0') AS hts8, CAST(try_strptime(regexp_extract(begin_effect_date, '^\s*(\d{1,2}/\d{1,2}/\d{4})(\s|$)', 1), '%m/%d/%Y') AS DATE) AS begin_date, CAST(try_strptime(regexp_extract(end_effective_date, '^\s*(\d{1,2}/\d{1,2}/\d{4})(\s|$)', 1), '%m/%d/%Y') AS DATE) AS end_date, quantity_1_code, quantity_2_code,
       'mfn' AS regime, CAST(NULL AS VARCHAR) AS indicator,
       trim(mfn_rate_type_code) AS rate_type_code, mfn_ad_val_rate AS ad_val, mfn_specific_rate AS specific, mfn_other_rate AS other
FROM tariff_schedule WHERE mfn_rate_type_code IS NOT NULL
UNION ALL
SELECT schedule_year, lpad(hts8, 8, '0') AS hts8, CAST(try_strptime(regexp_extract(begin_effect_date, '^\s*(\d{1,2}/\d{1,2}/\d{4})(\s|$)', 1), '%m/%d/%Y') AS DATE) AS begin_date, CAST(try_strptime(regexp_extract(end_effective_date, '^\s*(\d{1,2}/\d{1,2}/\d{4})(\s|$)', 1), '%m/%d/%Y') AS DATE) AS end_date, quantity_1_code, quantity_2_code,
       'col2' AS regime, CAST(NULL AS VARCHAR) AS indicator,
       trim(col2_rate_type_code) AS rate_type_code, col2_ad_val_rate AS ad_val, col2_specific_rate AS specific, col2_other_rate AS other
FROM tariff_schedule WHERE col2_rate_type_code IS NOT NULL
UNION ALL
SELECT schedule_year, lpad(hts8, 8, '0') AS hts8, CAST(try_strptime(regexp_extract(begin_effect_date, '^\s*(\d{1,2}/\d{1,2}/\d{4})(\s|$)', 1), '%m/%d/%Y') AS DATE) AS begin_date, CAST(try_strptime(regexp_extract(end_effective_date, '^\s*(\d{1,2}/\d{1,2}/\d{4})(\s|$)', 1), '%m/%d/%Y') AS DATE) AS end_date, quantity_1_code, quantity_2_code,
       'tka' AS regime, tka_indicator AS indicator,
       trim(tka_rate_type_code) AS rate_type_code, tka_ad_val_rate AS ad_val, tka_specific_rate AS specific, tka_other_rate AS other
FROM tariff_schedule WHERE tka_rate_type_code IS NOT NULL
UNION ALL
SELECT schedule_year, lpad(hts8, 8, '0') AS hts8, CAST(try_strptime(regexp_extract(begin_effect_date, '^\s*(\d{1,2}/\d{1,2}/\d{4})(\s|$)', 1), '%m/%d/%Y') AS DATE) AS begin_date, CAST(try_strptime(regexp_extract(end_effective_date, '^\s*(\d{1,2}/\d{1,2}/\d{4})(\s|$)', 1), '%m/%d/%Y') AS DATE) AS end_date, quantity_1_code, quantity_2_code,
       'pla' AS regime, pla_indicator AS indicator,
       trim(pla_rate_type_code) AS rate_type_code, pla_ad_val_rate AS ad_val, pla_specific_rate AS specific, pla_other_rate AS other
FROM tariff_schedule WHERE pla_rate_type_code IS NOT NULL
UNION ALL
SELECT schedule_year, lpad(hts8, 8, '0') AS hts8, CAST(try_strptime(regexp_extract(begin_effect_date, '^\s*(\d{1,2}/\d{1,2}/\d{4})(\s|$)', 1), '%m/%d/%Y') AS DATE) AS begin_date, CAST(try_strptime(regexp_extract(end_effective_date, '^\s*(\d{1,2}/\d{1,2}/\d{4})(\s|$)', 1), '%m/%d/%Y') AS DATE) AS end_date, quantity_1_code, quantity_2_code,
       'rbx' AS regime, rbx_ind AS indicator,
       trim(rbx_rate_type_code) AS rate_type_code, rbx_ad_val_rate AS ad_val, rbx_specific_rate AS specific, rbx_other_rate AS other
FROM tariff_schedule WHERE rbx_rate_type_code IS NOT NULL
