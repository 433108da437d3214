-- MFN and column-2 ad valorem equivalents of every schedule row, stand-in unit values 10 and 20.

SELECT schedule_year, lpad(hts8, 8, '0') AS hts8, begin_effect_date, CASE trim(mfn_rate_type_code) WHEN '0' THEN 0.0 WHEN '1' THEN mfn_specific_rate / 10.0 WHEN '2' THEN mfn_specific_rate / 20.0 WHEN '3' THEN mfn_specific_rate / 10.0 + mfn_other_rate / 20.0 WHEN '4' THEN mfn_specific_rate / 10.0 + mfn_ad_val_rate WHEN '5' THEN mfn_specific_rate / 20.0 + mfn_ad_val_rate WHEN '6' THEN mfn_specific_rate / 10.0 + mfn_other_rate / 20.0 + mfn_ad_val_rate WHEN '7' THEN mfn_ad_val_rate END AS mfn_ave, CASE trim(col2_rate_type_code) WHEN '0' THEN 0.0 WHEN '1' THEN col2_specific_rate / 10.0 WHEN '2' THEN col2_specific_rate / 20.0 WHEN '3' THEN col2_specific_rate / 10.0 + col2_other_rate / 20.0 WHEN '4' THEN col2_specific_rate / 10.0 + col2_ad_val_rate WHEN '5' THEN col2_specific_rate / 20.0 + col2_ad_val_rate WHEN '6' THEN col2_specific_rate / 10.0 + col2_other_rate / 20.0 + col2_ad_val_rate WHEN '7' THEN col2_ad_val_rate END AS col2_ave
FROM tariff_schedule
