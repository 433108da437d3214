"""Every job by name, and how its result is laid out when written.

Jobs take ``(spark, root)`` where ``root`` holds the input tables as
``<name>.parquet`` and return a lazy DataFrame.  ``LAYOUT`` names the
partition columns of the written result (none for small tables).
"""

from __future__ import annotations

from dutyframe.jobs import concordance, imports, interventions, measures, notices, panels, reports, schedule, trade
from dutyframe.streaming import jobs as streams

JOBS = {
    "repaired_commodities": imports.repaired_commodities,
    "row_unit_values": imports.row_unit_values,
    "median_unit_values": imports.median_unit_values,
    "approx_median_unit_values": imports.approx_median_unit_values,
    "mean_annual_imports": imports.mean_annual_imports,
    "lines_per_hs6": imports.lines_per_hs6,
    "imports_by_partner_year": imports.imports_by_partner_year,
    "imports_in_hs2012": imports.imports_in_hs2012,
    "top_partners_by_imports": imports.top_partners_by_imports,
    "late_and_repeated_imports": imports.late_and_repeated_imports,
    "trade_cited_in_notices": imports.trade_cited_in_notices,
    "unit_values": imports.unit_values,
    "trade_weights": imports.trade_weights,
    "approx_partners_per_line": imports.approx_partners_per_line,
    "approx_value_quantiles": imports.approx_value_quantiles,
    "duty_estimate": imports.duty_estimate,
    "trade_split_shares": imports.trade_split_shares,
    "unit_value_windows": imports.unit_value_windows,
    "clean_import_records": streams.clean_import_records,
    "latest_import_records": imports.clean_import_records,
    "stream_import_totals": streams.stream_import_totals,
    "concordance_shares": concordance.concordance_shares,
    "correlation_share_audit": concordance.correlation_share_audit,
    "code_format_audit": concordance.code_format_audit,
    "clean_code_tree": concordance.clean_code_tree,
    "clean_concordance": concordance.clean_concordance,
    "vintage_families": concordance.vintage_families,
    "chain_vs_direct_links": concordance.chain_vs_direct_links,
    "hs6_mfn_rollup": schedule.hs6_mfn_rollup,
    "harmonized_hs6_mfn": schedule.harmonized_hs6_mfn,
    "weight_coverage": schedule.weight_coverage,
    "simple_weighted_correlation": schedule.simple_weighted_correlation,
    "stand_in_baseline": schedule.stand_in_baseline,
    "scheme_line_counts": schedule.scheme_line_counts,
    "schedule_long_form": schedule.schedule_long_form,
    "annual_mfn_means": schedule.annual_mfn_means,
    "yearly_mfn_changes": schedule.yearly_mfn_changes,
    "quarter_schedule": schedule.quarter_schedule,
    "ad_valorem_equivalents": schedule.ad_valorem_equivalents,
    "scheme_list": schedule.scheme_list,
    "preference_rates": schedule.preference_rates,
    "column2_rates": schedule.column2_rates,
    "mfn_partner_grid": schedule.mfn_partner_grid,
    "schedule_overlaps": schedule.schedule_overlaps,
    "mid_quarter_changes": schedule.mid_quarter_changes,
    "unknown_scheme_members": schedule.unknown_scheme_members,
    "intervention_quarters": interventions.intervention_quarters,
    "intervention_products": interventions.intervention_products,
    "screened_interventions": interventions.screened_interventions,
    "stream_screened_interventions": streams.stream_screened_interventions,
    "partner_dimension": interventions.partner_dimension,
    "notice_code_lists": notices.notice_code_lists,
    "notice_codes": notices.notice_codes,
    "new_notice_codes": notices.new_notice_codes,
    "stream_new_notice_codes": streams.stream_new_notice_codes,
    "measure_vintages": measures.measure_vintages,
    "tidy_measures": measures.tidy_measures,
    "measure_parse_report": measures.measure_parse_report,
    "measure_scope_codes": measures.measure_scope_codes,
    "scope_range_report": measures.scope_range_report,
    "measure_partners": measures.measure_partners,
    "resolved_measure_partners": measures.resolved_measure_partners,
    "unmatched_partner_report": measures.unmatched_partner_report,
    "measure_quarters": measures.measure_quarters,
    "anchored_scopes": measures.anchored_scopes,
    "materialized_lines": measures.materialized_lines,
    "wildcard_lines": measures.wildcard_lines,
    "scope_errors": measures.scope_errors,
    "measure_shifters": measures.measure_shifters,
    "measure_overrides": measures.measure_overrides,
    "exemption_relief": measures.exemption_relief,
    "measure_trade_coverage": measures.measure_trade_coverage,
    "partner_name_candidates": measures.partner_name_candidates,
    "baseline_rates": panels.baseline_rates,
    "hts8_panel": panels.hts8_panel,
    "hs6_panel": panels.hs6_panel,
    "annual_hs6_panel": panels.annual_hs6_panel,
    "day_weighted_panel": panels.day_weighted_panel,
    "hts8_panel_lines": reports.hts8_panel_lines,
    "partner_quarter_exposure": reports.partner_quarter_exposure,
    "preference_margins": reports.preference_margins,
    "tariff_profiles": reports.tariff_profiles,
    "tariffs_by_product_level": reports.tariffs_by_product_level,
    "program_duties": trade.program_duties,
    "tariff_index": trade.tariff_index,
    "import_tariff_elasticity": trade.import_tariff_elasticity,
    "unit_value_coverage": reports.unit_value_coverage,
}

# Partition columns of each written result; absent means one unpartitioned dataset.
LAYOUT = {
    "schedule_long_form": ("schedule_year",),
    "baseline_rates": ("year", "qtr"),
    "hts8_panel": ("year", "qtr"),
    "hs6_panel": ("year", "qtr"),
    "annual_hs6_panel": ("year",),
    "measure_shifters": ("year",),
    "measure_overrides": ("year",),
    "materialized_lines": (),
    "clean_import_records": ("year",),
    "latest_import_records": ("year",),
}

# Columns that sort the rows within each file of a written panel.
ORDER = {
    "hts8_panel": ("i_iso3", "quarter", "hts8"),
    "hs6_panel": ("i_iso3", "quarter", "hs6"),
    "annual_hs6_panel": ("i_iso3", "hs6"),
}
