"""Registry of the library's jobs, indexed by group and by name."""

from __future__ import annotations

from lintel.plans.analytics.activity import (
    activity_year_end_all_bases,
    implied_adjustments,
)
from lintel.plans.analytics.approvals import (
    quarterly_approvals,
    value_per_dwelling,
    year_end_growth,
)
from lintel.plans.analytics.areas import dwelling_mix, top_small_areas
from lintel.plans.analytics.sketches import approx_cube_profile, approx_value_quantiles
from lintel.plans.analytics.supply import (
    approvals_vs_commencements,
    net_dwelling_additions,
)
from lintel.plans.dimensions.calendar import month_end_calendar
from lintel.plans.dimensions.code_lists import (
    building_type_dimension,
    codelist_table,
    decode_dimensions,
)
from lintel.plans.dimensions.regions import region_lineage, region_rollup
from lintel.plans.dimensions.selections import extract_series, select_series
from lintel.plans.ingest.deliveries import load_deliveries
from lintel.plans.ingest.landing import land_reply_files, land_workbook_files
from lintel.plans.ingest.replies import (
    extract_decoded_cubes,
    fetch_outcomes,
    scan_sdmx_csv,
    scan_sdmx_observations,
)
from lintel.plans.ingest.slices import scan_slices
from lintel.plans.ingest.totals import refresh_totals_incrementally
from lintel.plans.ingest.upsert import upsert_observations
from lintel.plans.ingest.workbooks import scan_workbook_cells, select_due_releases
from lintel.plans.models.areas import cluster_areas, similar_areas
from lintel.plans.models.commencements import (
    commencement_lag_model,
    nowcast_commencements,
)
from lintel.plans.models.seasonality import forecast_approvals, seasonal_adjustment
from lintel.plans.quality.gaps import interpolate_gaps, series_gaps
from lintel.plans.quality.labels import (
    duplicate_cell_audit,
    label_collisions,
    unknown_code_audit,
    vintage_continuity,
)
from lintel.plans.quality.outliers import flag_outliers
from lintel.plans.quality.reconciliation import (
    derive_missing_types,
    reconcile_stock_and_flow,
    reconcile_totals,
)
from lintel.plans.quality.requests import audit_replies
from lintel.plans.quality.revisions import (
    release_revisions,
    revision_history,
    year_end_as_published,
)
from lintel.plans.quality.validation import validate_observations, validate_sheets
from lintel.plans.reports.area_workbooks import export_area_workbooks
from lintel.plans.reports.areas import (
    council_approvals_report,
    preview_rows,
    small_area_report,
)
from lintel.plans.reports.backfill import backfill_sheet_reports
from lintel.plans.reports.combined import backlog_cover, unified_report_facts
from lintel.plans.reports.cube_reports import (
    activity_report,
    activity_report_from_replies,
    approvals_report,
    approvals_report_from_extracts,
    approvals_report_from_replies,
)
from lintel.plans.reports.refresh import refresh_all_reports
from lintel.plans.reports.republish import republish_with_changes
from lintel.plans.reports.sheet_reports import (
    demolitions_report,
    dwellings_not_commenced_report,
    value_not_commenced_report,
)
from lintel.plans.steps.extracts import (
    filter_labels,
    project_report,
    rename_columns,
    sort_by_period,
    sort_by_series,
    write_indexed_csv,
    write_report_csv,
)
from lintel.plans.steps.headers import (
    canonicalize_totals,
    constant_dimensions,
    sheet_series_catalog,
    split_series_header,
    trim_delimiters,
    trim_whitespace,
)
from lintel.plans.steps.layouts import (
    densify_series,
    merge_vintages,
    pivot_measures,
    pivot_periods,
    small_area_approvals,
    union_slices,
    unpivot_periods,
)
from lintel.plans.steps.periods import (
    month_end_date,
    period_label,
    quarter_end_date,
    select_monthly_release,
    select_quarterly_release,
)
from lintel.plans.steps.sheets import (
    cast_measures,
    date_to_quarter,
    drop_preamble,
    filter_measure,
    name_date_column,
    unpivot_series,
)
from lintel.plans.steps.totals import (
    trailing_12m_measures,
    trailing_4q_measures,
    trailing_4q_series,
)
from lintel.streaming.figures import stream_current_figures, stream_year_end_totals
from lintel.streaming.progress import stream_release_progress
from lintel.streaming.replies import stream_message_ingest
from lintel.streaming.workbooks import stream_workbook_ingest

JOB_GROUPS = {
    "Landing": (
        land_workbook_files,
        land_reply_files,
    ),
    "Reports": (
        activity_report,
        approvals_report,
        activity_report_from_replies,
        approvals_report_from_replies,
        approvals_report_from_extracts,
        demolitions_report,
        value_not_commenced_report,
        dwellings_not_commenced_report,
        refresh_all_reports,
        republish_with_changes,
        small_area_report,
        council_approvals_report,
        preview_rows,
        export_area_workbooks,
        backfill_sheet_reports,
        unified_report_facts,
        backlog_cover,
    ),
    "Ingest": (
        scan_sdmx_observations,
        scan_sdmx_csv,
        fetch_outcomes,
        extract_decoded_cubes,
        scan_workbook_cells,
        select_due_releases,
        scan_slices,
        load_deliveries,
        upsert_observations,
        refresh_totals_incrementally,
    ),
    "Dimensions": (
        codelist_table,
        building_type_dimension,
        decode_dimensions,
        month_end_calendar,
        select_series,
        extract_series,
        region_lineage,
        region_rollup,
    ),
    "Quality": (
        validate_observations,
        validate_sheets,
        audit_replies,
        unknown_code_audit,
        label_collisions,
        duplicate_cell_audit,
        vintage_continuity,
        series_gaps,
        interpolate_gaps,
        flag_outliers,
        reconcile_totals,
        reconcile_stock_and_flow,
        derive_missing_types,
        revision_history,
        year_end_as_published,
        release_revisions,
    ),
    "Analytics": (
        quarterly_approvals,
        year_end_growth,
        value_per_dwelling,
        activity_year_end_all_bases,
        implied_adjustments,
        approvals_vs_commencements,
        net_dwelling_additions,
        top_small_areas,
        dwelling_mix,
        approx_cube_profile,
        approx_value_quantiles,
    ),
    "Models": (
        seasonal_adjustment,
        forecast_approvals,
        commencement_lag_model,
        nowcast_commencements,
        similar_areas,
        cluster_areas,
    ),
    "Streaming": (
        stream_message_ingest,
        stream_workbook_ingest,
        stream_current_figures,
        stream_year_end_totals,
        stream_release_progress,
    ),
    "Steps": (
        pivot_periods,
        unpivot_periods,
        pivot_measures,
        densify_series,
        union_slices,
        merge_vintages,
        small_area_approvals,
        drop_preamble,
        name_date_column,
        date_to_quarter,
        cast_measures,
        unpivot_series,
        filter_measure,
        split_series_header,
        trim_whitespace,
        trim_delimiters,
        canonicalize_totals,
        constant_dimensions,
        sheet_series_catalog,
        period_label,
        month_end_date,
        quarter_end_date,
        select_monthly_release,
        select_quarterly_release,
        trailing_4q_measures,
        trailing_12m_measures,
        trailing_4q_series,
        filter_labels,
        rename_columns,
        sort_by_series,
        sort_by_period,
        project_report,
        write_report_csv,
        write_indexed_csv,
    ),
}

JOBS = {job.__name__: job for jobs in JOB_GROUPS.values() for job in jobs}
