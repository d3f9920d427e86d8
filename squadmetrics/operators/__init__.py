"""Filters, aggregates, peak days, cross-table figures, alerts and question routing."""

from squadmetrics.operators.filters import (
    PERIOD_PRESETS,
    drop_invalid_dates,
    filter_date_range,
    filter_flag,
    filter_in_list,
    filter_name_regex,
    filter_period_preset,
    in_period,
    resolve_period,
    scope_datasets,
    scoped_daily_counts,
)
from squadmetrics.operators.aggregates import (
    approx_deliverable_daily_load,
    backlog_priority_trend,
    backlog_readiness,
    deliverable_avg_minutes_by_type,
    deliverable_daily_load,
    deliverable_kpis,
    deliverable_quality_by_type,
    deliverable_rework_rate,
    deliverable_status_share,
    deliverable_type_share,
    deliverable_velocity,
    improvement_impact_share,
    improvement_kpis,
    improvement_lead_time,
    improvement_status_share,
    meeting_attendance_by_name,
    meeting_avg_minutes_by_type,
    meeting_kpis,
    meeting_minutes_by_type,
    meeting_outcome_coverage,
    meeting_type_share,
)
from squadmetrics.operators.productivity import (
    daily_deliverables,
    daily_improvements,
    daily_meetings,
    most_productive_day,
    peak_deliverable_count_day,
    peak_deliverable_minutes_day,
    peak_efficiency_day,
    peak_improvement_day,
    peak_meeting_count_day,
    peak_meeting_minutes_day,
    top_deliverable_type,
    top_improvement_statuses,
    top_meeting_type,
)
from squadmetrics.operators.volumes import dataset_volumes, earliest_record_date, key_metrics
from squadmetrics.operators.alerts import alert_low_application, alert_low_prioritization
from squadmetrics.operators.trends import monthly_team_trend

__all__ = [name for name in dir() if not name.startswith("_")]
