"""Job functions by the name of the SQL statement that states their result."""

from __future__ import annotations

from accountlens.plans import catalogue, display, exports, history, ingest, landed, maintenance, scalars, trends, upkeep
from accountlens.streaming import alerts, completeness, incremental

JOBS = {
    "session_summary": history.session_summary,
    "session_summary_nullable": history.session_summary_nullable,
    "global_stats": history.global_stats,
    "session_profiles": history.session_profiles,
    "country_distribution": history.country_distribution,
    "session_by_id": history.session_by_id,
    "profile_history": history.profile_history,
    "profile_history_topk": history.profile_history_topk,
    "recent_sessions": history.recent_sessions,
    "session_comparison": history.session_comparison,
    "account_changes": history.account_changes,
    "stale_profiles": history.stale_profiles,
    "derived_columns": history.derived_columns,
    "value_quantiles": history.value_quantiles,
    "portfolio_value": history.portfolio_value,
    "fill_outages": trends.fill_outages,
    "account_retention": trends.account_retention,
    "countries_at_run": trends.countries_at_run,
    "refresh_summaries": upkeep.refresh_summaries,
    "value_by_account": display.value_by_account,
    "games_by_account": display.games_by_account,
    "level_series": display.level_series,
    "games_series": display.games_series,
    "value_series": display.value_series,
    "value_trend": display.value_trend,
    "history_table": display.history_table,
    "sessions_table": display.sessions_table,
    "profile_cards": display.profile_cards,
    "session_labels": display.session_labels,
    "session_kpis": display.session_kpis,
    "scalar_strings": scalars.scalar_strings,
    "scalar_dates": scalars.scalar_dates,
    "scalar_numbers": scalars.scalar_numbers,
    "scalar_json": scalars.scalar_json,
    "scan_accounts": landed.scan_accounts,
    "scan_responses": landed.scan_responses,
    "extract_account_id": landed.extract_account_id,
    "resolve_vanity": landed.resolve_vanity_names,
    "player_summary": landed.player_summary,
    "player_level": landed.player_level,
    "owned_games": landed.owned_games,
    "games_count": landed.games_count,
    "library_value": landed.library_value,
    "inventory_value": landed.inventory_value,
    "parse_accounts": landed.parse_accounts,
    "split_outcomes": landed.split_outcomes,
    "session_counters": landed.session_counters,
    "run_outcomes": landed.run_outcomes,
    "error_breakdown": landed.error_breakdown,
    "roster_changes": landed.roster_changes,
    "lookup_health": landed.lookup_health,
    "profile_versions": landed.profile_versions,
    "library_changes": catalogue.library_changes,
    "profile_lookup": landed.profile_lookup,
    "report_summary": landed.report_summary,
    "report_details": landed.report_details,
    "open_session": maintenance.open_session,
    "close_session": maintenance.close_session,
    "touch_updated_at": maintenance.touch_updated_at,
    "upsert_profiles": maintenance.upsert_profiles,
    "upsert_snapshots": maintenance.upsert_snapshots,
    "check_constraints": maintenance.check_constraints,
    "repair_history": maintenance.repair_history,
    "delete_session": maintenance.delete_session,
    "scan_tables": maintenance.scan_tables,
    "export_sessions_json": exports.export_sessions_json,
    "ingest_session": ingest.ingest_session,
    "run_completeness": completeness.run_completeness,
    "account_alerts": alerts.account_alerts,
    "incremental_ingest": incremental.incremental_ingest,
}
