"""Plain SQL statements of what some queries return, for DuckDB.

Each statement reads the raw tables as views named after them and restates a
query's result in set terms, independently of the Spark plan; tests run both
and compare. Statements live in ``.sql`` files beside the query's code and
may use the results of others as named common table expressions.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Unicode white space (the White_Space property), as one regex class.
SPACE_CLASS = (r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
               r"\x{202F}\x{205F}\x{3000}]")

# statement name -> (file, {table expression name: statement it stands for})
STATEMENTS = {
    "parse_incident_feed": ("sources/parse_incident_feed.sql", {}),
    "resolve_bike_details": ("sources/resolve_bike_details.sql", {}),
    "manufacturer_aliases": ("sources/manufacturer_aliases.sql", {}),
    "classified_candidates": ("operators/classified_candidates.sql", {
        "parsed_feed": "parse_incident_feed", "details": "resolve_bike_details",
        "aliases": "manufacturer_aliases"}),
    "quarantine_reports": ("operators/quarantine_reports.sql", {
        "classified": "classified_candidates"}),
    "accepted_reports": ("operators/accepted_reports.sql", {
        "classified": "classified_candidates"}),
}


_FEED = {"parsed_feed": "parse_incident_feed"}
_ACCEPTED = {"accepted": "accepted_reports"}
_FACTS = {"facts": "loaded_facts"}

STATEMENTS.update({
    "parse_run_times": ("sources/parse_run_times.sql", {}),
    "high_watermark": ("sources/high_watermark.sql", {}),
    "run_log_anomalies": ("sources/run_log_anomalies.sql", {"runs": "parse_run_times"}),
    "ledger_coverage_gaps": ("sources/ledger_coverage_gaps.sql", {}),
    "catalog_width_check": ("sources/catalog_width_check.sql", {}),
    "filter_window": ("operators/filter_window.sql", _FEED),
    "filter_since": ("operators/filter_since.sql", _FEED),
    "filter_thefts": ("operators/filter_thefts.sql", _FEED),
    "filter_proximity": ("operators/filter_proximity.sql", _ACCEPTED),
    "parse_address": ("operators/parse_address.sql", _FEED),
    "title_tokens": ("operators/title_tokens.sql", _FEED),
    "join_colors": ("operators/join_colors.sql", {"details": "resolve_bike_details"}),
    "manufacturer_exists": ("operators/manufacturer_exists.sql", {
        "details": "resolve_bike_details", "aliases": "manufacturer_aliases"}),
    "manufacturer_from_title": ("operators/manufacturer_from_title.sql", {
        **_FEED, "aliases": "manufacturer_aliases"}),
    "detail_fetch_conflicts": ("operators/detail_fetch_conflicts.sql", {}),
    "resend_edits": ("operators/resend_edits.sql", _FEED),
    "late_arrivals_by_window": ("operators/late_arrivals_by_window.sql", _FEED),
    "late_report_catchup": ("operators/late_report_catchup.sql", _ACCEPTED),
    "window_reconciliation": ("operators/window_reconciliation.sql", {
        **_FEED, "quarantine": "quarantine_reports", **_ACCEPTED}),
    "duplicate_report_clusters": ("operators/duplicate_report_clusters.sql", {
        "classified": "classified_candidates"}),
    "unknown_manufacturer_names": ("operators/unknown_manufacturer_names.sql", {
        "quarantine": "quarantine_reports", **_FEED, "details": "resolve_bike_details"}),
    "geocode_postal": ("operators/geocode_postal.sql", _ACCEPTED),
    "unmatched_postal_prefixes": ("operators/unmatched_postal_prefixes.sql", _ACCEPTED),
    "location_attribute_conflicts": ("operators/location_attribute_conflicts.sql", _ACCEPTED),
    "date_key": ("operators/date_key.sql", _ACCEPTED),
    "loaded_facts": ("operators/loaded_facts.sql", _ACCEPTED),
    "backfill_all_windows": ("operators/backfill_all_windows.sql", _FACTS),
    "thefts_by_manufacturer_location_month": (
        "operators/thefts_by_manufacturer_location_month.sql", _FACTS),
    "thefts_by_weekday": ("operators/thefts_by_weekday.sql", _FACTS),
    "top_manufacturers_per_year": ("operators/top_manufacturers_per_year.sql", _FACTS),
    "postal_hotspots": ("operators/postal_hotspots.sql", _FACTS),
    "theft_rollup_year_month": ("operators/theft_rollup_year_month.sql", _FACTS),
    "manufacturer_share_by_year": ("operators/manufacturer_share_by_year.sql", _FACTS),
    "color_frequency": ("operators/color_frequency.sql", {
        **_FACTS, **_FEED, "details": "resolve_bike_details"}),
    "model_age_at_theft": ("operators/model_age_at_theft.sql", _FACTS),
    "reporting_delay_stats": ("operators/reporting_delay_stats.sql", _FACTS),
    "rolling_30_day_thefts": ("operators/rolling_30_day_thefts.sql", _FACTS),
    "theft_rank_within_city": ("operators/theft_rank_within_city.sql", _FACTS),
    "first_theft_per_location": ("operators/first_theft_per_location.sql", _FACTS),
    "year_over_year_change": ("operators/year_over_year_change.sql", _FACTS),
    "theft_bursts": ("operators/theft_bursts.sql", _FACTS),
    "thefts_by_local_hour": ("operators/thefts_by_local_hour.sql", _FACTS),
    "theft_grid_density": ("operators/theft_grid_density.sql", _FACTS),
    "thefts_by_week_in_month": ("operators/thefts_by_week_in_month.sql", _FACTS),
    "approx_top_models": ("operators/approx_top_models.sql", _FACTS),
    "ingest_window": ("plans/ingest_window.sql", _ACCEPTED),
    "run_scheduled_load": ("plans/run_scheduled_load.sql", _ACCEPTED),
    "load_warehouse": ("plans/load_warehouse.sql", _ACCEPTED),
    "rerun_after_stop": ("plans/load_warehouse.sql", _ACCEPTED),
    "replay_scheduled_runs": ("plans/replay_scheduled_runs.sql", {
        **_ACCEPTED, "runs": "parse_run_times"}),
    "check_foreign_keys": ("plans/check_foreign_keys.sql", _ACCEPTED),
    "monthly_partitioned_export": ("plans/monthly_partitioned_export.sql", _FACTS),
    "window_load_history": ("plans/window_load_history.sql", _FACTS),
    "star_export_wide": ("plans/star_export_wide.sql", _FACTS),
    "extend_calendar": ("plans/extend_calendar.sql", _ACCEPTED),
    "stream_load": ("streaming/stream_load.sql", _ACCEPTED),
    "stream_quarantine": ("operators/quarantine_reports.sql", {
        "classified": "classified_candidates"}),
    "stream_window_counts": ("streaming/stream_window_counts.sql", _ACCEPTED),
    "stream_dedupe_records": ("streaming/stream_dedupe_records.sql", _FEED),
    "stream_postal_sessions": ("streaming/stream_postal_sessions.sql", _ACCEPTED),
    "detail_upsert_stream": ("streaming/detail_upsert_stream.sql", {}),
})

_DETAILS = {"details": "resolve_bike_details"}
STATEMENTS.update({
    "feed_requests_to_repeat": ("sources/feed_requests_to_repeat.sql", {}),
    "landed_records": ("sources/landed_records.sql", {}),
    # The records of the responses stand in for the feed in what follows them.
    "load_landed_responses": ("plans/load_landed_responses.sql", {
        **_ACCEPTED, "incident_feed": "landed_records", "classified": "classified_candidates"}),
    "refresh_edited_reports": ("plans/refresh_edited_reports.sql", {**_ACCEPTED, **_FEED}),
    "feed_as_judged": ("sources/feed_as_judged.sql", {}),
    "details_as_judged": ("sources/details_as_judged.sql", {}),
    "retry_rejected_reports": ("plans/retry_rejected_reports.sql", {
        **_ACCEPTED, "bike_details": "details_as_judged", "incident_feed": "feed_as_judged",
        "first_judged": "classified_candidates"}),
    "recover_unknown_manufacturers": ("plans/recover_unknown_manufacturers.sql", {
        **_ACCEPTED, **_FEED, "aliases": "manufacturer_aliases", "classified": "classified_candidates", "guesses": "manufacturer_from_title"}),
    "fill_ledger_gaps": ("plans/fill_ledger_gaps.sql", {**_ACCEPTED, "gaps": "ledger_coverage_gaps"}),
    "stale_detail_fetches": ("operators/stale_detail_fetches.sql", {**_ACCEPTED, **_FEED, **_DETAILS}),
    "model_year_mismatch": ("operators/model_year_mismatch.sql", {**_ACCEPTED, **_FEED}),
    "double_counted_thefts": ("operators/double_counted_thefts.sql", {**_FACTS, **_FEED}),
    "near_repeat_thefts": ("operators/near_repeat_thefts.sql", {**_FACTS, **_FEED}),
    "details_to_fetch": ("operators/details_to_fetch.sql", {**_FEED, **_DETAILS}),
})

# Statements that only build others up, not the result of a query.
BUILDING_BLOCKS = {"classified_candidates", "loaded_facts", "landed_records", "feed_as_judged", "details_as_judged"}


def register(name: str, path: str, uses: dict[str, str] | None = None) -> None:
    """Add a statement file (relative to the package) and what it builds on."""
    STATEMENTS[name] = (path, uses or {})


def statement(name: str) -> str:
    """The full statement for ``name``, with what it builds on inlined."""
    path, uses = STATEMENTS[name]
    body = (_HERE / path).read_text().replace("{{space}}", SPACE_CLASS)
    if not uses:
        return body
    parts = [f"{alias} AS (\n{statement(dep)}\n)" for alias, dep in uses.items()]
    return "WITH " + ",\n".join(parts) + f"\nSELECT * FROM (\n{body}\n)"
