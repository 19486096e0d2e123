"""Complete jobs. ``JOBS`` maps each job name to its function of
(session, data folder) returning a DataFrame."""

from clickwell.plans import access_log, carts, column_functions, delivery, enrichment, journeys, margins, metrics, offers, school, searches, subjects, topic_health, warehouse

_MODULES = [access_log, carts, column_functions, delivery, enrichment, journeys, margins, metrics, offers, school, searches, subjects, topic_health, warehouse]

_HELPERS = {"access_lines", "app_events", "changes", "click_events", "common_events", "merch_records", "with_message_ids", "kept_within_ttl", "keyed_timers", "newest_rows",
            "parsed_events", "typed_merch", "unique_click_events", "wide_click_events", "attribution_pairs", "on_time",
            "site_lookup", "young_students", "passing_exams", "daily_site_figures", "event_split_batch",
            "merged_events", "visits", "offer_moves", "live_day_figures", "daily_health", "build_warehouse"}

JOBS = {
    name: getattr(module, name)
    for module in _MODULES
    for name in dir(module)
    if callable(getattr(module, name)) and getattr(getattr(module, name), "__module__", None) == module.__name__
    and not name.startswith("_") and name not in _HELPERS
}
