"""DuckDB reference query for the exact job in ``end_to_end``."""

from shelfrank.plans.shared_sql import LOG_EVENTS_CTE, entity_features_sql

EVENT_LOG_TO_FEATURES = f"WITH {LOG_EVENTS_CTE} {entity_features_sql('log_events')}"
