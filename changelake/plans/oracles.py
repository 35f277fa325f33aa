"""The plain SQL statements kept beside the reports, by report name."""

from changelake.plans import audits, feed, health, related

ORACLE_SQL: dict[str, str] = {
    "consumer_error_alarm": health.CONSUMER_ERROR_ALARM_SQL,
    "consumer_lag_alarm": health.CONSUMER_LAG_ALARM_SQL,
    "consumer_lag_by_shard": health.CONSUMER_LAG_BY_SHARD_SQL,
    "consumer_health_daily": health.CONSUMER_HEALTH_DAILY_SQL,
    "invocation_retries": health.INVOCATION_RETRIES_SQL,
    "partition_inventory": audits.PARTITION_INVENTORY_SQL,
    "replayed_batches": audits.REPLAYED_BATCHES_SQL,
    "partials_events_reconcile": audits.PARTIALS_EVENTS_RECONCILE_SQL,
    "partition_key_skew": feed.PARTITION_KEY_SKEW_SQL,
    "related_pages": related.RELATED_PAGES_SQL,
    "ingest_freshness": feed.INGEST_FRESHNESS_SQL,
}
