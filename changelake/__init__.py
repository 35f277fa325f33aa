"""changelake: a Spark-native analytics engine for wiki change-event lakes.

Raw change events (JSON payloads read from a sharded stream, invocation
envelopes, captured server-sent-event text, delivered JSON lines) are
decoded, flattened, validated and de-duplicated per micro-batch, landed as
partitioned Parquet with replay-safe writes, and summed into per-minute,
per-wiki metrics that stay correct when events arrive late or out of order.
Dashboard, audit and health reports read the landed tables.

Every public function is either a ``DataFrame -> DataFrame`` transformation
or a job ``(spark, tables_dir) -> DataFrame`` that reads named Parquet tables
from a folder.  The same transformations run in batch jobs and inside
Structured Streaming micro-batches.
"""

__all__ = ["schemas", "session"]
