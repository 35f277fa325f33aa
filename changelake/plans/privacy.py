"""Jobs that keep network addresses of unregistered editors out of the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.operators.masking import is_address, mask_users, masking_key
from changelake.schemas import EVENTS, PARTITION_COLUMNS
from changelake.session import configure, fresh_dir
from changelake.sinks import fs
from changelake.sinks.lake import partition_folders, read_lake_table, replace_by_key, replace_partitions, vacuum
from changelake.sources.tables import read_table

MASKED_EVENTS = T.StructType([*EVENTS.fields, T.StructField("masked", T.BooleanType())])


def mask_lake_users(spark: SparkSession, table: str, key: bytes) -> list[str]:
    """Mask the users of an events table in place.

    Only partitions that hold an address are written anew, and the files they had
    are deleted. Returns the folders that still hold addresses because a reader has
    pinned them or another run wrote them: a later vacuum or the storage's own rules
    must remove those."""
    events = read_lake_table(spark, table, EVENTS)
    found = events.where(is_address(F.col("user"))).select(*PARTITION_COLUMNS).distinct().collect()
    if not found:
        return []
    names = [f"dt={row.dt}/hour={row.hour}" for row in found]
    before = partition_folders(spark, table, names)
    open_partitions = F.struct(*PARTITION_COLUMNS).isin([F.struct(F.lit(row.dt), F.lit(row.hour)) for row in found])
    replace_partitions(mask_users(events.where(open_partitions), key), table, EVENTS, names)
    vacuum(spark, table)
    return [folder for folder in before if fs.exists(spark, folder)]


def address_masking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the events with every address in ``user`` replaced by a lasting
    pseudonym, and return the landed table. The addresses are masked before the
    first file is written."""
    configure(spark)
    table = fresh_dir(spark, "masked-lake") + "/events"
    events = mask_users(read_table(spark, tables_dir, "landed_events"), masking_key(spark))
    replace_by_key(events, table, MASKED_EVENTS, ["dt", "hour", "batch_id"])
    return read_lake_table(spark, table, MASKED_EVENTS)
