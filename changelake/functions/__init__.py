"""Column expressions shared by the jobs: JSON access, coercions, clocks, windows."""

from changelake.functions.columns import (
    byte_delta,
    epoch_to_timestamp,
    id_digest,
    json_kind,
    json_text,
    lenient_long,
    partition_day,
    partition_hour,
    rounded_share,
    strict_json,
    timestamp_text,
    truthy,
    tumbling_window,
    variant_field,
)
