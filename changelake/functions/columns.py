"""Native column expressions for loose JSON events.

All of these build Catalyst expressions, so they run inside whole-stage
code generation; none evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unix seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC: the range
# a timestamp column can hold.  Epochs outside it (milliseconds, say) are
# treated as invalid rather than wrapped into a far-future year.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def strict_json(text: Column) -> Column:
    """Parse text that is exactly one JSON value into a VARIANT, else null.

    ``try_parse_json`` accepts text after the first value (``{...} trailing``)
    and ``json_array_length`` is lenient about quoting, so a payload counts
    as JSON only when both accept it and wrapping it as ``[p]`` and
    ``[p,p]`` gives arrays of one and two elements.  A payload that closes
    the wrapper early counts the same elements in both wrappings, so it is
    caught by the second wrapping.
    """
    one = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    two = F.json_array_length(F.concat(F.lit("["), text, F.lit(","), text, F.lit("]")))
    return F.when((one == 1) & (two == 2), F.try_parse_json(text))


def with_parsed_json(df, text: str, alias: str = "doc", keep: list[str] | None = None):
    """Add ``alias``, the :func:`strict_json` parse of column ``text``.

    The parse goes through a one-element ``inline``, so the VARIANT is an
    output of a generator: filters on fields derived from it are not pushed
    below it, and the text is parsed once per row instead of once per
    field lookup in each filter.
    """
    keep = list(df.columns) if keep is None else keep
    parsed = F.inline(F.array(F.struct(strict_json(F.col(text)).alias(alias))))
    return df.select(*keep, parsed)


def variant_field(doc: Column, path: str) -> Column:
    """A field of a VARIANT by JSON path; null when absent or under a non-object."""
    return F.try_variant_get(doc, path, "variant")


def lenient_long(value: Column) -> Column:
    """Loose integer: true 1, false 0, numbers truncated toward zero, padded
    decimal strings parsed; anything else, or beyond 64 bits, null."""
    return F.try_variant_get(value, "$", "bigint")


def _kind(value: Column) -> Column:
    return F.schema_of_variant(value)


def json_text(value: Column, kind: Column | None = None) -> Column:
    """The value when it is a JSON string, else null.  ``kind`` may pass a
    precomputed ``schema_of_variant(value)``."""
    kind = _kind(value) if kind is None else kind
    return F.when(kind == "STRING", F.try_variant_get(value, "$", "string"))


def present_string(value: Column, kind: Column | None = None) -> Column:
    """The value when it is a non-empty JSON string, else null."""
    return F.nullif(json_text(value, kind), F.lit(""))


# Compact JSON of the values that count as absent besides numeric zero.
_ABSENT_JSON = ["null", "false", '""', "[]", "{}"]


def truthy(value: Column, compact: Column | None = None) -> Column:
    """False for missing, null, false, 0, "", [] and {}; true otherwise (so
    the string "false" is true).  ``compact`` may pass a precomputed
    ``to_json(value)``."""
    compact = F.to_json(value) if compact is None else compact
    is_zero = ~compact.startswith('"') & F.coalesce(F.try_variant_get(value, "$", "double") == 0, F.lit(False))
    return F.coalesce(~(compact.isin(*_ABSENT_JSON) | is_zero), F.lit(False))


def present_text(value: Column, compact: Column | None = None) -> Column:
    """Text of a present value (see :func:`truthy`): strings as they are,
    other kinds as compact JSON, so numbers read in decimal; null when absent."""
    compact = F.to_json(value) if compact is None else compact
    text = F.when(compact.startswith('"'), F.try_variant_get(value, "$", "string")).otherwise(compact)
    return F.when(truthy(value, compact), text)


def epoch_to_timestamp(seconds: Column) -> Column:
    """Whole Unix seconds (already a bigint) to a UTC timestamp; null when
    outside the years 1 to 9999."""
    in_range = seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    return F.when(in_range, F.timestamp_seconds(seconds))


def byte_delta(new: Column, old: Column) -> Column:
    """New length minus old length; null if either is null or on overflow."""
    return F.try_subtract(new, old)


def tumbling_window(ts: Column, seconds: int = 60) -> Column:
    """Start of the epoch-aligned, half-open window of ``seconds`` holding ts.

    Works before 1970 too (``pmod`` is never negative) and keeps null times
    null instead of dropping the row.
    """
    epoch = F.unix_seconds(ts)
    return F.timestamp_seconds(epoch - F.pmod(epoch, F.lit(seconds)))


def partition_day(ts: Column) -> Column:
    """Processing-date partition value, ``yyyy-MM-dd`` in UTC."""
    return F.date_format(ts, "yyyy-MM-dd")


def partition_hour(ts: Column) -> Column:
    """Processing-hour partition value, zero-padded ``HH`` in UTC."""
    return F.date_format(ts, "HH")


def timestamp_text(ts: Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss``, any fraction cut off."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def id_digest(sorted_ids: Column, separator: str = "|", digits: int = 16) -> Column:
    """First ``digits`` lower-case hex digits of SHA-1 over ids joined by
    ``separator`` (UTF-8)."""
    return F.substring(F.sha1(F.encode(F.array_join(sorted_ids, separator), "UTF-8")), 1, digits)


def rounded_share(part: Column, whole: Column, places: int = 3) -> Column:
    """part / whole rounded half away from zero to ``places`` decimals, as a
    double; null when whole is 0 or null.

    The rounding is done exactly in integers, floor((2*s*|a| + |b|) / (2*|b|))
    with s = 10^places, so a ratio that is exactly a half rounds outward and
    no intermediate decimal rounding can tip it.
    """
    scale = 10 ** places
    a = part.cast("bigint")
    b = whole.cast("bigint")
    numerator = F.lit(2 * scale) * F.abs(a) + F.abs(b)
    denominator = F.lit(2) * F.abs(b)
    magnitude = F.call_function("div", numerator, denominator)
    sign = F.signum(a) * F.signum(b)
    share = F.when(sign < 0, -magnitude).otherwise(magnitude).cast("double") / F.lit(float(scale))
    return F.when(b.isNotNull() & (b != 0), share)


def json_kind(value: Column, raw_text: Column) -> Column:
    """JSON kind of a VARIANT value: missing, null, string, integer, fraction,
    boolean, object or array.

    A VARIANT stores ``12.0`` as a whole decimal, so for whole decimals the
    raw JSON text of the field (``raw_text``, evaluated only then) tells
    fraction from integer.
    """
    kind = _kind(value)
    return (
        F.when(value.isNull(), F.lit("missing"))
        .when(kind == "VOID", F.lit("null"))
        .when(kind == "STRING", F.lit("string"))
        .when(kind == "BOOLEAN", F.lit("boolean"))
        .when(kind.startswith("OBJECT"), F.lit("object"))
        .when(kind.startswith("ARRAY"), F.lit("array"))
        .when(kind.isin("DOUBLE", "FLOAT"), F.lit("fraction"))
        .when(kind.startswith("DECIMAL") & ~kind.endswith(",0)"), F.lit("fraction"))
        .when(kind.startswith("DECIMAL") & raw_text.rlike("[.eE]"), F.lit("fraction"))
        .otherwise(F.lit("integer"))
    )
