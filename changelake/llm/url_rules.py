"""Judge URLs by rules that allow or block hosts and paths.

A URL is expanded into the expressions that could be a rule for it: the ends of
its host joined with the beginnings of its path. They meet the rules on a short
prefix of their digests, and the full digest confirms each meeting. The longest
rule decides."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm.common import ascii_lower
from changelake.sources.tables import read_table

PREFIX_DIGITS = 8
# A common expression, such as a whole top-level domain, is dealt over this many tasks.
SALTS = 16
# Hosts are shorter than this, so that a rule's lengths fit in one number.
HOST_LIMIT = 1 << 20

PAGE_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, in lower case;
    empty where there is none."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    # Neither a host nor a path holds a "#".
    return F.sha2(F.concat(host, F.lit("#"), path), 256)


def _labels(host: Column) -> Column:
    return F.char_length(host) - F.char_length(F.replace(host, F.lit("."), F.lit(""))) + 1


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to every row of ``urls`` (url and other
    columns, which should be few and narrow: join long texts by key afterwards).

    ``rules`` has host, path and verdict (allow or block). A rule fits its host
    and all subdomains where the URL's path starts with the rule's. Of several,
    the longest decides, then the one with the longer host, then a block. Where
    no rule fits, rule is null and the verdict is ``default``. A URL that is
    null or has no ``://`` has an empty host and path, which no rule fits. Rules
    without a host, path or verdict are ignored. Repeated rows give repeated
    results. Input columns named like the new ones are replaced.

    ``urls`` must give its rows in the same order each time it is read, as files
    do: rows are told apart by their place."""
    rules = rules.where("host != '' and path is not null and verdict in ('allow', 'block')").select(ascii_lower(F.col("host")).alias("host"), "path", "verdict")
    rules = rules.where(F.char_length("host") < HOST_LIMIT).withColumn("labels", _labels(F.col("host"))).withColumn("chars", F.char_length("path"))
    # The few shapes that rules have keep the number of expressions low.
    shapes = [F.struct(F.lit(r.labels).alias("labels"), F.lit(r.chars).alias("chars")) for r in rules.select("labels", "chars").distinct().collect()]

    kept = [F.col(f"`{c}`") for c in urls.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    rows = urls.select(F.struct(*kept).alias("row"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), F.monotonically_increasing_id().alias("place"))
    plain = lambda rule, verdict: ("row.*", "host", "path", rule.alias("rule"), verdict.alias("verdict"))
    if not shapes:
        return rows.select(*plain(F.lit(None).cast("string"), F.lit(default)))
    fitting = F.filter(F.array(*shapes), lambda s: (s.labels <= _labels(F.col("host"))) & (s.chars <= F.char_length("path")) & (F.col("host") != ""))
    digest = lambda s: _digest(F.call_function("substring_index", F.col("host"), F.lit("."), -s.labels), F.left(F.col("path"), s.chars))
    expressions = rows.withColumn("digest", F.explode_outer(F.transform(fitting, digest)))
    expressions = expressions.withColumn("prefix", F.left("digest", F.lit(PREFIX_DIGITS))).withColumn("salt", F.pmod(F.xxhash64("place"), F.lit(SALTS)))

    # Longer rules have larger numbers; the number tells how long its parts are.
    size = (F.char_length("host") + F.col("chars")).cast("long") * HOST_LIMIT + F.char_length("host")
    known = rules.select(_digest(F.col("host"), F.col("path")).alias("full"), (size * 2 + (F.col("verdict") == "block").cast("int")).alias("number"))
    known = known.withColumn("prefix", F.left("full", F.lit(PREFIX_DIGITS))).withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    met = expressions.join(known, ["prefix", "salt"], "left").withColumn("number", F.when(F.col("digest") == F.col("full"), F.col("number")))
    best = met.groupBy("place", "row", "host", "path").agg(F.max("number").alias("number"))

    code = F.shiftright("number", 1)
    host_chars = F.pmod(code, F.lit(HOST_LIMIT)).cast("int")
    path_chars = F.shiftright(code, 20).cast("int") - host_chars
    rule = F.concat(F.right(F.col("host"), host_chars), F.left(F.col("path"), path_chars))
    verdict = F.when(F.col("number").isNull(), default).when(F.col("number") % 2 == 1, "block").otherwise("allow")
    return best.select(*plain(rule, verdict))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL judged by the rules of ``PAGE_RULES``."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), rules).drop("url")
