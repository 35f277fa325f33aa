"""Pages that the same people edit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelake.sources.tables import read_table


def common_editors(edits: DataFrame) -> DataFrame:
    """Pairs of one wiki's pages (title < other) with two or more editors in
    common: their number, and the editors of the two pages together (``either``).
    ``edits`` holds distinct wiki, title and user.

    Joining pages by editor costs the square of an editor's pages, and a few people
    edit a large part of a wiki. So each page leaves its busiest editor out of the
    join. Two common editors can't both be the busiest, so no pair is lost; the one
    left out is looked up afterwards for the pairs found."""
    of_user = edits.groupBy("wiki", "user").agg(F.count("*").alias("pages")).where("pages > 1")
    busiest = edits.join(of_user, ["wiki", "user"], "left").groupBy("wiki", "title").agg(
        F.max(F.struct(F.coalesce("pages", F.lit(1)).alias("pages"), "user"))["user"].alias("top"), F.count("*").alias("editors")
    ).where("editors > 1")
    rest = edits.join(busiest, ["wiki", "title"]).where("user != top").select("wiki", "user", "title")
    found = rest.join(rest.withColumnRenamed("title", "other"), ["wiki", "user"]).where("title < other").groupBy("wiki", "title", "other").agg(F.count("*").alias("shared"))
    for page, name in (("title", "first"), ("other", "second")):
        found = found.join(busiest.select("wiki", F.col("title").alias(page), F.col("top").alias(f"{name}_top"), F.col("editors").alias(f"{name}_editors")), ["wiki", page])
    # The first page's busiest editor may be anyone on the second page. The second's
    # then only counts if that is somebody else.
    for page, top in (("other", "first_top"), ("title", "second_top")):
        known = edits.select("wiki", F.col("title").alias(page), F.col("user").alias(top), F.lit(1).alias(f"has_{top}"))
        found = found.join(known, ["wiki", page, top], "left")
    second = F.when(F.col("first_top") != F.col("second_top"), F.col("has_second_top"))
    common = F.col("shared") + F.coalesce("has_first_top", F.lit(0)) + F.coalesce(second, F.lit(0))
    pairs = found.withColumn("common", common).where("common > 1")
    return pairs.select("wiki", "title", "other", "common", (F.col("first_editors") + F.col("second_editors") - F.col("common")).alias("either"))


def related_pages(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """For each page, the ten pages of its wiki that share most of its editors.
    Bots don't count; pages with fewer than two common editors aren't related."""
    events = read_table(spark, tables_dir, "landed_events").where("event_type in ('edit', 'new') and not is_bot and title is not null and user is not null")
    pairs = common_editors(events.select("wiki", "title", "user").distinct()).withColumn("similarity", F.col("common") / F.col("either"))
    sides = F.array(*(F.struct(F.col(a).alias("title"), F.col(b).alias("related_title")) for a, b in (("title", "other"), ("other", "title"))))
    both = pairs.select("wiki", F.explode(sides).alias("side"), "common", "similarity").select("wiki", "side.*", "common", "similarity")
    best = Window.partitionBy("wiki", "title").orderBy(F.desc("similarity"), F.desc("common"), "related_title")
    return both.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top).select("wiki", "title", "rank", "related_title", "common", "similarity")


RELATED_PAGES_SQL = """
WITH edits AS (SELECT DISTINCT wiki, title, "user" FROM landed_events
               WHERE event_type IN ('edit', 'new') AND NOT is_bot AND title IS NOT NULL AND "user" IS NOT NULL),
     sizes AS (SELECT wiki, title, count(*) AS editors FROM edits GROUP BY ALL),
     pairs AS (SELECT a.wiki, a.title, b.title AS related_title, count(*) AS common
               FROM edits a JOIN edits b ON a.wiki = b.wiki AND a."user" = b."user" AND a.title <> b.title GROUP BY ALL HAVING count(*) > 1),
     scored AS (SELECT p.*, common / (s.editors + r.editors - common) AS similarity
                FROM pairs p JOIN sizes s ON s.wiki = p.wiki AND s.title = p.title JOIN sizes r ON r.wiki = p.wiki AND r.title = p.related_title)
SELECT wiki, title, row_number() OVER (PARTITION BY wiki, title ORDER BY similarity DESC, common DESC, related_title) AS rank, related_title, common, similarity
FROM scored QUALIFY rank <= 10
"""
