"""Links between the place names of two sources that spell them differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridership.sources import snapshots


def name_words(name: Column) -> Column:
    """The distinct words of a name in lower case; a word is a run of letters and digits."""
    words = F.regexp_extract_all(name, F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1))
    return F.array_distinct(F.transform(words, F.lower))


def distinct_names(names: DataFrame, column: str) -> DataFrame:
    """(name, words): the distinct names of a column without white space around them; blank ones
    are left out."""
    bare = F.regexp_replace(F.col(column), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    return names.select(bare.alias("name")).where("name != ''").distinct().withColumn("words", name_words(F.col("name")))


def name_scores(places: DataFrame, authorities: DataFrame) -> DataFrame:
    """(place, authority, score) of the pairs that share a word. A word weighs 1 divided by the
    number of names that hold it, so rare words count most; the score is the weight of the
    shared words by that of all words of either name, from 0 to 1."""
    held = places.select(F.lit(True).alias("is_place"), "name", F.explode("words").alias("word")).unionByName(
        authorities.select(F.lit(False).alias("is_place"), "name", F.explode("words").alias("word"))
    )
    weights = held.groupBy("word").agg((1 / F.count(F.lit(1))).alias("weight"))
    held = held.join(weights, "word")
    whole = held.groupBy("is_place", "name").agg(F.sum("weight").alias("whole"))
    a, b = (
        held.where(F.col("is_place") == kind).join(whole, ["is_place", "name"]).select("word", "weight", F.col("name").alias(name), F.col("whole").alias(f"of_{name}"))
        for kind, name in ((True, "place"), (False, "authority"))
    )
    shared = a.join(b.drop("weight"), "word").groupBy("place", "authority", "of_place", "of_authority").agg(F.sum("weight").alias("shared"))
    either = F.col("of_place") + F.col("of_authority") - F.col("shared")
    return shared.select("place", "authority", F.round(F.col("shared") / either, 6).alias("score"))


def link_names(places: DataFrame, authorities: DataFrame) -> DataFrame:
    """One row per place of :func:`distinct_names`: the authority it most likely means and the
    score of the link, null where none is left. No authority is linked twice.

    Pairs are taken from the highest score down, ties by place, then authority, and a pair whose
    place or authority is taken is passed over. A pair that comes first both for its place and
    for its authority is certain to be taken, so each round takes all of those at once; a few
    rounds settle every name. The tables are as small as the lists of names."""
    spark = places.sparkSession
    order = F.desc("score"), F.asc("place"), F.asc("authority")
    left = snapshots.store(name_scores(places, authorities), snapshots.table_path(spark, "name_scores"))
    links = None
    while not left.isEmpty():
        firsts = [F.row_number().over(Window.partitionBy(side).orderBy(*order)) == 1 for side in ("place", "authority")]
        taken = left.withColumn("_place", firsts[0]).withColumn("_authority", firsts[1]).where("_place and _authority").select(left.columns)
        taken = snapshots.store(taken, snapshots.table_path(spark, "name_links"))
        links = taken if links is None else links.unionByName(taken)
        left = left.join(taken.select("place"), "place", "left_anti").join(taken.select("authority"), "authority", "left_anti")
        left = snapshots.store(left.select("place", "authority", "score"), snapshots.table_path(spark, "name_scores"))
    links = left if links is None else links
    return places.select(F.col("name").alias("place")).join(links, "place", "left").select("place", "authority", "score")
