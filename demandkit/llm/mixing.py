"""Mixes the sources of a corpus to target weights by Pareto order sampling.

A source gets a target in words. Where that is more than it holds, all its
documents are taken whole times first. The rest of the target is a sample of
fixed size with unequal inclusion chances, in proportion to the words of a
document, so that a mix holds few fragments. Documents are ranked by their
random odds divided by their odds of inclusion, and the lowest ranks are taken
until the words are full. Random numbers come from the document itself, so
every run takes the same documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandkit.llm.common import document_key, stored, word_count
from demandkit.operators.ordered import with_global_index

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_COPIES = 2.0
# Ranks are summed in steps of one part of BUCKETS first. A step holds at most 1 in 4 * BUCKETS documents.
BUCKETS = 2000
# After a document that no longer fits, later ones that do are taken. Each further pass fills most of what the last one left.
PASSES = 4
CERTAIN = -1e6


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """Target words of each source: source (a struct), source_size, target.

    ``sizes`` has source and source_size. Sources in code point order, null last, weigh
    ``weights``, repeating. They share ``share`` times all words by weight. A target stops at
    ``most`` times its source, and the others share what is left over.
    """
    listed = with_global_index(sizes, [F.col("source.name").asc_nulls_last()], "at")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("at") % len(weights) + 1).cast("int"))
    listed = stored(listed.withColumn("weight", weight), "source_sizes")
    # The level is the words per unit of weight. It only rises as sources are capped, so it settles.
    level, limit = -1.0, F.lit(most) * F.col("source_size")
    while True:
        full = limit <= F.lit(level) * F.col("weight")
        row = listed.agg(
            (F.sum("source_size") * share).alias("all"),
            F.sum(F.when(full, limit)).alias("capped"),
            F.sum(F.when(~full, F.col("weight"))).alias("open"),
        ).first()
        if not row["open"]:
            break
        new = (row["all"] - (row["capped"] or 0.0)) / row["open"]
        if new <= level:
            break
        level = new
    return listed.select("source", "source_size", F.least(limit, F.lit(level) * F.col("weight")).cast("double").alias("target"))


def _draw(key: Column) -> Column:
    """A number in (0, 1) that depends on the document alone."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit("mix"), key), 12) + 0.5) / F.lit(float(2**52))


def _chance(level: Column, size: Column) -> Column:
    """Chance of a document of ``size`` words; from 1 on, it is certain."""
    return F.least(level * size, F.lit(1.0))


def _rank(draw: Column, chance: Column) -> Column:
    """Pareto rank, random odds over inclusion odds, as its logarithm. Certain documents come first."""
    return F.when(chance < 1, F.log(draw / (1 - draw)) - F.log(chance / (1 - chance))).otherwise(F.lit(CERTAIN))


def inclusion_levels(sizes: DataFrame) -> DataFrame:
    """Chance for each word of a document, by source (source, level), so that ``need`` words are expected in all.

    ``sizes`` has source, need, size and n, the documents of that size. Where long documents would have a
    chance above 1, they are certain, and the others share the rest. If all together have too few words, all are certain.
    """
    by_size = Window.partitionBy("source").orderBy("size")
    longer = F.coalesce(F.sum(F.col("size") * F.col("n")).over(by_size.rowsBetween(1, Window.unboundedFollowing)), F.lit(0))
    squares = F.sum(F.col("size").cast("double") * F.col("size") * F.col("n")).over(by_size.rowsBetween(Window.unboundedPreceding, 0))
    levels = sizes.withColumn("level", (F.col("need") - longer) / squares)
    fits = F.when(F.col("level") * F.col("size") <= 1, F.struct("size", "level"))
    return levels.groupBy("source").agg(F.coalesce(F.max(fits)["level"], F.lit(1.0)).alias("level"))


def _fill(ranked: DataFrame, state: DataFrame) -> DataFrame:
    """Takes documents by rank until the next one would not fit.

    ``state`` has source, left (words to fill) and cut, the rank reached so far; both come back brought up to date.
    Only later documents of at most ``left`` words take part.
    """
    rows = ranked.join(state, "source").where((F.col("rank") > F.col("cut")) & (F.col("size") <= F.col("left")))
    # Running sums over ranks: first of whole buckets, then inside the one bucket where the words run full.
    so_far = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    sums = rows.groupBy("source", "left", "bucket").agg(F.sum("size").alias("words"), F.max("rank").alias("last"))
    sums = stored(sums.withColumn("reached", F.sum("words").over(so_far)), "rank_sums")
    whole = sums.where(F.col("reached") <= F.col("left")).select("source", "last", "reached")
    full = sums.where(F.col("reached") > F.col("left")).groupBy("source").agg(F.min_by(F.struct("bucket", (F.col("reached") - F.col("words")).alias("below")), "bucket").alias("edge"))
    inside = Window.partitionBy("source").orderBy("rank")
    edge = rows.join(full.select("source", "edge.*"), ["source", "bucket"]).withColumn("reached", F.col("below") + F.sum("size").over(inside))
    taken = whole.unionByName(edge.where(F.col("reached") <= F.col("left")).select("source", F.col("rank").alias("last"), "reached"))
    taken = taken.groupBy("source").agg(F.max("last").alias("last"), F.max("reached").alias("reached"))
    new = state.join(taken, "source", "left").select("source", (F.col("left") - F.coalesce("reached", F.lit(0))).alias("left"), F.coalesce("last", "cut").alias("cut"))
    return stored(new, "source_cuts")


def sampling_plan(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """How each source is taken: source, source_size, target, whole, level and passes.

    Every document is taken ``whole`` times, and once more if it has at most ``left`` words and ranks up to ``cut`` in any pass.
    """
    sized = docs.select(
        F.struct(F.col("source").alias("name")).alias("source"), document_key().alias("doc"), word_count(F.col("text")).alias("size")
    )
    sized = stored(sized, "document_sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    whole = F.floor(times + 1e-12)
    plan = source_targets(totals, weights, share, most).withColumn("whole", whole)
    plan = stored(plan.withColumn("need", F.greatest(times - whole, F.lit(0.0)) * F.col("source_size")), "source_plan")

    open_ = plan.where("need > 0").select("source", "need")
    # A document of more words than are needed can never be taken.
    partly = sized.join(open_, "source").where("size > 0 AND size <= need")
    levels = stored(inclusion_levels(partly.groupBy("source", "need", "size").agg(F.count("*").alias("n"))), "inclusion_levels")
    ranked = partly.join(levels, "source").select("source", "size", _rank(_draw(F.col("doc")), _chance(F.col("level"), F.col("size"))).alias("rank"))
    ranked = stored(ranked.withColumn("bucket", F.floor(F.col("rank") * BUCKETS)), "ranked_documents")
    state = open_.select("source", F.col("need").alias("left"), F.lit(2 * CERTAIN).alias("cut"))
    passes = []
    for _ in range(PASSES):
        filled = _fill(ranked, state)
        passes.append(state.select("source", "left").join(filled.select("source", "cut"), "source"))
        state = filled
    listed = reduce(DataFrame.unionByName, passes).groupBy("source").agg(F.collect_list(F.struct("left", "cut")).alias("passes"))
    return stored(plan.drop("need").join(levels, "source", "left").join(listed, "source", "left"), "sampling_plan")


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """``docs`` with size, source_size, target (words of its source), copies and taken (copies times size).

    The words taken from a source come near its target from below, and no
    document is taken more than ``most`` times, rounded up. Documents without words are taken as often as
    all of their source are. A null source is a source. Rows that repeat both
    id and text are taken alike. Input columns with the names of the added
    ones are replaced.
    """
    plan = sampling_plan(docs, weights, share, most)
    plan = plan.select([F.col(c).alias(f"__{c}") for c in plan.columns])
    rows = docs.withColumn("__source", F.struct(F.col("source").alias("name"))).join(plan, "__source", "left")
    rows = rows.withColumn("__size", word_count(F.col("text")))
    rank = _rank(_draw(document_key()), _chance(F.col("__level"), F.col("__size")))
    extra = (F.col("__size") > 0) & F.exists("__passes", lambda p: (F.col("__size") <= p["left"]) & (rank <= p["cut"]))
    copies = F.col("__whole") + F.when(F.coalesce(extra, F.lit(False)), 1).otherwise(0)
    rows = rows.withColumn("__copies", copies.cast("int"))
    taken = (F.col("__copies") * F.col("__size")).cast("bigint")
    added = {"size": F.col("__size"), "source_size": F.col("__source_size"), "target": F.col("__target"), "copies": F.col("__copies"), "taken": taken}
    return rows.withColumns(added).drop("__source", "__copies", "__size", *plan.columns)
