"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a target number of words.  A target of one or two times
the source's size takes whole epochs of it first; the rest is drawn by
exponential keys: a document's key is a unit-rate exponential divided by its
quality weight, and the documents with the smallest keys are taken until
their words reach the rest of the target.

The prefix sum over a source's sorted documents never runs in one task: sums
of fine key ranges find the range in which the target is met, and only the
documents of that range are sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from intstats.llm.text import WORD, saved

KEY_RANGES = 1 << 14


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def plainness(text: Column) -> Column:
    """Quality weight of a text, over 0 up to 1: its share of characters other than markup symbols."""
    symbols = F.coalesce(F.regexp_count(text, F.lit("[#*$%&|<>]")), F.lit(0))
    return 1.0 - 0.9 * symbols / F.greatest(F.coalesce(F.length(text), F.lit(0)), F.lit(1))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Targets of the sources of ``sizes`` (source, source_size), one row each.

    Sources in code-point order (null last) have the given weights in turn
    and share ``share`` times all words by weight.  No target passes ``most``
    times its source's size; what is left over goes to the others by weight.
    Sorted by the level at which each is full, the sources below the common
    level are full and the others get that level times their weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    full = F.col("source_size") * F.lit(float(most))
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    return (
        sizes.withColumn("weight", turn)
        .withColumn("full_at", full / F.col("weight"))
        .withColumn("before", F.coalesce(F.sum(full).over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("sharing", F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.sum("source_size").over(everything) * F.lit(float(share)) - F.col("before")) / F.col("sharing"))
        .withColumn("common", F.min(F.when(F.col("level") < F.col("full_at"), F.struct("full_at", "level"))).over(everything)["level"])
        .select("source", "source_size", F.least(full, F.coalesce(F.col("common") * F.col("weight"), full)).alias("target"))
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
    quality: Column | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """``docs`` with a column ``mix``: size, source_size, target, copies and taken (words).

    ``copies`` says how often the mix holds the document.  The draw depends
    on ids and ``seed`` alone, so reruns agree.  Null and empty texts have
    size 0; a null source is a source of its own; rows that repeat an id are
    drawn together.  All columns of ``docs`` are kept, but for one named ``mix``.
    """
    docs = docs.drop("mix")
    text = F.col(text_column)
    quality = plainness(text) if quality is None else F.greatest(F.coalesce(quality, F.lit(1e-6)), F.lit(1e-6))
    draw = F.xxhash64(F.lit(seed), F.col(id_column))
    uniform = (F.shiftrightunsigned(draw, 11).cast("double") + 0.5) / float(1 << 53)
    measured = F.struct(
        F.col(source_column).alias("source"),
        word_count(text).alias("size"),
        (-F.log(uniform) / quality).alias("key"),
        draw.alias("tie"),
    )
    key_range = F.floor((1 - F.exp(-F.col("key"))) * KEY_RANGES)
    table = saved(docs.select(measured.alias("m")).select("m.*").withColumn("key_range", key_range), "mix-sizes")

    ranges = table.groupBy("source", "key_range").agg(F.sum("size").alias("words"))
    sizes = ranges.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = (
        source_targets(sizes, weights, share, most)
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    )
    targets = saved(targets, "mix-targets")
    before = F.sum("words").over(Window.partitionBy("source").orderBy("key_range")) - F.col("words")
    meets = (F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words"))
    t = targets.select(F.col("source").alias("of"), "rest")
    met = ranges.withColumn("before", before).join(t, F.col("source").eqNullSafe(F.col("of"))).where(meets).drop("of", "words")
    met = saved(met.withColumnsRenamed({"source": "of", "key_range": "met_in"}), "mix-ranges")
    inside = table.join(met, F.col("source").eqNullSafe(F.col("of")) & (F.col("key_range") == F.col("met_in")))
    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("key", "tie").rowsBetween(Window.unboundedPreceding, 0))
    # a document is taken if that brings the words taken nearer to the target
    taken = inside.withColumn("so_far", F.col("before") + so_far).where(F.col("so_far") - F.col("size") / 2 <= F.col("rest"))
    last = taken.groupBy("source").agg(F.max("key").alias("last_key"))
    last = met.join(last, F.col("of").eqNullSafe(F.col("source")), "left").select(
        "of", F.coalesce("last_key", F.lit(-1.0)).alias("last_key"), "met_in"
    )
    plan = targets.join(last, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    plan = saved(plan.withColumnRenamed("source", "of").select(F.struct("*").alias("plan")), "mix-plan")

    own_range = F.floor((1 - F.exp(-F.col("m.key"))) * KEY_RANGES)
    drawn = (own_range < F.col("plan.met_in")) | ((own_range == F.col("plan.met_in")) & (F.col("m.key") <= F.col("plan.last_key")))
    copies = (F.col("plan.epochs") + F.coalesce(drawn, F.lit(False)).cast("int")).cast("int")
    mix = F.struct(
        F.col("m.size").alias("size"),
        F.col("plan.source_size").alias("source_size"),
        F.col("plan.target").alias("target"),
        copies.alias("copies"),
        (copies * F.col("m.size")).alias("taken"),
    )
    rows = docs.select(F.struct("*").alias("doc"), measured.alias("m"))
    joined = rows.join(plan, F.col("m.source").eqNullSafe(F.col("plan.of")), "left")
    return joined.select("doc.*", mix.alias("mix"))
