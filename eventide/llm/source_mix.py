"""Mixing sources to target weights by capped water-filling.

Every source gets a share of the mix in proportion to its weight, but never
more than ``max_epochs`` times its own size; what a capped source cannot take
is shared again among the others by weight, until none is above its cap.  The
share of a source is then taken in whole repetitions of all its documents plus
a fractional one: documents follow in a seeded random order until the share is
used up, and the last of them gives only the words still missing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.tables import read_corpus, staged

#: Parts of the random order of a source. Only one part per source is ever sorted.
PARTS = 1 << 16
WEIGHTS = (5.0, 2.0, 1.0)


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def water_level(sources: DataFrame, total: float) -> float:
    """The level at which ``min(cap, level * weight)`` sums to ``total`` over all sources.

    ``sources`` has columns ``weight`` and ``cap``.  Each step is one
    aggregate over the sources; the level only rises, and every step but the
    last caps at least one more source.  Infinite if all caps together stay
    below ``total``.
    """
    level, capped = 0.0, -1
    while True:
        full = F.col("cap") <= F.col("weight") * level
        row = sources.agg(F.count_if(full).alias("n"), F.sum(F.when(full, F.col("cap"))).alias("used"),
                          F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        if row["n"] == capped:
            return level
        if not row["weight"]:
            return math.inf
        level, capped = (total - (row["used"] or 0.0)) / row["weight"], row["n"]


def cycled_weights(sources: DataFrame, column: str, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Give the distinct values of ``column``, in code-point order and null last, repeating weights."""
    ordered = sources.select(column).distinct().orderBy(F.col(column).asc_nulls_last())
    schema = T.StructType([T.StructField(column, sources.schema[column].dataType),
                           T.StructField("weight", T.DoubleType())])
    return sources.sparkSession.createDataFrame(
        ordered.rdd.zipWithIndex().map(lambda x: (x[0][0], weights[x[1] % len(weights)])), schema)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, max_epochs: int = 2,
                seed: int = 17, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                keep: tuple[str, ...] = ()) -> DataFrame:
    """How many words of each document the mix takes.

    The mix has ``share`` times the words of all documents.  Returns one row
    per input row: the id, ``size`` (words), ``source_size``, ``target`` (of
    the source), ``taken`` (words taken, repetitions counted) and the columns
    in ``keep``.  Null texts have size 0 and give nothing.  Null is a source
    of its own.  Repeated rows are documents of their own.  The order depends
    on ids and sizes alone, so reruns agree.
    """
    source, part, draw = "_source", "_part", "_draw"
    sized = docs.select(
        F.col(id_col).alias("_id"), F.col(source_col).alias(source), word_count(F.col(text_col)).alias("_size"),
        F.struct(*[F.col(c) for c in (id_col, *keep)]).alias("_row"),
    ).withColumn(draw, F.xxhash64(F.lit(seed), F.col("_id"), F.col("_size"))
                 ).withColumn(part, F.pmod(F.col(draw), F.lit(PARTS)).cast("int"))

    parts = staged(sized.groupBy(source, part).agg(F.sum("_size").alias("words")), "mix-parts")
    totals = parts.groupBy(source).agg(F.sum("words").alias("source_size"))
    by_source = cycled_weights(totals, source, weights)
    named = totals.alias("t").join(by_source.alias("w"), F.col(f"t.{source}").eqNullSafe(F.col(f"w.{source}"))).select(
        f"t.{source}", "source_size", "weight", (F.col("source_size") * F.lit(float(max_epochs))).alias("cap"))
    named = staged(named, "mix-sources")
    total = share * (named.agg(F.sum("source_size")).first()[0] or 0)
    level = water_level(named, total)
    target = F.least(F.col("cap"), F.col("weight") * F.lit(level)) if math.isfinite(level) else F.col("cap")
    goals = named.withColumn("target", target).withColumn(
        "_whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    ).withColumn("_rest", F.round(F.col("target") - F.col("_whole") * F.col("source_size")).cast("long"))

    # the part of each source's order in which the fractional repetition ends
    order = Window.partitionBy(source).orderBy(part)
    ends = (parts.withColumn("_before", F.sum("words").over(order) - F.col("words")).alias("p")
            .join(goals.alias("g"), F.col(f"p.{source}").eqNullSafe(F.col(f"g.{source}")))
            .where((F.col("_before") <= F.col("_rest")) & (F.col("_rest") < F.col("_before") + F.col("words")))
            .select(f"p.{source}", F.col(part).alias("_cut"), "_before"))
    plan = goals.alias("g").join(ends.alias("e"), F.col(f"g.{source}").eqNullSafe(F.col(f"e.{source}")), "left").select(
        F.col(f"g.{source}").alias("_of"), "source_size", "target", "_whole", "_rest",
        F.coalesce("_cut", F.lit(PARTS)).alias("_cut"), F.coalesce("_before", F.lit(0)).alias("_before"))
    plan = staged(plan, "mix-plan")

    planned = sized.join(plan, F.col(source).eqNullSafe(F.col("_of")))
    apart = planned.where(F.col(part) != F.col("_cut")).withColumn(
        "_extra", F.when(F.col(part) < F.col("_cut"), F.col("_size")).otherwise(0))
    within = Window.partitionBy(source).orderBy(draw, "_id", "_size").rowsBetween(Window.unboundedPreceding, -1)
    missing = F.col("_rest") - F.col("_before") - F.coalesce(F.sum("_size").over(within), F.lit(0))
    cut = planned.where(F.col(part) == F.col("_cut")).withColumn(
        "_extra", F.greatest(F.lit(0), F.least(F.col("_size"), missing)))
    return apart.unionByName(cut).select(
        F.col("_row")[id_col].alias(id_col), F.col("_size").alias("size"), "source_size", "target",
        (F.col("_whole") * F.col("_size") + F.col("_extra")).cast("long").alias("taken"),
        *[F.col("_row")[c].alias(c) for c in keep])


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word, white space as it stands."""
    return F.array_join(F.slice(F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"), F.lit(1), n.cast("int")), "")


def mixed(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, max_epochs: int = 2,
          seed: int = 17, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself, with the columns of ``docs``.

    A document stands in it as often as ``mix_sources`` takes it, and not at
    all if that takes none of its words.  Where only some words are taken, the
    text ends after them.
    """
    rest = [c for c in docs.columns if c != text_col]
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(source_col).alias("source"),
                        F.struct(*rest).alias("rest"))
    plan = mix_sources(named, weights, share, max_epochs, seed, "id", keep=("text", "rest")).where("taken > 0")
    copies = plan.withColumn("before", F.explode(F.expr("sequence(0L, taken - 1, size)")))
    left = F.col("taken") - F.col("before")
    text = F.when(left >= F.col("size"), F.col("text")).otherwise(first_words(F.col("text"), left))
    return copies.select(*[text.alias(c) if c == text_col else F.col("rest")[c].alias(c) for c in docs.columns])


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150% of all documents' words takes from each document."""
    return mix_sources(read_corpus(spark, folder, "documents"))
