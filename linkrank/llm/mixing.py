"""Mix sources to target weights by systematic sampling.

Each source gets a share of the corpus by weight. Within a source, the expected
copies of its documents are summed up along a fixed order; with one random
offset for the source, a document is taken once for every integer that its
stretch of the running sum crosses. A document that makes up a large part of its
source is expected a whole number of times, so that no offset can spoil the total.
Everything is a built-in column expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.shared import rows_of, saved, text_key, word_count

#: Cells that one size class of a source is dealt into, so that no source is summed up in one task.
SLOTS = 1024
#: Random offsets drawn for each source; the one that brings its words closest to the target is used.
DRAWS = 16
#: A document with at least one part in so many of its source's words is taken a whole number of times set beforehand.
PARTS = 100


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3) -> DataFrame:
    """Target size of each source: (source, source_size, target).

    ``sizes`` has (source, source_size). Sources take the weights in turn, in code
    point order with null last, and share the total. A target stops at ``most``
    times its source's size; what it leaves is shared again by weight. That ends at
    one common size per unit of weight, which is the highest level reached when the
    sources are filled up in order of the room that they have per unit of weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    room = F.col("source_size") * F.lit(float(most))
    by_room = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = F.coalesce(F.sum("room").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    return (
        sizes.select("source", "source_size", weight.alias("weight"), room.alias("room"))
        .withColumn("level", (F.sum("source_size").over(everything) - filled) / open_weight)
        .withColumn("target", F.least("room", F.col("weight") * F.max("level").over(everything)))
        .select("source", "source_size", "target")
    )


def whole_copies(large: Column, target: Column, source_size: Column, most: int) -> Column:
    """Copies of a source's large documents: (left, rest, copies).

    ``large`` is an array of structs with ``size``, largest first. Each document gets
    the whole number of copies nearest to the current rate from which the documents after
    it can still reach the target. ``left`` words of the target and ``rest`` words of the
    source remain for the small documents.
    """

    def settle(state: Column, doc: Column) -> Column:
        rest = state["rest"] - doc["size"]
        rate = state["left"] / state["rest"]

        def choice(n: int) -> Column:
            left = state["left"] - doc["size"] * n
            missed = F.greatest(-left, left - rest * most, F.lit(0.0))
            return F.struct(missed.alias("missed"), F.abs(rate - n).alias("away"), F.lit(n).alias("n"))

        best = F.array_min(F.array(*[choice(n) for n in range(most + 1)]))["n"]
        return F.struct(
            (state["left"] - doc["size"] * best).alias("left"),
            rest.alias("rest"),
            F.concat(state["copies"], F.array(best)).alias("copies"),
        )

    start = F.struct(
        target.cast("double").alias("left"),
        source_size.cast("double").alias("rest"),
        F.array().cast("array<int>").alias("copies"),
    )
    return F.aggregate(large, start, settle)


def plan_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, seed: int = 7) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per row of ``docs`` (doc_id, text, source): doc_id, text_key, size
    (words; 0 for null text), source_size, target, copies. Documents run in order of
    their size class, so that every stretch of the running sum holds like sizes and the
    words taken come near the target. Documents that hold a hundredth of their source's
    words or more are settled first (see ``whole_copies``): only where a few of them are
    nearly all of a source can its words stay away from the target, by up to half of one of
    them. A source without words gives nothing. The same
    rows and seed always give the same mix. An empty table gives an empty plan.
    """
    sized = saved(
        docs.select(
            "doc_id", "source", word_count(F.col("text")).alias("size"), text_key(F.col("text")).alias("text_key")
        ),
        "mix-sizes",
    ).withColumns(
        {
            "size_class": F.floor(F.log2(F.col("size") + 1) * 8).cast("int"),
            "slot": F.pmod(F.xxhash64("doc_id", "text_key", F.lit(seed)), F.lit(SLOTS)).cast("int"),
        }
    )
    cells = sized.groupBy("source", "size_class", "slot").agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    targets = source_targets(cells.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most)
    before = Window.partitionBy("source").orderBy("size_class", "slot").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select("source", "size_class", "slot", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    sources = targets.select(F.col("source").alias("of_source"), "source_size", "target")
    cells = cells.join(sources, F.col("source").eqNullSafe(F.col("of_source"))).select(
        F.struct("source", "size_class", "slot").alias("cell"), "before", "source_size", "target"
    )
    rank = F.row_number().over(Window.partitionBy("source", "size_class", "slot").orderBy("size", "doc_id", "text_key"))
    ranked = sized.withColumn("rank", rank).withColumn("in_cell", F.struct("source", "size_class", "slot"))
    placed = saved(
        ranked.join(cells, F.col("in_cell") == F.col("cell")).withColumn("end", F.col("before") + F.col("rank")), "mix-places"
    )

    is_large = (F.col("size") > 0) & (F.col("size") * PARTS >= F.col("source_size"))
    large = F.sort_array(F.collect_list(F.when(is_large, F.struct("size", "end"))), asc=False)
    rates = (
        placed.groupBy("source", "source_size", "target")
        .agg(large.alias("large"))
        .withColumn("settled", whole_copies(F.col("large"), F.col("target"), F.col("source_size"), most))
        .select(
            F.col("source").alias("of_source"),
            F.map_from_arrays("large.end", "settled.copies").alias("whole"),
            F.when(F.col("settled.rest") > 0, F.greatest(F.lit(0.0), F.col("settled.left") / F.col("settled.rest")))
            .otherwise(0.0)
            .alias("rate"),
        )
    )
    rated = placed.join(rates, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")

    def copies(offset: Column) -> Column:
        """The number set beforehand, or the whole numbers between the start and the end of the document's stretch."""
        crossed = F.floor(F.col("end") * F.col("rate") + offset) - F.floor((F.col("end") - 1) * F.col("rate") + offset)
        return F.coalesce(F.try_element_at("whole", F.col("end")), F.least(crossed, F.lit(most)))

    draws = [F.pmod(F.xxhash64("source", F.lit(seed), F.lit(k)), F.lit(1024)) / 1024 for k in range(DRAWS)]
    missed = [F.abs(F.sum(F.col("size") * copies(d)) - F.first("target")).alias(f"missed_{k}") for k, d in enumerate(draws)]
    tried = rated.groupBy("source").agg(*missed)
    best = F.array_min(F.array(*[F.struct(F.col(f"missed_{k}").alias("missed"), d.alias("offset")) for k, d in enumerate(draws)]))
    offsets = tried.select(F.col("source").alias("of_source"), best["offset"].alias("offset"))
    return rated.join(offsets, F.col("source").eqNullSafe(F.col("of_source"))).select(
        "doc_id", "text_key", "size", "source_size", "target", copies(F.col("offset")).cast("int").alias("copies")
    )


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, seed: int = 7) -> DataFrame:
    """The mixed corpus: each document once for every copy taken, with the columns of ``docs``.

    Rows that repeat both id and text are one document, taken as often as all of them.
    """
    plan = plan_mix(docs, weights, most, seed).groupBy("doc_id", "text_key").agg(F.sum("copies").alias("__copies"))
    taken = rows_of(docs, plan.where("__copies > 0"), "__copies")
    return taken.withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(*docs.columns)
