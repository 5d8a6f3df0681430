"""Mix sources to target weights by capped water-filling.

Every source gets a share of the mixture in proportion to its weight, but
no more than ``max_epochs`` times its own size.  What a clamped source
cannot use goes to the others by weight, until no share exceeds its clamp.
With sources ordered by clamp per unit of weight this needs no loop: if
the first k sources are clamped, the others share one level per unit of
weight, and the true level is the greatest of those over all k.

A source's target is then met with whole repetitions of every document
plus a seeded draw for the fraction.  Documents are ordered by a hash of
id and text, and those up to a cut are drawn once more.  Documents larger
than 1/256 of their source are drawn first, as a cut among them could miss
the target widely; there are at most 256 a source.  At last the one
decision is changed that brings the source closest to its target.  The cut is found from sums over 4,096 hash ranges, so
no task ever holds a whole source.

Defined results: null text has size 0; null is a source of its own and
comes last; documents of size 0 are repeated like any other but add no
words; rows alike in id and text share one draw; an empty table gives an
empty mixture.  Other columns pass through untouched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.text import stored, whole_text, words

RANGE_BITS = 12
LARGE_PARTS = 256
_DRAW_BITS = 63


def draw(doc_id: str, text: str, seed: int) -> Column:
    """A document's place in the seeded order: a non-negative 63-bit number."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)), 1)


def source_targets(totals: DataFrame, weights: Sequence[float], share: float,
                   max_epochs: float) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    Weights are dealt to the sources in order of their names, null last,
    and repeat when there are more sources than weights.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    dealt = F.array(*[F.lit(float(w)) for w in weights])
    weighted = totals.select(
        "source", "source_size",
        F.element_at(dealt, (F.row_number().over(by_name) - 1) % len(weights) + 1).alias("weight"),
        (F.col("source_size") * float(max_epochs)).alias("clamp"))
    everything = Window.partitionBy()
    filled_first = (Window.orderBy(F.col("clamp") / F.col("weight"), F.asc_nulls_last("source"))
                    .rowsBetween(Window.unboundedPreceding, -1))
    goal = F.sum("source_size").over(everything) * float(share)
    clamped = F.coalesce(F.sum("clamp").over(filled_first), F.lit(0.0))
    open_weight = (F.sum("weight").over(everything)
                   - F.coalesce(F.sum("weight").over(filled_first), F.lit(0.0)))
    levelled = weighted.withColumn("level", (goal - clamped) / open_weight)
    return levelled.select(
        "source", "source_size",
        F.least("clamp", F.max("level").over(everything) * F.col("weight")).alias("target"))


def mixture_plan(documents: DataFrame, folder: str, *, weights: Sequence[float] = (3, 1, 2),
                 share: float = 1.5, max_epochs: float = 2.0, seed: int = 17,
                 doc_id: str = "doc_id", text: str = "text",
                 source: str = "source") -> tuple[DataFrame, DataFrame]:
    """Sizes per document, and per source its target and which documents to draw.

    The first table has doc_id, source, size and draw; the second source,
    source_size, target, whole (repetitions of every document), and the rule
    for one more: draws up to ``cut``, the other way round for ``exceptions``.
    """
    sized = stored(documents.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
        F.size(words(whole_text(text))).cast("long").alias("size"),
        draw(doc_id, text, seed).alias("draw")), folder, "sizes")

    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(stored(totals, folder, "totals"), weights, share, max_epochs)
    whole = F.when(F.col("source_size") > 0,
                   F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    targets = stored(targets.withColumn("whole", whole.cast("long"))
                     .withColumn("fraction", F.col("target") - F.col("whole") * F.col("source_size")),
                     folder, "targets")
    t = targets.select(F.col("source").alias("t_source"), "source_size", "fraction")
    placed = sized.join(t, F.col("source").eqNullSafe(F.col("t_source"))).drop("t_source")
    is_large = F.col("size") * LARGE_PARTS > F.col("source_size")

    # Large documents first: at most LARGE_PARTS a source.
    by_source, up_to = Window.partitionBy("source"), Window.partitionBy("source").orderBy("draw")
    large = stored(
        placed.where(is_large)
        .withColumn("room", F.sum("size").over(by_source) * F.col("fraction") / F.col("source_size"))
        .withColumn("chosen", F.sum("size").over(up_to) - F.col("size") / 2 <= F.col("room"))
        .select("source", "draw", "size", "chosen"), folder, "large")
    spent = (large.where("chosen").groupBy(F.col("source").alias("s_source"))
             .agg(F.sum("size").alias("spent")))
    rooms = stored(
        t.join(spent, F.col("t_source").eqNullSafe(F.col("s_source")), "left")
        .select(F.col("t_source").alias("r_source"),
                (F.col("fraction") - F.coalesce("spent", F.lit(0))).alias("room")), folder, "rooms")

    # The others by hash range, up to the range in which the room runs out.
    shift = _DRAW_BITS - RANGE_BITS
    small = placed.where(~is_large)
    earlier = (Window.partitionBy("source").orderBy("range")
               .rowsBetween(Window.unboundedPreceding, -1))
    ranges = (small.groupBy("source", F.shiftright("draw", shift).alias("range"))
              .agg(F.sum("size").alias("range_size"))
              .withColumn("before", F.coalesce(F.sum("range_size").over(earlier), F.lit(0))))
    crossing = stored(
        ranges.join(rooms, F.col("source").eqNullSafe(F.col("r_source")))
        .where((F.col("before") <= F.col("room"))
               & (F.col("room") < F.col("before") + F.col("range_size")))
        .select(F.col("source").alias("c_source"), F.col("range").alias("c_range"),
                (F.col("room") - F.col("before")).alias("room")), folder, "crossing")
    inside = (small.join(crossing, F.col("source").eqNullSafe(F.col("c_source"))
                         & (F.shiftright("draw", shift) == F.col("c_range")))
              .withColumn("used", F.sum("size").over(up_to))
              .where(F.col("used") <= F.col("room"))
              .groupBy(F.col("source").alias("i_source"))
              .agg(F.max("draw").alias("last")))
    # Without a crossing the room holds all the small documents, or none.
    end = F.coalesce("last", F.shiftleft("c_range", shift) - 1,
                     F.when(F.col("r_room") > 0, F.lit((1 << _DRAW_BITS) - 1)), F.lit(-1))
    ends = stored(
        rooms.withColumnRenamed("room", "r_room")
        .join(crossing, F.col("r_source").eqNullSafe(F.col("c_source")), "left")
        .join(inside, F.col("r_source").eqNullSafe(F.col("i_source")), "left")
        .select(F.col("r_source").alias("n_source"), "r_room", end.alias("cut")), folder, "ends")

    # Then change the one decision that brings the source closest to its target.
    ended = small.join(ends, F.col("source").eqNullSafe(F.col("n_source")))
    kept = (ended.where(F.col("draw") <= F.col("cut")).groupBy(F.col("source").alias("k_source"))
            .agg(F.sum("size").alias("kept")))
    gaps = stored(ends.join(kept, F.col("n_source").eqNullSafe(F.col("k_source")), "left")
                  .select(F.col("n_source").alias("g_source"),
                          (F.col("r_room") - F.coalesce("kept", F.lit(0))).alias("gap")),
                  folder, "gaps")
    decided = (ended.select("source", "draw", "size", (F.col("draw") <= F.col("cut")).alias("chosen"),
                            F.lit(False).alias("is_large"))
               .unionByName(large.withColumn("is_large", F.lit(True))))
    miss = F.abs(F.col("gap") - F.when(F.col("chosen"), -F.col("size")).otherwise(F.col("size")))
    changed = (decided.join(gaps, F.col("source").eqNullSafe(F.col("g_source")))
               .where(miss < F.abs("gap"))
               .groupBy("source").agg(F.min(F.struct(miss.alias("miss"), "draw", "is_large")).alias("best"))
               .select("source", "best.draw", "best.is_large"))
    changed = stored(changed, folder, "changed")
    turned = changed.select(F.col("source").alias("h_source"), F.col("draw").alias("h_draw"))
    settled = (large.join(turned, F.col("source").eqNullSafe(F.col("h_source"))
                          & (F.col("draw") == F.col("h_draw")), "left")
               .join(ends, F.col("source").eqNullSafe(F.col("n_source")))
               .where((F.col("chosen") != F.col("h_draw").isNotNull())
                      != (F.col("draw") <= F.col("cut"))))
    exceptions = (settled.select("source", "draw")
                  .unionByName(changed.where(~F.col("is_large")).select("source", "draw"))
                  .groupBy(F.col("source").alias("e_source"))
                  .agg(F.collect_set("draw").alias("exceptions")))
    plan = (targets.join(ends, F.col("source").eqNullSafe(F.col("n_source")))
            .join(exceptions, F.col("source").eqNullSafe(F.col("e_source")), "left")
            .select("source", "source_size", "target", "whole", "cut",
                    F.coalesce("exceptions", F.array().cast("array<long>")).alias("exceptions")))
    return sized, stored(plan, folder, "plan")


def repetitions(place: Column, prefix: str = "") -> Column:
    """How often the mixture takes a document, given its source's plan columns."""
    drawn = ((place <= F.col(f"{prefix}cut"))
             != F.array_contains(F.col(f"{prefix}exceptions"), place))
    return F.col(f"{prefix}whole") + drawn.cast("long")


def mixed_sizes(documents: DataFrame, folder: str, **options) -> DataFrame:
    """One row per document: its size, its source's size and target, the words taken."""
    sized, plan = mixture_plan(documents, folder, **options)
    plan = plan.withColumnRenamed("source", "p_source")
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("p_source")))
            .select("doc_id", "size", "source_size", "target",
                    (repetitions(F.col("draw")) * F.col("size")).alias("taken")))


def mix(documents: DataFrame, folder: str, *, seed: int = 17, doc_id: str = "doc_id",
        text: str = "text", source: str = "source", **options) -> DataFrame:
    """The mixture itself: every document as many times as it is taken."""
    _, plan = mixture_plan(documents, folder, seed=seed, doc_id=doc_id, text=text,
                           source=source, **options)
    plan = plan.select(*[F.col(c).alias(f"__mix_{c}") for c in plan.columns])
    taken = repetitions(draw(doc_id, text, seed), "__mix_")
    joined = documents.join(plan, F.col(source).eqNullSafe(F.col("__mix_source")))
    return (joined.withColumn("__mix_copies", F.explode(F.array_repeat(F.lit(1), taken.cast("int"))))
            .select(*[documents[c] for c in documents.columns]))
