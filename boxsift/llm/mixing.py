"""Mix sources to target weights without sorting documents.

Each document has a fixed place in [0, 2^45) by the hash of its key. Sizes are
summed by source and the leading bits of that place; running sums over those
few buckets find the bucket where a source's budget ends, only that bucket is
cut finer, and so on. The result is one threshold per source: documents below
it are taken, by a plain filter. A larger budget takes a superset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxsift.llm.tables import replacing, written

WORD = r"[^\x20\x09-\x0D]+"
#: bits of the place that each refinement reads; 45 bits tell apart all but a handful of any 10^12 documents
LEVEL_BITS = 15
LEVELS = 3
PLACE_BITS = LEVEL_BITS * LEVELS


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def place(*keys: Column) -> Column:
    """Where a row stands in the fixed random order; equal keys share a place."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(7919), *keys), 64 - PLACE_BITS)


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """``(source, source_size, target)`` from rows ``(source, source_size)``.

    Sources in code point order, null last, take the weights in turn. The
    targets share the sum of all sizes by weight; a target stops at ``most``
    times its source's size, and what it leaves is shared by the others. That
    is one level L with ``target = min(most * size, L * weight)``, found by
    running sums in the order in which sources reach their limit.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int") + 1)
    limit = F.col("source_size") * F.lit(float(most))
    filled = Window.orderBy("full_at", F.col("source").isNull(), "source")
    return (sizes.withColumn("weight", weight).withColumn("limit", limit)
            .withColumn("full_at", F.col("limit") / F.col("weight"))
            .withColumn("limits_before", F.coalesce(F.sum("limit").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
            .withColumn("weight_left", F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("all_sizes", F.sum("source_size").over(Window.partitionBy()))
            .withColumn("level", (F.col("all_sizes") - F.col("limits_before")) / F.col("weight_left"))
            # the first source that the level does not fill fixes the level of all that follow
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"),
                                              F.struct("full_at", -F.col("weight_left"), "level"))).over(Window.partitionBy())["level"])
            .select("source", "source_size",
                    F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target")))


def thresholds(places: DataFrame, budgets: DataFrame) -> DataFrame:
    """``(source, cut, left)``: rows with ``place < cut`` hold about ``budget`` in size, ``left`` short of it.

    ``places`` has ``(source, place, size)``, ``budgets`` ``(source, budget)``.
    A source with less than its budget gets no row.
    """
    state = budgets.select("source", F.col("budget").cast("double").alias("left"), F.lit(0).cast("long").alias("prefix"))
    for level in range(LEVELS):
        shift = PLACE_BITS - LEVEL_BITS * (level + 1)
        inside = places if level == 0 else places.alias("p").join(
            state.alias("s"), F.col("p.source").eqNullSafe(F.col("s.source"))
            & (F.shiftright("p.place", shift + LEVEL_BITS) == F.col("s.prefix"))).select("p.*")
        histogram = inside.groupBy("source", F.shiftright("place", shift).alias("bucket")).agg(F.sum("size").alias("size"))
        running = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
        # the boundary bucket is the first whose running sum reaches the budget
        found = (histogram.withColumn("upto", running).alias("h")
                 .join(state.alias("s"), F.col("h.source").eqNullSafe(F.col("s.source")))
                 .where(F.col("h.upto") >= F.col("s.left"))
                 .groupBy("h.source").agg(F.min(F.struct("h.bucket", "h.upto", "h.size", "s.left")).alias("b")))
        found = found.select("source", (F.col("b.left") - (F.col("b.upto") - F.col("b.size"))).alias("left"),
                             F.col("b.bucket").alias("prefix"), F.col("b.size").alias("size"))
        state = written(found, "mix-boundary")
    take_last = F.col("left") * 2 >= F.col("size")
    return state.select("source", (F.col("prefix") + take_last.cast("long")).alias("cut"),
                        F.when(take_last, F.lit(0.0)).otherwise(F.col("left")).alias("left"))


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
        weights: tuple[int, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """Every document with how often the mix takes it.

    Adds ``size`` (words; null text: 0), ``source_size``, ``target`` and
    ``copies`` (0 to ``most``); ``copies * size`` sums to about the target in
    each source. All of a source's documents are taken ``floor(target /
    source_size)`` times, those below its threshold once more. Where a long
    document at the threshold stays out, a second threshold over the short
    documents behind it fills the gap. The choice depends on key, text and the
    source's sizes only, so reruns agree, and repeated rows are taken alike. A
    null source is a source of its own. Like-named columns of the input are
    replaced; an empty input gives no rows.
    """
    narrow = written(docs.select(F.col(source).cast("string").alias("source"), place(F.col(key), F.col(text)).alias("place"),
                                 word_count(F.col(text)).alias("size")), "mix-sizes")
    sizes = narrow.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = written(source_targets(sizes, weights, most), "mix-targets")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0)
    targets = targets.withColumn("whole", F.least(whole, F.lit(most)).cast("int"))
    budgets = targets.select("source", (F.col("target") - F.col("whole") * F.col("source_size")).alias("budget"))
    cuts = written(thresholds(narrow, budgets.where("budget > 0.5")), "mix-cuts")
    behind = narrow.alias("n").join(cuts.alias("c"), F.col("n.source").eqNullSafe(F.col("c.source"))
                                    & (F.col("n.place") >= F.col("c.cut")) & _short("n.size", "c.left")).select("n.*")
    fills = thresholds(behind, cuts.select("source", F.col("left").alias("budget")).where("budget > 0.5"))
    plan = written(
        targets.alias("t").join(cuts.alias("c"), F.col("t.source").eqNullSafe(F.col("c.source")), "left")
        .join(fills.alias("f"), F.col("t.source").eqNullSafe(F.col("f.source")), "left")
        .select(F.struct("t.source", "t.source_size", "t.target", "t.whole", F.coalesce("c.cut", F.lit(0)).alias("cut"),
                         F.coalesce("c.left", F.lit(0.0)).alias("gap"),
                         # too few short documents behind the threshold: all of them
                         F.coalesce("f.cut", F.lit(1 << PLACE_BITS)).alias("fill_cut")).alias("mix_plan")), "mix-plan")
    sized = docs.select("*", F.struct(word_count(docs[text]).alias("size"), place(docs[key], docs[text]).alias("place"),
                                      docs[source].cast("string").alias("source")).alias("mix_row"))
    joined = sized.join(plan, F.col("mix_plan.source").eqNullSafe(F.col("mix_row.source")))
    at = F.col("mix_row.place")
    extra = (at < F.col("mix_plan.cut")) | ((at < F.col("mix_plan.fill_cut")) & _short("mix_row.size", "mix_plan.gap"))
    return replacing(joined, {
        "size": F.col("mix_row.size"), "source_size": F.col("mix_plan.source_size"), "target": F.col("mix_plan.target"),
        "copies": F.col("mix_plan.whole") + extra.cast("int")}).drop("mix_plan", "mix_row")


def _short(size: str, gap: str):
    """Short enough that a few such documents fill the gap closely."""
    return (F.col(gap) > 0) & (F.col(size) * 8 <= F.col(gap))
