"""Mixing sources to target weights by weighted fair queueing.

Each source's texts are shuffled by a keyed hash and queued.  A text finishes
at the virtual time at which its source has sent that many words at the pace of
its target; the mix is all texts of all queues in order of finish time, cut
at the total budget.  A source may be gone through ``passes`` times.

Sums up to a text are needed per source and over the whole mix.  Both are
taken in two steps: sums per slice of the order, added up over the slices,
and then sums inside each slice.  So no source, however large, is sorted
or summed in one task.

Results for odd input: a null text has size 0 and is never taken; a null
source is a source of its own, ordered last; repeated rows are texts of their
own; an empty table gives no rows; extra columns stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.llm.files import partitions, written
from carelens.llm.quality import words_of

WEIGHTS = (5, 2, 1)
SHARE = 1.5
PASSES = 2


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS,
                   share: float = SHARE, passes: int = PASSES) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in order of name, null last, have the weights in turn and divide
    ``share`` times all words.  No target exceeds ``passes`` times its source;
    what is over goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: float(weights[i % len(weights)]) for i, s in enumerate(order)}
    left, target = share * sum(sizes.values()), {}
    open_ones = set(order)
    while open_ones:
        per_weight = left / sum(weight[s] for s in open_ones)
        full = {s for s in open_ones if weight[s] * per_weight > passes * sizes[s]}
        for s in full or open_ones:
            target[s] = passes * sizes[s] if full else weight[s] * per_weight
        left -= sum(target[s] for s in full)
        open_ones = open_ones - full if full else set()
    return {s: float(target[s]) for s in order}


def running_sum(df: DataFrame, value: str, by: list[str], position: Column, order: list[str],
                slices: int) -> DataFrame:
    """``df`` with ``up_to``: the sum of ``value`` up to each row, in ``order`` within ``by``.

    ``position`` (0 to 1) rises with the order and deals rows into slices.
    """
    cut = F.least(F.floor(position * slices), F.lit(slices - 1)).cast("int")
    df = df.withColumn("_slice", cut)
    sums = df.groupBy(*by, "_slice").agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*(F.col(c).alias(f"_by_{c}") for c in by), F.col("_slice").alias("_at"),
                       F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*by, "_slice").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0)
    match = F.col("_slice") == F.col("_at")
    for c in by:
        match &= F.col(c).eqNullSafe(F.col(f"_by_{c}"))
    return (df.withColumn("_inside", F.sum(value).over(inside)).join(sums, match)
            .withColumn("up_to", F.col("_before") + F.col("_inside"))
            .drop("_slice", "_at", "_before", "_inside", *(f"_by_{c}" for c in by)))


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
             passes: int = PASSES, seed: str = "mix") -> DataFrame:
    """How much of each text the mix takes: one row per row of ``docs``, without its text.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` (of
    the source), ``finish`` (virtual time of the first pass; later passes
    follow at ``source_size / target``), ``times`` (passes taken) and
    ``taken`` (words taken).
    """
    spark = docs.sparkSession
    slices = 4 * partitions(spark)
    draw = F.xxhash64(F.lit(seed), "doc_id")
    sizes = written(docs.select("doc_id", "source",
                                F.size(words_of(F.col("text"))).cast("long").alias("size"),
                                draw.alias("_draw")), "mix-sizes")
    # One row per source reaches the driver, to divide the budget among them.
    totals = {r[0]: r[1] for r in sizes.groupBy("source").agg(F.sum("size")).collect()}
    target = source_targets(totals, weights, share, passes)
    rows = [(s, totals[s], target[s]) for s in totals]
    sources = spark.createDataFrame(rows, "_source string, source_size long, target double")
    position = F.col("_draw") / float(1 << 64) + 0.5
    queued = (running_sum(sizes, "size", ["source"], position, ["_draw", "doc_id"], slices)
              .join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "_draw"))
    pace = F.when(F.col("target") > 0, F.col("target"))
    queued = queued.withColumn("finish", F.col("up_to") / pace).drop("up_to")
    queued = written(queued, "mix-queue")
    finish = [F.col("finish") + k * F.col("source_size") / pace for k in range(passes)]
    end = _end_of_budget(queued, finish, share * sum(totals.values()), slices)
    times = sum((F.coalesce(f <= end, F.lit(False)).cast("long") for f in finish), F.lit(0))
    return queued.withColumn("times", F.when(F.col("size") > 0, times).otherwise(0)) \
        .withColumn("taken", F.col("times") * F.col("size"))


def _end_of_budget(queued: DataFrame, finish: list[Column], budget: float, slices: int) -> float:
    """The virtual time at which the mix in order of finish time reaches the budget.

    Sums per slice of time narrow the search to one slice, again and again,
    until the slice holds a single time.
    """
    events = queued.filter("size > 0").select(
        F.explode(F.array(*finish)).alias("time"), "size").filter("time is not null")
    low, high = events.agg(F.min("time"), F.max("time")).first()
    if low is None:
        return 0.0
    taken, end = 0, 0.0
    while True:
        width = (high - low) / slices
        cut = F.least(F.floor((F.col("time") - low) / width), F.lit(slices - 1)) if width > 0 \
            else F.lit(0)
        rows = (events.filter((F.col("time") >= low) & (F.col("time") <= high))
                .groupBy(cut.alias("cut"))
                .agg(F.sum("size"), F.min("time"), F.max("time")).orderBy("cut").collect())
        for _, size, first, last in rows:
            if taken + size > budget:
                if first == last or (first, last) == (low, high):
                    return end
                low, high = first, last
                break
            taken, end = taken + size, last
        else:
            return end


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                passes: int = PASSES, seed: str = "mix", time: str | None = None) -> DataFrame:
    """The mix itself: the taken rows of ``docs``, repeats included, in order of finish time.

    ``time`` names a column to add with the finish time, by which the order can
    be restored after the rows were written.
    """
    plan = plan_mix(docs, weights, share, passes, seed).filter("times > 0")
    pace = F.col("source_size") / F.col("target")
    turns = plan.select(
        F.col("doc_id").alias("_id"),
        F.explode(F.transform(F.sequence(F.lit(0), F.col("times") - 1),
                              lambda k: F.col("finish") + k * pace)).alias("_time"))
    mix = docs.join(turns, F.col("doc_id") == F.col("_id")).orderBy("_time", "_id").drop("_id")
    return mix.withColumnRenamed("_time", time) if time else mix.drop("_time")
