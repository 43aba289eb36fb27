"""Mix sources to target weights with a low-discrepancy schedule.

The mix is a schedule of equal-token slots.  Slot j takes the j-th point of
the golden-ratio sequence, and the source whose share of the target weights
covers that point fills it.  The points spread so evenly that every stretch
of the schedule, not only the whole, comes close to the weights.  Each
source lines up its documents in a shuffled order that depends on the data
alone; the r-th of its slots takes the r-th block of tokens of that line,
which starts over when it ends.  What is taken of a document is what the slots
take that its words fall into.  A source gives exactly its target, however
large the blocks are: its last block may be short, and the few blocks for
which it got no slot follow at the end of the schedule.

Counting words is the only work on texts.  Everything after it runs on one
small row a document; running totals are taken within hash ranges of a
source and then over the ranges, so no source has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfold.llm.sources import WORD, read_documents, stored

#: Target weights, given in turn to the sources in order of their names.
WEIGHTS = (5, 2, 1)
#: A source, and each of its documents, is repeated this often at most.
MOST_REPEATS = 3
#: Slots of the schedule; their size follows from the size of the corpus.
SLOTS = 1 << 20
#: Hash ranges in which a source's running totals are taken.
RANGES = 4096
_GOLDEN = 0.6180339887498949


def source_targets(sizes: DataFrame) -> DataFrame:
    """Token targets of sources (``source, source_size``; one row a source).

    Targets share the size of the whole corpus by weight.  A source stops at
    ``MOST_REPEATS`` times its size and the others share what it leaves.  In
    order of cap over weight, the capped sources come first, so one running
    total finds them all.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*map(F.lit, WEIGHTS))
    turn = F.row_number().over(by_name) - 1
    everything = Window.partitionBy()
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    total, weight = F.sum("source_size").over(everything), F.sum("weight").over(everything)
    rows = (
        sizes.withColumn("turn", turn)
        .withColumn("weight", F.get(weights, F.col("turn") % len(WEIGHTS)))
        .withColumn("cap", MOST_REPEATS * F.col("source_size"))
        .withColumn("left", total - F.coalesce(F.sum("cap").over(earlier), F.lit(0)))
        .withColumn("left_weight", weight - F.coalesce(F.sum("weight").over(earlier), F.lit(0)))
        .withColumn("capped", F.col("cap") * F.col("left_weight") < F.col("left") * F.col("weight"))
    )
    level = F.max(F.when(~F.col("capped"), F.col("left") / F.col("left_weight"))).over(
        everything
    )  # "left" over weight only falls among the sources that are not capped, so the first of them has the highest
    target = F.when(F.col("capped"), F.col("cap").cast("double")).otherwise(F.coalesce(level * F.col("weight"), F.lit(0.0)))
    return rows.select("source", "turn", "source_size", F.least(target, F.col("cap").cast("double")).alias("target"))


def schedule_slots(spark: SparkSession, targets: DataFrame, slots: int = SLOTS) -> DataFrame:
    """The schedule: ``slot, turn, rank``, with the source's turn and the rank of the slot among its own."""
    upper = Window.orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    share = F.sum("target").over(upper) / F.sum("target").over(Window.partitionBy())
    bounds = targets.filter("target > 0").select("turn", share.alias("upper"))
    ladder = bounds.agg(F.sort_array(F.collect_list(F.struct("upper", "turn"))).alias("ladder")).scalar()
    point = F.col("slot") * F.lit(_GOLDEN) % 1
    covered = F.filter("ladder", lambda step: step["upper"] > F.col("point"))
    filled = (
        spark.range(slots).select(F.col("id").alias("slot"), point.alias("point"), ladder.alias("ladder"))
        .select("slot", F.coalesce(F.get(covered, F.lit(0)), F.try_element_at("ladder", F.lit(-1)))["turn"].alias("turn"))
        .filter("turn is not null")
    )
    return filled.withColumn("rank", F.row_number().over(Window.partitionBy("turn").orderBy("slot")) - 1)


def _sized(documents: DataFrame, id_column: str, text_column: str, source_column: str) -> DataFrame:
    size = F.size(F.regexp_extract_all(F.coalesce(F.col(text_column), F.lit("")), F.lit(WORD), F.lit(0)))
    return documents.select(
        F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"), size.cast("bigint").alias("size"),
        _place(F.col(id_column)).alias("place"),
    )


def _place(doc_id: Column) -> Column:
    """A document's place in its source's shuffled line."""
    return F.xxhash64(doc_id, F.lit("mix"))


def words_taken(line: DataFrame, schedule: DataFrame, block: int) -> DataFrame:
    """What the slots of a schedule take of each document: ``turn, start, taken, first_slot``.

    ``line`` has the documents as they stand in their source's line: ``turn,
    start, size, source_size, taken_from_source``.  The slot of rank r takes
    ``block`` words from the r-th block on, the line starting over at its end,
    and none beyond ``taken_from_source``.  Documents of which nothing is
    taken are not returned.
    """
    laps = F.transform(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1)), lambda lap: lap * F.col("source_size") + F.col("start"))
    passes = (
        line.filter("size > 0").withColumn("from", F.explode(laps)).filter("`from` < taken_from_source")
        .withColumn("to", F.least(F.col("from") + F.col("size"), "taken_from_source"))
    )
    blocks = F.sequence(F.expr(f"`from` div {block}"), F.expr(f"(`to` - 1) div {block}"))
    shared = F.least("to", (F.col("rank") + 1) * block) - F.greatest("from", F.col("rank") * block)
    return (
        passes.select("turn", "start", "from", "to", F.explode(blocks).alias("rank")).join(schedule, ["turn", "rank"])
        .groupBy("turn", "start").agg(F.sum(shared).alias("taken"), F.min("slot").alias("first_slot"))
    )


def mix_documents(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    slots: int = SLOTS,
) -> DataFrame:
    """How many words of each document the mix takes, one row a document.

    Returns ``doc_id, source, place, size, source_size, target, taken,
    first_slot``; ``first_slot`` is where the document first enters the
    schedule (null if it never does).  Null sources form one source, which
    comes last.  Null and empty texts have size 0 and are never taken.
    """
    spark = documents.sparkSession
    sized = stored(_sized(documents, id_column, text_column, source_column), "mix-sizes")
    targets = stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))), "mix-targets")
    schedule = stored(schedule_slots(spark, targets, slots), "mix-schedule")
    total = targets.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    block = max(1, -(-total // slots))
    length = -(-total // block)
    schedule = schedule.filter(F.col("slot") < length)
    given = schedule.groupBy("turn").agg(F.count("*").alias("given"))
    plan = targets.join(given, "turn", "left").withColumn(
        "taken_from_source", F.least(F.round("target").cast("bigint"), MOST_REPEATS * F.col("source_size"))
    )
    plan = stored(plan.withColumn("given", F.coalesce("given", F.lit(0))), "mix-plan")
    blocks = F.ceil(F.col("taken_from_source") / block)
    late = plan.filter(blocks > F.col("given")).select("turn", F.explode(F.sequence("given", blocks - 1)).alias("rank"))
    late = late.select((length - 1 + F.row_number().over(Window.orderBy("rank", "turn"))).alias("slot"), "turn", "rank")
    schedule = schedule.unionByName(late)

    ranged = sized.withColumn("range", F.shiftrightunsigned("place", 64 - RANGES.bit_length() + 1))
    ranges = ranged.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("range_start", F.coalesce(F.sum("range_size").over(before), F.lit(0)))
    plan = ranges.alias("r").join(plan.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source"))).select(
        F.col("r.source").alias("source"), "range", "range_start", "turn", "source_size", "target", "taken_from_source"
    )
    within = Window.partitionBy("source", "range").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    lined_up = ranged.withColumn("start_in_range", F.coalesce(F.sum("size").over(within), F.lit(0)))
    line = stored(
        lined_up.alias("d")
        .join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.range") == F.col("p.range")))
        .select(
            "doc_id", "d.source", "place", "size", "source_size", "target", "turn", "taken_from_source",
            (F.col("range_start") + F.col("start_in_range")).alias("start"),
        ),
        "mix-line",
    )
    taken = words_taken(line, schedule, block).withColumn("has_words", F.lit(True))
    # a document without words starts where the next one does
    return line.withColumn("has_words", F.col("size") > 0).join(taken, ["turn", "start", "has_words"], "left").select(
        "doc_id", "source", "place", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("bigint")).alias("taken"), "first_slot"
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the mix takes of every document of a folder."""
    return mix_documents(read_documents(spark, source_dir)).drop("source", "place")


def keep_mixed_documents(documents: DataFrame) -> DataFrame:
    """Documents as often as the mix takes them, with their own columns.

    A document of which the mix takes a part is taken whole if that is half
    of it or more.  Documents that share an id are taken equally often.
    """
    mixed = mix_documents(documents).groupBy("doc_id").agg(F.sum("taken").alias("_taken"), F.sum("size").alias("_size"))
    times = mixed.select(
        F.col("doc_id").alias("_id"), F.round(F.try_divide("_taken", "_size")).cast("int").alias("_times")
    ).filter("_times > 0")
    return (
        documents.join(times, documents["doc_id"].eqNullSafe(times["_id"]))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times")))
        .select(*[documents[f"`{c}`"] for c in documents.columns])
    )
