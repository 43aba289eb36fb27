"""Pack documents into training sequences by cutting-stock column generation.

A document longer than a sequence fills whole sequences; what is left over
is packed together with other leftovers.  Only the histogram of leftover
lengths matters for how many sequences that takes, and it has at most
``sequence_tokens`` entries however many documents there are.  A linear
program over packing patterns is solved on it: each round prices a new
pattern with a knapsack dynamic program over the dual values, until no
pattern can improve the solution.  The patterns' counts are rounded down,
the few pieces left are packed best fit, and the documents of each length
class, ranked, take their places in the patterns.

Sequences are padded to their full length except when their length is a
power of two.  Where a corpus has no small pieces to fill the gaps (say,
every document is a little over half a sequence), leftovers are cut: a
power-of-two head stands alone and the rest is packed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfold.llm.sources import in_slices, map_batches, read_documents, stored
from skyfold.llm.tokens import forget_encoders, text_encoder, tokenizer_file

#: Piece lengths are rounded up to this many classes for the linear program.
CLASSES = 256
#: Leftovers are cut while padding stays above this share of all packed tokens.
PADDING_GOAL = 0.01
#: Documents of one class are ranked in this many independent groups.
RANK_GROUPS = 256


def _best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The pattern of highest total price that fits: an unbounded knapsack."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        n = np.searchsorted(sizes, room, side="right")
        best[room] = best[room - 1]
        if n:
            values = prices[:n] + best[room - sizes[:n]]
            k = int(values.argmax())
            if values[k] > best[room] + 1e-12:
                best[room], choice[room] = values[k], k
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= sizes[choice[room]]
    return float(best[capacity]), pattern


def column_generation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 5e-3
) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one a column) and how often each is used, to cover ``demand`` pieces of ``sizes``.

    Revised simplex.  Its first patterns fill sequences as well as the sizes
    still in demand allow, large pieces first, each used until one size runs
    out.  It stops when the pieces' volume or the priced pattern proves the
    solution within ``gap`` of the optimum.  Demands are raised by tiny
    distinct amounts, so that no two sizes run out at once and the simplex
    cannot cycle.
    """
    demand = demand + 1e-4 * (1 + np.modf(np.arange(1, len(sizes) + 1) * 0.6180339887)[0])
    basis = np.diag(capacity // sizes).astype(float)
    inverse, left = np.diag(1 / np.diag(basis)), demand.copy()

    def times(pattern: np.ndarray) -> np.ndarray:
        # einsum, not @: the driver's process has been forked, where threaded matrix routines may hang
        return np.einsum("ij,j->i", inverse, pattern)

    def enter(pattern: np.ndarray, direction: np.ndarray, leaving: int) -> np.ndarray:
        basis[:, leaving] = pattern
        row = inverse[leaving] / direction[leaving]
        updated = inverse - np.outer(direction, row)
        updated[leaving] = row
        return updated

    for _ in sizes:
        _, pattern = _best_pattern(sizes, np.where(left > 0, sizes * (1 + 0.1 * sizes / capacity), 0), capacity)
        uses = np.where(pattern > 0, left / np.maximum(pattern, 1), np.inf)
        out = int(uses.argmin())
        left = left - uses[out] * pattern
        left[out] = 0
        inverse = enter(pattern, times(pattern), out)
    used = np.maximum(times(demand), 0)
    for _ in range(5 * len(sizes)):
        if used.sum() <= (1 + gap) * (demand @ sizes) / capacity:
            break
        value, pattern = _best_pattern(sizes, np.maximum(inverse.sum(axis=0), 0), capacity)
        if value <= 1 + gap:
            break
        direction = times(pattern)
        grows = direction > 1e-9
        if not grows.any():
            break
        ratios = np.where(grows, used / np.where(grows, direction, 1), np.inf)
        leaving = int(ratios.argmin())
        used = used - ratios[leaving] * direction
        used[leaving] = ratios[leaving]
        used = np.maximum(used, 0)
        inverse = enter(pattern, direction, leaving)
    return basis, used


def _best_fit(sizes: np.ndarray, left: np.ndarray, capacity: int) -> list[np.ndarray]:
    """Pack the pieces that rounding left over, largest first, each into the fullest sequence with room."""
    rooms: list[list[np.ndarray]] = [[] for _ in range(capacity + 1)]
    for k in range(len(sizes) - 1, -1, -1):
        for _ in range(int(left[k])):
            room = next((r for r in range(sizes[k], capacity + 1) if rooms[r]), None)
            pattern = rooms[room].pop() if room is not None else np.zeros(len(sizes))
            pattern[k] += 1
            rooms[(capacity if room is None else room) - sizes[k]].append(pattern)
    return [p for room in rooms for p in room]


@dataclass
class PackingPlan:
    """Where the ranked pieces of each length class go."""

    sequence_tokens: int
    #: by leftover length: how many power-of-two heads are cut off
    heads: np.ndarray
    #: rows (class, first rank, end rank, pieces a sequence, first sequence)
    slots: list[tuple[int, int, int, int, int]] = field(default_factory=list)
    sequences: int = 0

    def pieces(self, n_tokens: int) -> list[tuple[int, int, int]]:
        """(start, length, class) of each piece of a document; class 0 stands alone."""
        whole, rest = divmod(n_tokens, self.sequence_tokens)
        out = [(i * self.sequence_tokens, self.sequence_tokens, 0) for i in range(whole)]
        start = whole * self.sequence_tokens
        for _ in range(self.heads[rest]):
            head = 1 << (rest.bit_length() - 1)
            out.append((start, head, 0))
            start, rest = start + head, rest - head
        if rest:
            out.append((start, rest, -(-rest * CLASSES // self.sequence_tokens)))
        return out


def plan_packing(lengths: dict[int, int], sequence_tokens: int = 2048) -> PackingPlan:
    """Plan from a histogram of document lengths modulo ``sequence_tokens``."""
    counts = np.zeros(sequence_tokens, dtype=np.int64)
    for length, n in lengths.items():
        counts[length] += n
    heads = np.zeros(sequence_tokens, dtype=np.int64)
    rest = np.arange(sequence_tokens)
    goal = PADDING_GOAL * max(1, int(counts @ rest))
    while True:
        plan = PackingPlan(sequence_tokens, heads)
        classes = -(-rest * CLASSES // sequence_tokens)
        demand = np.bincount(classes, weights=counts, minlength=CLASSES + 1).astype(np.int64)
        sizes = np.flatnonzero(demand[1:]) + 1
        if not len(sizes):
            return plan
        need = demand[sizes]
        basis, used = column_generation(sizes, need.astype(float), CLASSES)
        patterns = [(basis[:, j], int(used[j] + 1e-9)) for j in range(len(sizes)) if used[j] >= 1 - 1e-9]
        covered = sum((p * n for p, n in patterns), np.zeros(len(sizes)))
        patterns += [(p, 1) for p in _best_fit(sizes, np.maximum(need - covered, 0), CLASSES)]
        padding = sum(n for _, n in patterns) * sequence_tokens - int(counts @ rest)
        slack = [CLASSES - p @ sizes for p, _ in patterns]
        loose = {int(c) for (p, _), s in zip(patterns, slack) if s > 0.02 * CLASSES for c in sizes[p > 0]}
        cut = np.isin(classes, list(loose)) & (rest > 0) & (counts > 0)
        if padding <= goal or not cut.any():
            break
        heads = heads + cut
        rest = np.where(cut, rest - (1 << np.floor(np.log2(np.maximum(rest, 1))).astype(np.int64)), rest)
    taken = np.zeros(len(sizes), dtype=np.int64)
    for pattern, n in patterns:
        for k in np.flatnonzero(pattern):
            each = int(pattern[k])
            plan.slots.append((int(sizes[k]), int(taken[k]), int(taken[k]) + n * each, each, plan.sequences))
            taken[k] += n * each
        plan.sequences += n
    return plan


def _encode(content: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(content)
        end = np.array([end_id], dtype=encoder.dtype).tobytes()
        for rows in in_slices(batches):
            ids = [i + end for i in encoder.encode(rows.column(1).to_pylist())]
            sizes = pa.array([len(i) // encoder.width for i in ids], type=pa.int64())
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), sizes, pa.array(ids, type=pa.binary())], names=["doc_id", "doc_tokens", "ids"]
            )

    return encode


def _cut(plan: PackingPlan):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()
        for batch in batches:
            out: list[tuple] = []
            for doc_id, n, ids in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "doc_tokens", "ids"))):
                wide = np.frombuffer(ids, dtype=f"<u{len(ids) // n}").astype("<u4")
                out += [(doc_id, s, k, c, zlib.crc32(wide[s : s + k]), n) for s, k, c in plan.pieces(n)]
            names = ["doc_id", "start", "length", "class", "ids_crc32", "doc_tokens"]
            columns = zip(*out) if out else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, type=pa.int64()) for c in columns], names=names)

    return cut


def encode_documents(
    documents: DataFrame, tokenizer: str | None = None, end_id: int = 1, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Each document's id array with its end id: ``doc_id, doc_tokens, ids``, stored."""
    rows = documents.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    coded = map_batches(rows, _encode(tokenizer_file(tokenizer), end_id), "doc_id bigint, doc_tokens bigint, ids binary")
    return stored(coded, "encoded-documents")


def pack_documents(encoded: DataFrame, sequence_tokens: int = 2048) -> DataFrame:
    """Place every token of encoded documents (see ``encode_documents``) in exactly one sequence.

    Returns one row a piece: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset``.  A null text is a document of its end id alone;
    repeated rows are packed as often as they occur; an empty table gives no
    rows.
    """
    spark = encoded.sparkSession
    lengths = encoded.groupBy((F.col("doc_tokens") % sequence_tokens).cast("int").alias("rest")).count()
    plan = plan_packing({r["rest"]: r["count"] for r in lengths.collect()}, sequence_tokens)
    schema = "doc_id bigint, start bigint, length bigint, class bigint, ids_crc32 bigint, doc_tokens bigint"
    pieces = stored(
        map_batches(encoded, _cut(plan), schema).withColumn(
            "rank_group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(RANK_GROUPS))
        ),
        "packing-pieces",
    )
    groups = pieces.groupBy("class", "rank_group").count()
    before = Window.partitionBy("class").orderBy("rank_group").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select("class", "rank_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("ranks_before"))
    in_group = Window.partitionBy("class", "rank_group").orderBy("doc_id", "start", "ids_crc32", "length")
    ranked = (
        pieces.withColumn("rank_in_group", F.row_number().over(in_group) - 1)
        .join(groups, ["class", "rank_group"])
        .withColumn("rank", F.col("ranks_before") + F.col("rank_in_group"))
    )
    # class 0 stands alone; the slots of the others are bounded by the classes, not by the data
    alone = ranked.filter("class = 0").withColumn("sequence_id", F.col("rank") + plan.sequences)
    slots = spark.createDataFrame(
        plan.slots, "class bigint, first_rank bigint, end_rank bigint, each bigint, first_sequence bigint"
    )
    placed = (
        ranked.filter("class > 0").alias("p")
        .join(
            F.broadcast(slots).alias("s"),
            (F.col("p.class") == F.col("s.class"))
            & (F.col("p.rank") >= F.col("s.first_rank")) & (F.col("p.rank") < F.col("s.end_rank")),
        )
        .withColumn("sequence_id", F.expr("first_sequence + (rank - first_rank) div each"))
    )
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id"]
    before = (
        Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "ids_crc32")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    packed = placed.select(*columns).withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
    return packed.unionByName(alone.select(*columns, F.lit(0).cast("bigint").alias("offset")))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents of a folder into sequences of at most 2048 tokens."""
    return pack_documents(encode_documents(read_documents(spark, source_dir)))
