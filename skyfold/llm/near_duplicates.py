"""Group near-duplicate documents with circulant MinHash.

Each document is its set of five-word shingles.  Two permutations give all
coordinates of its signature: the first scatters the shingles over a ring,
and the second, turned by one more step for every coordinate, picks the
smallest.  Bands of coordinates that two documents share make them
candidates.

Documents with equal sets are one class from the start.  Within a band's
bucket not all pairs are compared: each member meets the bucket's hub, the
member that shares most buckets with others, which for copies of one
original is close to that original.  Buckets that stay in many groups get
another hub.  What is still apart afterwards is compared member by member,
but only across groups, and only where the shingles that no other such
document holds leave enough to share.  Every link is confirmed on the full
sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfold.llm.components import connected_components
from skyfold.llm.features import each_text
from skyfold.llm.sources import map_batches, read_documents, stored

SHINGLE_WORDS = 5
#: Two documents are linked from this similarity on, in hundredths.
SIMILARITY = 85
#: At a similarity of 0.85, all bands differ for one pair in a hundred thousand.
BANDS, ROWS = 20, 5
#: Buckets get up to this many hubs; later ones link few members that the first ones did not.
HUB_TURNS = 2
#: Shingles of a text whose coordinates are computed together.
_TOGETHER = 2048
#: Shingles of a very long text that are hashed together.
_STRETCH = 1 << 16

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)


def _ring(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = 2 * n
        out = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            out.append(np.multiply.accumulate(steps))
        _powers = out[0], out[1]
    return _powers


def _scatter(x: np.ndarray) -> np.ndarray:
    """The first permutation, over 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def shingle_set(data: np.ndarray) -> np.ndarray:
    """The distinct 64-bit hashes of a text's five-word shingles, sorted.

    Fewer words make one shingle; a text without words has none.
    """
    blank = _BLANK[data]
    word = ~blank
    starts = np.flatnonzero(word & np.concatenate([[True], blank[:-1]])) if len(data) else np.zeros(0, np.int64)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    # words one blank apart: drop every blank but the one before a word
    keep = word.copy()
    keep[starts[1:] - 1] = True
    text = np.where(word[keep], _LOWER[data[keep]], np.uint8(32))
    gaps = np.flatnonzero(text == 32)
    first, end = np.concatenate([[0], gaps + 1]), np.concatenate([gaps, [len(text)]])
    n = max(1, len(first) - SHINGLE_WORDS + 1)
    first, end = first[:n], end[len(first) - n :]
    found = []
    for start in range(0, n, _STRETCH):
        some = slice(start, start + _STRETCH)
        base, last = first[start], end[some][-1]
        part = text[base:last]
        powers, inverse = _ring(len(part) + 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[part] * powers[: len(part)], dtype=np.uint64)])
        found.append(np.unique(_scatter((sums[end[some] - base] - sums[first[some] - base]) * inverse[first[some] - base])))
    return found[0] if len(found) == 1 else np.unique(np.concatenate(found))


def signature(shingles: np.ndarray) -> np.ndarray:
    """Circulant MinHash: coordinate k is the least second permutation of (shingle + k)."""
    places = (shingles >> np.uint64(32)).astype(np.uint32)
    turns = np.arange(BANDS * ROWS, dtype=np.uint32)[:, None]
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, dtype=np.uint32)
    for start in range(0, len(places), _TOGETHER):
        x = places[start : start + _TOGETHER] + turns
        x *= np.uint32(0x85EBCA6B)
        x ^= x >> np.uint32(15)
        x *= np.uint32(0xC2B2AE35)
        x ^= x >> np.uint32(16)
        least = np.minimum(least, x.min(axis=1))
    return least


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, bands = [], [], []
        for data in each_text(batch):
            shingles = shingle_set(data)
            sizes.append(len(shingles))
            if len(shingles):
                keys.append(np.array([shingles.sum(), np.bitwise_xor.reduce(_scatter(shingles + np.uint64(1)))]).tobytes())
                rows = signature(shingles).reshape(BANDS, ROWS).astype(np.uint64)
                mixed = np.arange(1, BANDS + 1, dtype=np.uint64)
                for column in rows.T:
                    mixed = _scatter(mixed * np.uint64(0x9E3779B97F4A7C15) + column)
                bands.append(mixed.astype(np.int64))
            else:
                keys.append(None)
                bands.append(np.zeros(0, np.int64))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                pa.array(bands, pa.list_(pa.int64())),
            ],
            names=["doc_id", "n_shingles", "set_key", "bands"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            rows = batch.slice(start, 500)
            sets = [shingle_set(data).tobytes() for data in each_text(rows)]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(sets, pa.binary())], names=["doc_id", "shingles"])


def _each_shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_id, shingles in zip(batch.column("doc_id"), batch.column("shingles")):
            hashes = np.frombuffer(shingles.as_buffer(), dtype=np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(hashes), doc_id.as_py())), pa.array(hashes)], names=["id", "shingle"])


def _own_shingles(sets: DataFrame) -> DataFrame:
    """``id, own``: how many shingles of each set are in no other set."""
    listed = map_batches(sets, _each_shingle, "id bigint, shingle bigint")
    single = listed.groupBy("shingle").agg(F.count("*").alias("n"), F.min("id").alias("id")).filter("n = 1")
    return single.groupBy("id").agg(F.count("*").alias("own"))


def _linkable(members: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """``id, own`` of the members whose own shingles leave enough to share with another.

    Without the members that cannot link, more shingles of the others are
    their own, so a second look excludes more.
    """
    left = members.select("id", "size").distinct()
    for _ in range(2):
        own = _own_shingles(sets.join(left.select(F.col("id").alias("doc_id")), "doc_id", "left_semi"))
        left = stored(
            left.select("id", "size").join(own, "id", "left").fillna(0, ["own"])
            .filter(100 * (F.col("size") - F.col("own")) >= similarity * F.col("size")),
            "linkable-members",
        )
    return left.select("id", "own")


def _confirm(similarity: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b")):
                a, b = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (a, b))
                at = np.minimum(np.searchsorted(b, a), len(b) - 1)
                both = int((b[at] == a).sum())
                linked.append(100 * both >= similarity * (len(a) + len(b) - both))
            yield pa.RecordBatch.from_arrays(
                [c.filter(pa.array(linked, pa.bool_())) for c in (batch.column("a"), batch.column("b"))], names=["a", "b"]
            )

    return confirm


def near_duplicate_groups(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: int = SIMILARITY
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every document.

    Documents are linked when 100 times the shingles they share reach
    ``similarity`` times those either has.  The component is the smallest id
    that links lead to, and that document is kept.  Null, empty and blank
    texts have no shingles and stand alone.  Rows that share an id are one
    document in each other's components.
    """
    rows = documents.select(
        F.col(id_column).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )
    signed = stored(
        map_batches(rows, _signatures, "doc_id bigint, n_shingles bigint, set_key binary, bands array<bigint>"), "signatures"
    )
    classes = stored(
        signed.filter("set_key is not null").groupBy("set_key").agg(
            F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands")
        ),
        "shingle-classes",
    )
    entries = classes.select(F.col("first_id").alias("id"), "size", F.posexplode("bands").alias("band", "value"))
    shared = entries.groupBy("band", "value").agg(F.count("*").alias("members")).filter("members > 1")
    members = stored(entries.join(shared, ["band", "value"]), "bucket-members")
    weight = members.groupBy("id").agg(F.sum("members").alias("weight"))
    members = stored(members.join(weight, "id").withColumn("component", F.col("id")).drop("members"), "weighted-members")
    # the members grow with the documents, so they are never broadcast, however few they are
    texts = rows.join(members.select(F.col("id").alias("doc_id")).distinct().hint("merge"), "doc_id", "left_semi")
    sets = stored(map_batches(texts, _sets, "doc_id bigint, shingles binary").dropDuplicates(["doc_id"]), "shingle-sets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        both = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")), "a").join(
            sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")), "b"
        )
        return stored(map_batches(both, _confirm(similarity), "a bigint, b bigint"), "confirmed-links")

    links, total = None, members.count()
    for turn in range(HUB_TURNS):
        # the first hub is the best connected member, later ones are drawn anew
        priority = F.col("weight") if turn == 0 else F.xxhash64("id", F.lit(turn))
        hubs = members.groupBy("band", "value").agg(
            F.max(F.struct(priority.alias("priority"), (-F.col("id")).alias("minus"), F.col("component"))).alias("hub")
        )
        pairs = members.join(hubs, ["band", "value"]).filter(F.col("component") != F.col("hub.component"))
        found = confirmed(pairs.select(F.col("id").alias("a"), (-F.col("hub.minus")).alias("b")))
        links = found if links is None else links.union(found)
        grouped = connected_components(links)
        members = stored(
            members.drop("component").join(grouped, "id", "left").withColumn("component", F.coalesce("component", "id")),
            "grouped-members",
        )
        parts = members.groupBy("band", "value", "component").count()
        sizes = parts.groupBy("band", "value").agg(F.sum("count").alias("n"), F.sum(F.col("count") * F.col("count")).alias("own"))
        left = sizes.agg(F.coalesce(F.sum(F.col("n") * F.col("n") - F.col("own")), F.lit(0))).first()[0]
        if left <= 2 * total:
            break
    # the largest group of a bucket need not meet itself again: the others meet all of the bucket outside their own group
    buckets = parts.groupBy("band", "value").agg(
        F.count("*").alias("groups"), F.max(F.struct("count", "component")).alias("largest")
    ).filter("groups > 1").select("band", "value", F.col("largest.component").alias("largest"))
    apart = members.join(buckets, ["band", "value"])
    details = classes.select(F.col("first_id").alias("id"), "bands").join(_linkable(apart, sets, similarity), "id")
    apart = stored(apart.join(details, "id").withColumn("common", F.col("size") - F.col("own")).drop("own", "weight"), "apart")
    most_shared = F.least("x.common", "y.common")
    same_band = F.zip_with("x.bands", "y.bands", lambda a, b: a == b)
    across = apart.filter("component != largest").alias("x").join(
        apart.alias("y"),
        (F.col("x.band") == F.col("y.band")) & (F.col("x.value") == F.col("y.value"))
        & (F.col("x.component") != F.col("y.component"))
        & ((F.col("y.component") == F.col("y.largest")) | (F.col("x.id") < F.col("y.id")))
        & (100 * most_shared >= similarity * (F.col("x.size") + F.col("y.size") - most_shared))
        # a pair meets in the first band that it shares
        & (F.array_position(same_band, True) == F.col("x.band") + 1),
    )
    more = confirmed(across.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")))
    grouped = connected_components(links.union(more))
    found = classes.join(grouped, classes["first_id"] == grouped["id"], "left").select(
        "set_key", F.coalesce("component", "first_id").alias("component_id")
    )
    return signed.join(found, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.col("doc_id") == F.coalesce("component_id", "doc_id")).alias("kept"),
    )


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents of a folder."""
    return near_duplicate_groups(read_documents(spark, source_dir))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, with its own columns; documents without an id stay."""
    kept = near_duplicate_groups(documents).filter("coalesce(kept, true)").select(F.col("doc_id").alias("kept_id")).distinct()
    return documents.join(kept, documents["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")
