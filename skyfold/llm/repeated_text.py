"""Remove text that repeats earlier text, by merging Burrows-Wheeler transforms of shards.

A byte goes if some 100-byte string that covers it also starts earlier: in a
document with a smaller id, or earlier in its own.

Sorting every suffix of a corpus is far too much work when most of it never
repeats, so the suffixes that can match are found first.  Every 100-byte
window names one short anchor inside it by content alone, so equal windows
name equal anchors.  Neighbouring windows with one anchor form a context.
Contexts that occur once by anchor cannot repeat and are done: a first pass
counts nothing but anchors, and a bitmap of those met again keeps nearly all
other contexts from being listed.  Of contexts equal as a whole, all but the
first are repeats.  What is left are anchors in
differing contexts, the rims of shared passages.  Those that differ from all
others on both sides of the anchor are done too.  The contexts left of an
anchor group are split into two shards, each shard's suffixes are sorted
into its transform, and the transforms are merged: the interleaving of the
two starts as one after the other and is refined symbol by symbol.  After 100
rounds, suffixes still in one block share 100 bytes; these blocks are the
repeated intervals, without a sort of all suffixes together.

A passage that very many documents share has a different rim in each, too
many to merge in one place.  Such contexts are cut into pieces of fewer
windows.  The bytes that all windows of a piece have in common are a longer
anchor, and the pieces go through the same steps as the contexts before them,
down to pieces of a single window, which are equal or not.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from skyfold.llm.bitmaps import Bitmap, bitmap, in_bitmap
from skyfold.llm.features import each_text, text_bytes
from skyfold.llm.near_duplicates import _BYTE_VALUES, _ring, _scatter
from skyfold.llm.sources import in_slices, map_batches, read_documents, stored

#: Strings of this many bytes count as repeats.
LENGTH = 100
#: Bytes of an anchor; of all anchors in a window the one with the least hash is named.
ANCHOR = 64
_SPAN = LENGTH - ANCHOR + 1
_PLACE_BITS = 24
#: A shared window has at least this many bytes before its anchor or after it.
_SIDE = (LENGTH - ANCHOR) // 2
#: Windows of a very long text that are looked at together.
_STRETCH = 1 << 19
#: Short texts are looked at together up to about this many bytes, which fit a core's cache.
_TOGETHER = 1 << 16
#: Bytes of a symbol when transforms are merged.
_SYMBOL = 10
#: Contexts are merged in groups of about this many; an anchor with more differing contexts has them cut into pieces.
MERGED_TOGETHER = 300
#: Windows of a piece, from step to step.
PIECES = (8, 1)
#: Bits of the bitmap of anchors that occur more than once.
BITS = 1 << 28
#: Bits of a bitmap of document ids.
ID_BITS = 1 << 26


def _running_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums before each byte, and what brings a difference of two to the hash of the bytes between."""
    powers, inverse = _ring(len(data) + 1)
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], dtype=np.uint64)]), inverse


def contexts(data: np.ndarray, ends: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """A text's contexts: anchor hash, content hash, first window, number of windows and the anchor's place in the first.

    ``data`` may be several texts in a row that end at ``ends``; no context lies across two.
    """
    found = []
    ends = np.array([len(data)]) if ends is None else ends
    # where windows begin to reach into the next text, and where that text begins
    borders = np.concatenate([ends - LENGTH + 1, ends])
    for base in range(0, max(0, len(data) - LENGTH + 1), _STRETCH):
        part = data[base : base + _STRETCH + LENGTH - 1]
        sums, inverse = _running_sums(part)
        n = len(part) - ANCHOR + 1
        hashes = _scatter((sums[ANCHOR:] - sums[:n]) * inverse[:n])
        low = np.uint64((1 << _PLACE_BITS) - 1)
        least, span = (hashes & ~low) | np.arange(n, dtype=np.uint64), 1
        while 2 * span <= _SPAN:
            least, span = np.minimum(least[:-span], least[span:]), 2 * span
        if span < _SPAN:
            least = np.minimum(least[: span - _SPAN], least[_SPAN - span :])
        anchor = (least & low).astype(np.int64)
        new = np.concatenate([[True], anchor[1:] != anchor[:-1]])
        new[borders[(borders >= base) & (borders < base + len(new))] - base] = True
        first = np.flatnonzero(new)
        count = np.diff(np.concatenate([first, [len(anchor)]]))
        whole = first + base + LENGTH <= ends[np.searchsorted(ends, first + base, side="right")]
        first, count = first[whole], count[whole]
        end = first + count + LENGTH - 1
        content = _scatter((sums[end] - sums[first]) * inverse[first] + (anchor[first] - first).astype(np.uint64))
        found.append((hashes[anchor[first]].view(np.int64), content.view(np.int64), first + base, count, anchor[first] - first))
    if not found:
        return (np.zeros(0, np.int64),) * 5
    return tuple(np.concatenate(c) for c in zip(*found))


def _texts_together(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Some texts at a time: the first one's number, the bytes of all and where each starts, with the end of the last."""
    data, offsets = text_bytes(batch.column("text"))
    group = (offsets[:-1] - offsets[0]) // _TOGETHER
    cuts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]])) if len(group) else []
    for start, stop in zip(cuts[:-1], cuts[1:]):
        yield int(start), data[offsets[start] : offsets[stop]], offsets[start : stop + 1] - offsets[start]


def pieces(data: np.ndarray, wanted: list[dict], width: int) -> tuple[np.ndarray, ...]:
    """Contexts of a text cut into pieces of up to ``width`` windows, in the form of ``contexts``.

    Cuts follow the anchor's place in a window, so equal windows come into
    pieces that start and end alike.
    """
    first, count, place = np.array(sorted((w["first"], w["count"], w["place"]) for w in wanted), dtype=np.int64).T
    at, least = first + place, place - count + 1
    steps = place // width - least // width + 1
    context = np.repeat(np.arange(len(first)), steps)
    # from the last windows of a text to the first, the anchor's place rises; so steps fall
    step = np.repeat(place // width + np.cumsum(steps) - steps, steps) - np.arange(len(context))
    most = np.minimum(place[context], step * width + width - 1)
    count = most - np.maximum(least[context], step * width) + 1
    first = at[context] - most
    # the bytes that lie in every window of a full piece
    core = at[context] - step * width
    anchor, content = np.empty(len(first), np.uint64), np.empty(len(first), np.uint64)
    for stretch in np.unique(first // _STRETCH):
        some, base = first // _STRETCH == stretch, stretch * _STRETCH
        part = data[base : base + _STRETCH + 2 * LENGTH]
        sums, inverse = _running_sums(part)
        for out, start, size, mark in ((anchor, core, LENGTH - width + 1, step), (content, first, count + LENGTH - 1, most)):
            start, end = start[some] - base, (start + size)[some] - base
            out[some] = _scatter((sums[end] - sums[start]) * inverse[start] + mark[some].astype(np.uint64))
    return anchor.view(np.int64), content.view(np.int64), first, count, most


def _list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """List the anchors of all texts, and whether a task has met one twice."""
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            found = [contexts(data, starts[1:])[0] for _, data, starts in _texts_together(batch.slice(start, 1000))]
            key, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(n > 1)], names=["key", "again"])


def _list_contexts(width: int | None = None, met_again: Bitmap | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """List the contexts whose anchor is in the bitmap ``met_again``, or pieces of the wanted ones.

    One that its own document holds before has the flag ``again``.
    """

    def found_in(rows: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        """The text's number in ``rows`` and what ``contexts`` returns, for some texts at a time."""
        if width:
            for text, (some, data) in enumerate(zip(rows.column("wanted").to_pylist(), each_text(rows))):
                found = pieces(data, some, width)
                yield np.full(len(found[0]), text), *found
            return
        for text, data, starts in _texts_together(rows):
            anchor, content, first, *place = contexts(data, starts[1:])
            if met_again is not None:
                known = in_bitmap(met_again, anchor.view(np.uint64))
                anchor, content, first, *place = (column[known] for column in (anchor, content, first, *place))
            own = np.searchsorted(starts, first, side="right") - 1
            yield own + text, anchor, content, first - starts[own], *place

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                rows = batch.slice(start, 1000)
                text, anchor, content, *place = (np.concatenate(c) for c in zip(*found_in(rows)))
                again = np.ones(len(anchor), dtype=bool)
                again[np.unique(content ^ (anchor * 3) ^ _scatter(text.astype(np.uint64)).view(np.int64), return_index=True)[1]] = False
                row = [rows.column(c).to_numpy(zero_copy_only=False)[text] for c in _ROW]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip((*row, anchor, content, *place, again), _CONTEXT_TYPES)], names=_CONTEXT_NAMES
                )

    return listed


def _count_contexts(listed: Callable) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Reduce what ``listed`` lists to different contexts, with the first document of each and how many have it."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in listed(batches):
            once = pa.Table.from_batches([batch]).filter(pc.invert(batch.column("again")))
            sums = once.group_by(["anchor", "content"], use_threads=False).aggregate([("doc_id", "min"), ("doc_id", "count")])
            sums = sums.select(["anchor", "content", "doc_id_min", "doc_id_count"]).rename_columns(["anchor", "content", "first_doc", "n"])
            yield from sums.to_batches()

    return counted


#: What tells rows apart: rows that share an id have versions by their texts.
_ROW = ["doc_id", "version"]
_CONTEXT_NAMES = [*_ROW, "anchor", "content", "first", "count", "place", "again"]
_CONTEXT_TYPES = [pa.int64()] * 7 + [pa.bool_()]
_CONTEXT_SCHEMA = (
    "doc_id bigint, version bigint, anchor bigint, content bigint, first bigint, count bigint, place bigint, again boolean"
)


def suffix_order(text: np.ndarray, depth: int = LENGTH) -> np.ndarray:
    """Suffixes of a shard, sorted by their first ``depth`` symbols or more.

    Starts from eight symbols; each further sort is by as many ranks of the
    one before as fit a number.
    """
    n, step, bits = len(text), 1, 8
    rank = text.astype(np.uint64)
    while True:
        together = 64 // bits
        rank = np.append(rank, np.zeros(step * (together - 1), np.uint64))
        key = rank[:n]
        for k in range(1, together):
            key = key << np.uint64(bits) | rank[k * step : k * step + n]
        order, step = np.argsort(key, kind="stable"), step * together
        if step >= depth:
            return order
        ordered, rank = key[order], np.zeros(n, dtype=np.uint64)
        rank[order] = np.concatenate([[1], 1 + np.cumsum(ordered[1:] != ordered[:-1])])
        bits = n.bit_length()


def _symbols_before(shards: list[np.ndarray]) -> list[np.ndarray]:
    """For each position of each shard the rank of the ``_SYMBOL`` bytes before it, among those of all shards."""
    half, cuts = _SYMBOL // 2, np.cumsum([len(text) for text in shards])[:-1]
    names = [sum(np.roll(text, k + 1).astype(np.int64) << 8 * k for k in range(half)) for text in shards]
    names = np.split(np.unique(np.concatenate(names), return_inverse=True)[1], cuts)
    names = np.unique(np.concatenate([np.roll(name, half) << 32 | name for name in names]), return_inverse=True)[1]
    # numbers of 16 bits are sorted by counting
    return np.split(names.astype(np.min_scalar_type(int(names.max()))), cuts)


def merge_transforms(shards: list[np.ndarray], depth: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Interleave two shards' suffixes by their transforms.

    ``shards`` are texts of bytes; returns the positions of all suffixes (the
    second shard's count on from the first's) in merged order, and for each a
    block number: suffixes in one block share ``depth`` bytes, a multiple of
    ``_SYMBOL``, as the transforms hold that many bytes before each suffix as
    one symbol and so sort as many a round.
    """
    orders = [suffix_order(text, depth) for text in shards]
    transforms = [before[order] for before, order in zip(_symbols_before(shards), orders)]
    second = np.repeat([False, True], [len(t) for t in shards])
    block = np.zeros(len(second), dtype=np.int32)
    symbols, changed = np.empty(len(second), dtype=transforms[0].dtype), np.zeros(len(second), dtype=bool)
    for _ in range(depth // _SYMBOL):
        symbols[~second], symbols[second] = transforms
        before = np.argsort(symbols, kind="stable")
        second, symbol, block = second[before], symbols[before], block[before]
        changed[1:] = (symbol[1:] != symbol[:-1]) | (block[1:] != block[:-1])
        block = np.cumsum(changed, dtype=np.int32)
    positions = np.empty(len(second), dtype=np.int64)
    positions[~second], positions[second] = orders[0], orders[1] + len(shards[0])
    return positions, block


def repeats_among(rows: list[tuple[int, int, int, bytes]]) -> Iterator[tuple[int, int, int, int]]:
    """Byte ranges (document, version, start, end) of windows of these contexts that start earlier in another.

    Versions of a document do not count as earlier than each other.
    """
    half = (len(rows) + 1) // 2
    shards, owner = [], []
    for part in (rows[:half], rows[half:]):
        # 0xFF stands in no UTF-8 text
        shards.append(np.frombuffer(b"".join(text + b"\xff" for *_, text in part) or b"\xff", np.uint8))
        owner.append([len(text) + 1 for *_, text in part] or [1])
    sizes = np.concatenate(owner)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    positions, block = merge_transforms(shards)
    context = np.searchsorted(starts, positions, side="right") - 1
    offset = positions - starts[context]
    whole = (offset + LENGTH < sizes[context]) & (context < len(rows))
    context, offset, block = context[whole], offset[whole], block[whole]
    doc, version, start = (np.array([r[i] for r in rows], dtype=np.int64)[context] for i in range(3))
    start += offset
    order = np.lexsort((start, version, doc, block))
    doc, version, start, block = doc[order], version[order], start[order], block[order]
    new_block = np.concatenate([[True], block[1:] != block[:-1]])[: len(block)]
    new_row = new_block | np.concatenate([[True], (doc[1:] != doc[:-1]) | (version[1:] != version[:-1])])[: len(block)]
    of_block, of_row = (np.flatnonzero(new)[np.cumsum(new) - 1] for new in (new_block, new_row))
    later = (doc > doc[of_block]) | (start > start[of_row])
    # in rows of one document, neighbouring windows join into one range
    doc, version, start = doc[later], version[later], start[later]
    order = np.lexsort((start, version, doc))
    doc, version, start = doc[order], version[order], start[order]
    if len(doc):
        new = np.flatnonzero(
            np.concatenate([[True], (doc[1:] != doc[:-1]) | (version[1:] != version[:-1]) | (start[1:] > start[:-1] + 1)])
        )
        last = np.concatenate([new[1:] - 1, [len(doc) - 1]])
        yield from zip(doc[new].tolist(), version[new].tolist(), start[new].tolist(), (start[last] + LENGTH).tolist())


def _alike(group: list[tuple[int, list]]) -> list[list]:
    """Contexts of an anchor that have the bytes before it or after it in common with another; no others can share a window."""
    sides = [(row[-1][max(0, place - _SIDE) : place + ANCHOR], row[-1][place : place + ANCHOR + _SIDE]) for place, row in group]
    before, after = (Counter(side) for side in zip(*sides))
    return [row for (_, row), (left, right) in zip(group, sides) if before[left] > 1 or after[right] > 1]


def _merge_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the contexts of a partition, sorted by anchor, some whole anchor groups at a time."""

    def merged(rows: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in zip(*repeats_among(rows))] or [pa.array([], pa.int64())] * 4,
            names=[*_ROW, "from", "to"],
        )

    def anchor_groups() -> Iterator[list[tuple[int, list]]]:
        group, last = [], None
        for batch in batches:
            for anchor, place, *row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "place", *_ROW, "first", "bytes"))):
                if anchor != last and group:
                    yield group
                    group = []
                # equal rows list the same contexts; once is enough
                if not group or row != group[-1][1]:
                    group.append((place, row))
                last = anchor
        if group:
            yield group

    rows = []
    for group in anchor_groups():
        rows += _alike(group)
        if len(rows) >= MERGED_TOGETHER:
            yield merged(rows)
            rows = []
    if rows:
        yield merged(rows)


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        rows = [
            (anchor, place, doc_id, version, first, data[first : first + count + LENGTH - 1].tobytes())
            for doc_id, version, wanted, data in zip(*(batch.column(c).to_pylist() for c in (*_ROW, "wanted")), each_text(batch))
            for anchor, place, first, count in ((w[c] for c in ("anchor", "place", "first", "count")) for w in wanted)
        ]
        types = [pa.int64()] * 5 + [pa.binary()]
        columns = zip(*rows) if rows else [[]] * 6
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["anchor", "place", *_ROW, "first", "bytes"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        out = []
        starts, stops, ends = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(batch.num_rows, np.int64)
        if "spans" in batch.schema.names:
            spans = batch.column("spans")
            starts, stops = (column.to_numpy(zero_copy_only=False) for column in spans.flatten().flatten())
            ends = np.cumsum(pc.fill_null(pc.list_value_length(spans), 0).to_numpy(zero_copy_only=False))
        for first, last, data in zip([0, *ends.tolist()], ends.tolist(), each_text(batch)):
            if first == last:
                text = data.tobytes()
                out.append((len(data), 0, 0, hashlib.sha256(text).hexdigest(), text.decode("utf-8", "ignore")))
                continue
            opened, closed = (np.bincount(edge[first:last], minlength=len(data) + 1) for edge in (starts, stops))
            gone = np.cumsum(opened - closed)[:-1] > 0
            kept = data[~gone].tobytes()
            n_spans = int(np.count_nonzero(gone & ~np.concatenate([[False], gone[:-1]])))
            out.append((len(data), int(gone.sum()), n_spans, hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore")))
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        columns = [pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 5, types)]
        yield pa.RecordBatch.from_arrays([batch.column("row"), *columns], names=["row", *_REMOVED])


_REMOVED = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"]


def _shared_places(documents: DataFrame, listed: Callable) -> DataFrame:
    """Contexts that repeat an earlier one as a whole, and those whose anchor has differing contexts (``variants``)."""
    counted = map_batches(documents, _count_contexts(listed), "anchor bigint, content bigint, first_doc bigint, n bigint")
    # dealt by anchor, so that one shuffle serves both sums
    contents = counted.repartition("anchor").groupBy("anchor", "content").agg(F.min("first_doc").alias("first_doc"), F.sum("n").alias("n"))
    group = Window.partitionBy("anchor")
    contents = contents.select(
        "anchor", "content", "first_doc", F.sum("n").over(group).alias("total"), F.count("*").over(group).alias("variants")
    )
    contents = stored(contents.filter("total > 1").drop("total"), "repeated-contexts")
    listed = map_batches(documents, listed, _CONTEXT_SCHEMA)
    return stored(
        listed.join(contents, ["anchor", "content"], "left")
        .filter("again or first_doc is not null")
        .select(
            *_ROW, "anchor", "first", "count", "place",
            (F.col("again") | (F.col("doc_id") > F.col("first_doc"))).alias("repeat"), "variants",
        )
        .filter("repeat or variants > 1"),
        "context-places",
    )


def _by_id(some: DataFrame) -> Callable[[bool], Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]]:
    """What keeps documents whose id is in ``some`` (and a few others, if ids are very many), or the rest.

    Texts that a join would not change need not be shuffled for it.
    """
    ids = bitmap(some.select(F.col("doc_id").alias("key")), ID_BITS)

    def having(wanted: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in in_slices(batches):
                known = in_bitmap(ids, pc.fill_null(batch.column("doc_id"), 0).to_numpy().view(np.uint64))
                yield batch.filter(pa.array(known == wanted))

        return kept

    return having


def _with_wanted(documents: DataFrame, places: DataFrame) -> DataFrame:
    """Documents that have some of these contexts, with a list of them."""
    wanted = places.groupBy(*_ROW).agg(F.collect_set(F.struct("anchor", "first", "count", "place")).alias("wanted"))
    texts = documents.select(*_ROW, "text")
    return map_batches(texts, _by_id(places)(True), texts.schema).join(wanted, _ROW)


def repeated_spans(documents: DataFrame) -> DataFrame:
    """Byte ranges ``doc_id, version, from, to`` (which may overlap) of ``doc_id, version, text`` rows that repeat earlier text."""
    texts = documents.filter("text is not null and doc_id is not null")
    anchors = map_batches(texts, _list_anchors, "key bigint, again boolean").groupBy("key").agg((F.max("again") | (F.count("*") > 1)).alias("again"))
    seen = _shared_places(texts, _list_contexts(met_again=bitmap(anchors.filter("again"), BITS)))
    places = seen.filter(F.col("repeat") | (F.col("variants") <= MERGED_TOGETHER))
    for width in PIECES:
        crowded = seen.filter(~F.col("repeat") & (F.col("variants") > MERGED_TOGETHER))
        if crowded.isEmpty():
            break
        seen = _shared_places(_with_wanted(documents, crowded), _list_contexts(width))
        places = places.union(seen.filter(F.col("repeat") | (F.col("variants") <= MERGED_TOGETHER)))
    whole = places.filter("repeat").select(*_ROW, F.col("first").alias("from"), (F.col("first") + F.col("count") + LENGTH - 1).alias("to"))
    cut = map_batches(
        _with_wanted(documents, places.filter("not repeat")), _cut_out,
        "anchor bigint, place bigint, doc_id bigint, version bigint, first bigint, bytes binary",
    )
    merged = map_batches(
        cut.repartition("anchor").sortWithinPartitions("anchor", *_ROW, "first"), _merge_groups,
        "doc_id bigint, version bigint, from bigint, to bigint",
    )
    return whole.union(merged)


def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove repeated text from every document.

    Returns ``row`` (the document's own columns as a struct), ``n_bytes,
    n_removed, n_spans`` (runs of removed bytes), ``kept_sha256`` of the bytes
    left and ``kept_text``, without characters that lost a part of their
    bytes.  Null and empty texts keep nothing and lose nothing.  Of rows that
    share an id, none counts as earlier than the others.  Rows without an id
    are left as they are.
    """
    rows = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != text_column]).alias("row"),
        F.col(id_column).cast("bigint").alias("doc_id"), F.xxhash64(text_column).alias("version"), F.col(text_column).alias("text"),
    )
    found = stored(repeated_spans(rows.select(*_ROW, "text")), "repeated-spans")
    spans = found.groupBy(*_ROW).agg(F.collect_set(F.struct("from", "to")).alias("spans"))
    having = _by_id(found)
    repeating = map_batches(rows, having(True), rows.schema).join(spans, _ROW, "left")
    schema = StructType([rows.schema["row"], *[StructField(c, LongType()) for c in ("n_bytes", "n_removed", "n_spans")]])
    schema = schema.add("kept_sha256", StringType()).add("kept_text", StringType())
    # the others are left as they are, in the step that picks them
    others = map_batches(rows, lambda batches: _remove(having(False)(batches)), schema)
    return map_batches(repeating.select("row", "text", "spans"), _remove, schema).union(others)


def repeat_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is removed from each document of a folder, and the checksum of what is left."""
    report = remove_repeats(read_documents(spark, source_dir).select("doc_id", "text"))
    return report.select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def keep_new_text(documents: DataFrame) -> DataFrame:
    """The documents without repeated text, with their own columns; those left without text go."""
    cleaned = remove_repeats(documents).filter("kept_text != ''")
    own = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("bigint")}
    return cleaned.select(*[(own[c] if c in own else F.col(f"row.`{c}`")).alias(c) for c in documents.columns])
