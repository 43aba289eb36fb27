"""Group the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced letter turns one
into the other.  Then their common prefix and common suffix together are at
least as long as the longer word less one letter, so one of the two covers
half of it.  Words that share such a half are gathered in blocks, and each
pair of blocks is compared at once as padded matrices of code points.
Blocks have a bounded size however many words share a half, and a block
pair reports counts and the best partner of each word, not its pairs.

A word's form is its near word with the most occurrences, if it has at
least twice as many; following the forms leads to the root of the group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.llm.sources import map_batches, stored
from skyfold.llm.words import distinct_words, stretches, word_hashes, word_places

#: Rarer and shorter words are left out.
LEAST_COUNT, LEAST_LENGTH = 3, 5
#: Letters in a block of words.
BLOCK_LETTERS = 2048
#: Letters compared in one go.
_AT_ONCE = 1 << 22

_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True
_BREAK = ~_LETTER
_BREAK[128:] = False


def _letters(data: np.ndarray) -> np.ndarray:
    """Marks the UTF-8 bytes of A-Z, a-z and U+00C0 to U+00FF, which are a byte 0xC3 and one more."""
    inside = _LETTER[data]
    lead = data == 0xC3
    inside |= lead
    inside[1:] |= lead[:-1]
    return inside


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for data in stretches(batch.column(0), _BREAK):
            inside = _letters(data)
            start, end = word_places(inside)
            _, n, words = distinct_words(data, word_hashes(data, inside, start, end), start, end)
            yield pa.RecordBatch.from_arrays([words, pa.array(n)], names=["word", "n"])


def count_words(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """``word, n``: runs of Latin letters in all texts, A to Z in lower case, and their occurrences.

    Null and empty texts have no words.
    """
    counted = map_batches(documents.select(F.col(text_column).alias("text")), _count_words, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _padded(letters: np.ndarray, first: np.ndarray, size: np.ndarray, width: int, step: int) -> np.ndarray:
    """The words as rows of a matrix, read from ``first`` in direction ``step``, zeros behind them."""
    place = np.arange(width)
    there = place < size[..., None]
    return np.where(there, letters[np.where(there, first[..., None] + step * place, 0)], 0)


def _compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of each block pair: how many words there are near it, and the first of them."""
    for batch in batches:
        listed = batch.column("members")
        first = listed.offsets.to_numpy()
        members = listed.values
        words, blocks, minus = members.field("word"), members.field("block").to_numpy(), members.field("minus").to_numpy()
        wide = words.cast(pa.large_binary())
        ends = np.frombuffer(wide.buffers()[1], np.int64)[wide.offset : wide.offset + len(wide) + 1]
        letters = np.frombuffer(wide.buffers()[2], np.uint8)
        sizes, filled = np.diff(ends), np.diff(first)
        longer, low, high, by_prefix = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("longer", "low", "high", "by_prefix"))
        width = 1 << np.ceil(np.log2(filled)).astype(np.int64)
        kinds, kind = np.unique(np.stack([longer, width]), axis=1, return_inverse=True)
        for k, (length, across) in enumerate(kinds.T.tolist()):
            tiles = np.flatnonzero(kind.ravel() == k)
            step = max(1, _AT_ONCE // (across * across * length))
            for some in (tiles[i : i + step] for i in range(0, len(tiles), step)):
                there = np.arange(across) < filled[some][:, None]
                row = np.where(there, first[some][:, None] + np.arange(across), 0)
                size = sizes[row]
                left = _padded(letters, ends[row], size, length, 1)
                right = _padded(letters, ends[row] + size - 1, size, length, -1)
                prefix = (left[:, :, None] != left[:, None]).argmax(-1)
                suffix = (right[:, :, None] != right[:, None]).argmax(-1)
                near = (prefix + suffix >= length - 1) & (row[:, :, None] != row[:, None]) & there[:, :, None] & there[:, None]
                near &= np.maximum(size[:, :, None], size[:, None]) == length
                # a pair that shares both halves counts where its prefix is shared
                near &= (prefix >= length // 2) == by_prefix[some][:, None, None]
                apart = blocks[row][:, :, None] != blocks[row][:, None]
                near &= apart | (low[some] == high[some])[:, None, None]
                found = near.any(-1)
                best = np.take_along_axis(row, near.argmax(-1), 1)[found]
                yield pa.RecordBatch.from_arrays(
                    [
                        words.take(pa.array(row[found])), pa.array(near.sum(-1)[found], pa.int64()),
                        pa.array(minus[best]), words.take(pa.array(best)),
                    ],
                    names=["word", "n_near", "minus", "best"],
                )


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, form, form_n`` of each word that has near words: their number and the most frequent one.

    Ties go to the smaller word in code-point order.
    """
    size = F.length("word")
    halves = []
    for longer in (size, size + 1):
        half = F.floor(longer / 2).cast("int")
        for by_prefix, part in ((True, F.substring("word", F.lit(1), half)), (False, F.substring("word", size - half + 1, half))):
            halves.append(
                F.struct(longer.alias("longer"), F.lit(by_prefix).alias("by_prefix"), F.xxhash64(part).alias("half"))
            )
    key = ["longer", "by_prefix", "half"]
    shared = words.select("word", "n", F.explode(F.array(*halves)).alias("key")).select("word", "n", "key.*")
    crowds = (
        shared.groupBy(key).agg(F.count("*").alias("words"), F.max(F.length("word") == F.col("longer")).alias("any"))
        .filter("words > 1 and any")
        .select(*key, F.ceil(F.col("words") * F.col("longer") / BLOCK_LETTERS).cast("int").alias("blocks"))
    )
    dealt = (
        shared.join(crowds, key)
        .withColumn("block", F.pmod(F.hash("word"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    tiles = dealt.groupBy(*key, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).agg(
        # in this order the first near word is the best one
        F.sort_array(
            F.collect_list(F.struct((-F.col("n")).alias("minus"), F.encode("word", "ISO-8859-1").alias("word"), "block"))
        ).alias("members")
    )
    found = map_batches(
        tiles.select("longer", "by_prefix", "low", "high", "members"), _compare_tiles,
        "word binary, n_near bigint, minus bigint, best binary",
    )
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("minus", "best")).alias("first"))
    return best.select(
        F.decode("word", "ISO-8859-1").alias("word"), "n_near",
        F.decode("first.best", "ISO-8859-1").alias("form"), (-F.col("first.minus")).alias("form_n"),
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` at the end of each chain of forms; each round doubles the steps taken."""
    links = stored(forms.select("word", F.col("form").alias("root")), "word-forms")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(
            links.select("word", "root").join(ahead, "root", "left")
            .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            "word-roots",
        )
        if links.filter("moved").isEmpty():
            return links.select("word", "root")


def spelling_variants(
    documents: DataFrame, text_column: str = "text", least_count: int = LEAST_COUNT, least_length: int = LEAST_LENGTH
) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word with enough letters and occurrences.

    The form is null where no near word is at least twice as frequent; such
    a word is its own root.  Texts without words, and an empty table, give no
    rows.
    """
    words = stored(
        count_words(documents, text_column).filter((F.length("word") >= least_length) & (F.col("n") >= least_count)), "word-counts"
    )
    near = stored(words.join(near_words(words), "word", "left"), "near-words")
    formed = F.col("form_n") >= 2 * F.col("n")
    roots = _roots(near.filter(formed))
    return near.join(roots, "word", "left").select(
        "word", F.when(formed, F.col("form")).alias("form"), F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(formed, F.col("form_n")).alias("form_n"),
    )
