"""Phrases whose words occur together more often than each on its own.

A phrase can only be frequent if all its parts are.  So pairs are looked for
among frequent words, and longer phrases among chains of frequent pairs.
Spark sums how often each stands in the texts by the 64-bit hashes of its two
halves, and these sums rank the phrases.  The best of each language and their
parts become double-array tries, in shards of bounded size, and all positions
of a text walk a trie at once, word by word.  Counting the accepting states
gives the numbers that are returned.  How many phrases are in the tries
depends on the languages, not on the size of the texts.

Which words and pairs are frequent is sent to the tasks as bitmaps of a fixed
size.  The fuller they get, the more phrases are looked at in vain, but none
is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfold.llm.bitmaps import Bitmap, bitmap, in_bitmap
from skyfold.llm.double_array import double_array
from skyfold.llm.sources import map_batches, read_documents, stored
from skyfold.llm.words import distinct_words, scatter, stretches, word_hashes, word_places

LEAST_COUNT = 30
MOST_WORDS = 4
#: Phrases in a trie; more phrases make more tries.
TRIE_PHRASES = 400_000
#: Phrases returned for each language.
BEST = 2000
#: Bits of a bitmap.
BITS = 1 << 26

_PIECE_END = np.zeros(256, dtype=bool)
_PIECE_END[[*b".,;:!?\n\v\f\r"]] = True
_BETWEEN = _PIECE_END.copy()
_BETWEEN[[*b" \t"]] = True


class _Words:
    """The words of a stretch of text in one language."""

    def __init__(self, data: np.ndarray, language: str):
        inside = ~_BETWEEN[data]
        self.data = data
        self.start, self.end = word_places(inside)
        salt = np.uint64(int.from_bytes(hashlib.blake2b(language.encode(), digest_size=8).digest(), "little"))
        self.hashes = scatter(word_hashes(data, inside, self.start, self.end) + salt)
        pieces = np.cumsum(_PIECE_END[data])[self.start]
        #: Whether the next word follows in the same piece.
        self.joined = np.append(pieces[1:] == pieces[:-1], False)[: len(pieces)]


def _each_stretch(batch: pa.RecordBatch) -> Iterator[tuple[str, _Words]]:
    languages = pc.fill_null(batch.column("lang"), "und")
    for language in pc.unique(languages).to_pylist():
        for data in stretches(batch.column("text").filter(pc.equal(languages, language)), _PIECE_END):
            yield language, _Words(data, language)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language, words in _each_stretch(batch):
            hashes, n, texts = distinct_words(words.data, words.hashes, words.start, words.end)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(n), pa.string()), texts, pa.array(hashes.view(np.int64)), pa.array(n)],
                names=["lang", "word", "hash", "n"],
            )


def _joint_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """64-bit keys of two neighbouring parts, given the hash or key of each."""
    return scatter(first * np.uint64(3) + second)


def _phrases(frequent_words: Bitmap, frequent_pairs: Bitmap | None):
    """Lists what a task sees of pairs of frequent words or, given the frequent pairs, of longer chains of them.

    ``head`` and ``tail`` are a phrase's halves, the first one longer in
    phrases of three words: a word's hash or a pair's key.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words in _each_stretch(batch):
                known = in_bitmap(frequent_words, words.hashes)
                at = np.flatnonzero(words.joined[:-1] & known[:-1] & known[1:])
                found = [(words.hashes[at], words.hashes[at + 1])]
                if frequent_pairs is not None:
                    pairs = _joint_keys(*found.pop())
                    kept = in_bitmap(frequent_pairs, pairs)
                    at, pairs = at[kept], pairs[kept]
                    for steps in range(1, MOST_WORDS - 1):
                        # a pair at each of the next positions makes a chain of pairs
                        chain = np.flatnonzero(at[steps:] == at[:-steps] + steps)
                        found.append((pairs[chain], words.hashes[at[chain] + 2] if steps == 1 else pairs[chain + steps]))
                for head, tail in found:
                    _, first, n = np.unique(_joint_keys(head, tail), return_index=True, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(head[first].view(np.int64)), pa.array(tail[first].view(np.int64)), pa.array(n)],
                        names=["head", "tail", "n"],
                    )

    return listed


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        head, tail = (batch.column(c).to_numpy().view(np.uint64) for c in ("head", "tail"))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_joint_keys(head, tail).view(np.int64))], names=[*batch.schema.names, "key"])


def _frequent(documents: DataFrame, listed, least_count: int) -> DataFrame:
    """``head, tail, a, key`` of the frequent phrases among the listed ones."""
    counted = map_batches(documents, listed, "head bigint, tail bigint, n bigint")
    sums = counted.groupBy("head", "tail").agg(F.sum("n").alias("a")).filter(F.col("a") >= least_count)
    return stored(map_batches(sums, _with_keys, "head bigint, tail bigint, a bigint, key bigint"), "frequent-phrases")


def _spelled(phrases: DataFrame, heads: DataFrame, tails: DataFrame) -> DataFrame:
    """``key, lang, words, hashes, a`` of phrases whose halves are among ``heads`` and ``tails``, which have these columns too."""
    heads = heads.select(F.col("key").alias("head"), "lang", F.col("words").alias("first_words"), F.col("hashes").alias("first_hashes"))
    tails = tails.select(F.col("key").alias("tail"), F.col("words").alias("last_words"), F.col("hashes").alias("last_hashes"))
    return phrases.join(heads, "head").join(tails, "tail").select(
        "key", "lang", F.concat("first_words", "last_words").alias("words"), F.concat("first_hashes", "last_hashes").alias("hashes"), "a"
    )


def _count_in_trie(ids: np.ndarray, hashes: np.ndarray):
    """Counts the phrases whose word hashes are the rows of ``hashes`` (0 behind shorter ones)."""
    vocabulary = np.unique(hashes)
    bits = max(1, (int(len(vocabulary)).bit_length() + 1) // 2)
    numbers = np.where(hashes != 0, np.searchsorted(vocabulary, hashes), -1)
    # a word is two symbols, so that few states have very many children
    symbols = np.stack([numbers >> bits, np.where(numbers < 0, -1, numbers & ((1 << bits) - 1))], -1).reshape(len(hashes), -1)
    trie, accepting = double_array(symbols, 1 << bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(trie.base), np.int64)
        for batch in batches:
            for _, words in _each_stretch(batch):
                place = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
                known = vocabulary[place] == words.hashes
                at = np.flatnonzero(known)
                states = np.zeros(len(at), np.int64)
                for step in range(MOST_WORDS):
                    if step:
                        on = words.joined[at + step - 1]
                        at, states = at[on], states[on]
                        on = known[at + step]
                        at, states = at[on], states[on]
                    for high in (True, False):
                        number = place[at + step]
                        states, on = trie.step(states, number >> bits if high else number & ((1 << bits) - 1))
                        at, states = at[on], states[on]
                    seen += np.bincount(states, minlength=len(seen))
        n = seen[accepting]
        yield pa.RecordBatch.from_arrays([pa.array(ids[n > 0]), pa.array(n[n > 0])], names=["id", "n"])

    return count


def _occurrences(documents: DataFrame, phrases: DataFrame) -> DataFrame:
    """``id, a`` of each of these phrases that occurs, counted one trie at a time."""
    spark = documents.sparkSession
    tries = -(-phrases.count() // TRIE_PHRASES)
    counted = []
    for number in range(tries):
        rows = phrases.filter(F.pmod(F.xxhash64("id"), F.lit(tries)) == number).select(
            "id", *[F.coalesce(F.get("hashes", F.lit(k)), F.lit(0)).alias(f"h{k}") for k in range(MOST_WORDS)]
        ).toArrow()
        hashes = np.stack([rows.column(f"h{k}").to_numpy() for k in range(MOST_WORDS)], 1).view(np.uint64)
        count = _count_in_trie(rows.column("id").to_numpy(), hashes)
        shards = map_batches(documents, count, "id bigint, n bigint")
        counted.append(stored(shards.groupBy("id").agg(F.sum("n").alias("a")), "phrase-counts"))
    if not counted:
        return spark.createDataFrame([], "id bigint, a bigint")
    out = counted[0]
    for more in counted[1:]:
        out = out.union(more)
    return out


def _not_inside(phrases: DataFrame) -> DataFrame:
    """Without the phrases that mostly occur inside one longer phrase, at least 80 times in 100."""
    def parts(size: int) -> F.Column:
        starts = F.sequence(F.lit(1), F.size("words") - size + 1)
        return F.when(F.size("words") > size, F.transform(starts, lambda start: F.slice("words", start, size)))

    inner = F.flatten(F.array_compact(F.array(*[parts(size) for size in range(2, MOST_WORDS)])))
    around = phrases.filter(F.size("words") > 2).select("lang", F.explode(inner).alias("words"), "a")
    most = around.groupBy("lang", "words").agg(F.max("a").alias("around"))
    return phrases.join(most, ["lang", "words"], "left").filter(F.coalesce(5 * F.col("around") < 4 * F.col("a"), F.lit(True)))


def _weakest_cut(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Adds ``l, r, score``: the counts of the two parts of each phrase where they hold together least."""
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "*", F.slice("words", F.lit(1), F.col("k")).alias("left"), F.slice("words", F.col("k") + 1, F.lit(MOST_WORDS)).alias("right")
    )
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("words").alias(side), F.col("a").alias(name)), ["lang", side])
    wide = "decimal(38,0)"
    score = F.expr(f"cast(a as {wide}) * 2000000 div (cast(l as {wide}) + r)")
    least = cuts.groupBy("id").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return phrases.join(least, "id").select("lang", "words", "a", "cut.l", "cut.r", "cut.score")


def _ranked(scored: DataFrame, best: int) -> DataFrame:
    """The first ``best`` phrases of each language; each task keeps only its best before they meet."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("phrase", F.array_join("words", " ")).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= best)


def _with_parts(phrases: DataFrame) -> DataFrame:
    """``lang, words`` of phrases and of what cutting them in two gives."""
    cuts = F.sequence(F.lit(1), F.size("words") - 1)
    left = F.transform(cuts, lambda k: F.slice("words", F.lit(1), k))
    right = F.transform(cuts, lambda k: F.slice("words", k + 1, F.lit(MOST_WORDS)))
    return phrases.select("lang", F.explode(F.concat(F.array("words"), left, right)).alias("words")).distinct()


def collocations(documents: DataFrame, least_count: int = LEAST_COUNT, best: int = BEST) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the best phrases of two to four words in each language.

    ``a`` counts the phrase, ``l`` and ``r`` the parts on both sides of its
    weakest cut, ``n`` all words of the language.  ``documents`` has columns
    ``text`` and ``lang``; a null language is ``und``, a null text empty.
    Phrases do not reach across punctuation or lines.  No documents, or no
    frequent phrase, give no rows.
    """
    documents = documents.select("text", "lang")
    listed = map_batches(documents, _count_words, "lang string, word string, hash bigint, n bigint")
    words = stored(listed.groupBy("lang", "word", "hash").agg(F.sum("n").alias("n")), "language-words")
    single = words.filter(F.col("n") >= least_count).select(
        F.col("hash").alias("key"), "lang", F.array("word").alias("words"), F.array("hash").alias("hashes"), F.col("n").alias("a")
    )
    word_bits = bitmap(single, BITS)
    pairs = _frequent(documents, _phrases(word_bits, None), least_count)
    chains = _frequent(documents, _phrases(word_bits, bitmap(pairs, BITS)), least_count)
    pairs = stored(_spelled(pairs, single, single), "frequent-pairs")
    phrases = pairs.union(_spelled(chains, pairs, pairs.union(single)))
    phrases = stored(phrases.withColumn("id", F.monotonically_increasing_id()), "counted-phrases")
    counts = ["lang", "words", "a"]
    scored = _weakest_cut(_not_inside(phrases), phrases.union(single.withColumn("id", F.lit(None))).select(counts))
    chosen = stored(_ranked(scored, best).select("lang", "words"), "best-phrases")
    wanted = stored(phrases.join(_with_parts(chosen), ["lang", "words"], "left_semi").select("id", "lang", "words", "hashes"), "wanted-phrases")
    counted = stored(wanted.join(_occurrences(documents, wanted), "id").select("id", *counts), "best-counts")
    scored = _weakest_cut(counted.join(chosen, ["lang", "words"], "left_semi"), counted.select(counts).union(single.select(counts)))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return _ranked(scored, best).join(totals, "lang").select("lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The strongest phrases of each language in all documents of a folder."""
    return collocations(read_documents(spark, source_dir))
