"""Keep or reject documents by how far their characters and common words diverge from their language.

Two histograms describe a text: its character classes, and its most common
function words (with all other words as one more class).  The same
histograms summed over all documents of a language are that language's
reference.  The Jensen-Shannon distance between a document and its
reference (0 to 1) is small for ordinary prose and large for shouting,
symbol noise, number dumps and word lists.  Short texts diverge by chance,
so a distance only counts from a minimum length on.

Everything is built-in DataFrame functions; nothing but the references, at
most one row a language of ``COMMON_WORDS`` and one for all others, leaves
the documents' own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.llm.sources import WORD, read_documents, stored

#: The most common function words by language.
COMMON_WORDS = {
    "de": ["der", "die", "und", "das", "in", "den", "von", "zu", "mit", "ist", "auf", "nicht"],
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "as", "was"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"],
}

#: Character classes, as the pattern of everything that is not in the class.
CHARACTER_CLASSES = {
    "capital": r"\P{Lu}+",
    "digit": r"[^0-9]+",
    "sentence": r"""[^.,;:!?'"()-]+""",
    "symbol": r"[^#*$%&|<>]+",
}

#: Largest distance of an ordinary text from its language, and the length from which it counts.
MAX_CHARACTER_DISTANCE = 0.25
MIN_CHARACTERS = 200
MAX_WORD_DISTANCE = 0.28
MIN_WORDS = 100

#: Base rules: fewest words, and the largest share (in hundredths) of words in repeated 8-word windows.
FEWEST_WORDS = 20
MAX_REPEATED = 30
WINDOW = 8


def _held(text: Column, word: Column) -> Column:
    """How many times ``text`` holds ``word``, from what is left without it."""
    return F.octet_length(text) - F.octet_length(F.replace(text, word, F.lit("")))


def _word_counts(text: Column, language: Column) -> Column:
    """How often each common word of its language stands between blanks; an unlisted language has none."""
    lists = [x for lang, words in COMMON_WORDS.items() for x in (F.lit(lang), F.array(*map(F.lit, words)))]
    words = F.coalesce(F.create_map(*lists)[language], F.array().cast("array<string>"))
    return F.transform(words, lambda word: _held(text, F.concat(F.lit(" "), word, F.lit(" "))) / (F.length(word) + 2))


def _language(lang: Column) -> Column:
    return F.when(lang.isin(list(COMMON_WORDS)), lang).otherwise("other")


def language_references(measured: DataFrame) -> DataFrame:
    """Histograms of each language, over all measured documents that are long enough to judge.

    Each document counts equally, by its shares, so that a few very long
    texts do not make the language.
    """
    rows = measured.filter((F.col("characters") >= MIN_CHARACTERS) & (F.col("n_words") >= FEWEST_WORDS))
    listed = max(map(len, COMMON_WORDS.values()))
    classes = [F.avg(F.col("class_counts")[i] / F.col("characters")) for i in range(len(CHARACTER_CLASSES))]
    common = [F.avg(F.get("common_counts", F.lit(i)) / F.col("n_words")) for i in range(listed)]
    return rows.groupBy("language").agg(
        F.array(*classes).alias("class_reference"), F.array_compact(F.array(*common)).alias("common_reference")
    )


def jensen_shannon(p: Column, q: Column) -> Column:
    """Distance of two distributions, given as arrays of shares: 0 for equal ones, 1 for disjoint ones.

    What the shares leave of 1 is one more class.
    """

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    def add(a: Column, b: Column) -> Column:
        return a + b

    def whole(shares: Column) -> Column:
        return F.concat(shares, F.array(F.greatest(F.lit(0.0), 1 - F.aggregate(shares, F.lit(0.0), add))))

    parts = F.zip_with(whole(p), whole(q), lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), add) / 2, F.lit(0.0)))


def _distance(counts: str, total: str, reference: str) -> Column:
    return jensen_shannon(F.transform(counts, lambda n: n / F.col(total)), F.col(reference))


def _with_repeated_words(rows: DataFrame) -> DataFrame:
    """Count the words in windows of ``WINDOW`` words that a text holds twice or more.

    Each step is a column of its own, so that its array is made once and not
    anew for every element that looks at it.  Most texts repeat no window
    and skip the sorting.
    """
    n_windows = F.size("_words") - (WINDOW - 1)

    def joined(step: int):  # hashes of runs of words, from hashes of the two halves
        return F.transform("_windows", lambda h, i: F.xxhash64(h, F.get("_windows", i + step)))

    rows = rows.withColumn("_windows", F.transform("_words", lambda word: F.xxhash64(word)))
    step = 1
    while step < WINDOW:
        rows, step = rows.withColumn("_windows", joined(step)), 2 * step
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(at: Column, i: Column) -> Column:
        before, after = (F.get("_placed", j)["h"] for j in (i - 1, i + 1))
        return F.coalesce(at["h"] == before, F.lit(False)) | F.coalesce(at["h"] == after, F.lit(False))

    starts = F.sort_array(F.transform(F.filter("_placed", repeated), lambda at: at["i"]))
    new = F.transform(
        "_starts", lambda s, i: F.least(F.lit(WINDOW), F.coalesce(s - F.get("_starts", i - 1), F.lit(WINDOW)))
    )
    return (
        rows.withColumn("_windows", F.when(n_windows > 0, F.slice("_windows", F.lit(1), n_windows)))
        .withColumn("_placed", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), placed))
        .withColumn("_starts", starts)
        .withColumn("n_repeat_words", F.coalesce(F.aggregate(new, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("bigint"))
    )


def measure_documents(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang"
) -> DataFrame:
    """Counts and histograms of every document, with its own columns as the struct ``row``, so that no name clashes."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), F.col(id_column).alias("doc_id"),
        F.col(text_column).alias("text"), _language(F.col(lang_column)).alias("language"),
    ).withColumns({
        "_words": F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
        "_lines": F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD)),
        "class_counts": F.array(*[F.length(F.regexp_replace(text, rest, "")) for rest in CHARACTER_CLASSES.values()]),
    })
    return _with_repeated_words(rows).select(
        "row", "doc_id", "language", "class_counts",
        F.length(text).alias("characters"),
        _word_counts(text, F.col("language")).alias("common_counts"),
        F.size("_words").cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        F.col("class_counts")[list(CHARACTER_CLASSES).index("symbol")].cast("bigint").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        "n_repeat_words",
    )


def judge_documents(measured: DataFrame) -> DataFrame:
    """Decide which measured documents are kept.

    Adds ``base_failed``, both distances and ``kept``.  A null or empty text
    has no words and fails the base rules; a null or unlisted language is
    compared, by its characters, with all other unlisted ones.
    """
    # one row a listed language and one for the rest: always small enough to broadcast
    references = F.broadcast(language_references(measured))
    base_failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    far = (
        ((F.col("characters") >= MIN_CHARACTERS) & (F.col("character_distance") > MAX_CHARACTER_DISTANCE))
        | ((F.col("n_words") >= MIN_WORDS) & (F.col("word_distance") > MAX_WORD_DISTANCE))
    )
    return (
        measured.join(references, "language", "left")
        .withColumns({
            "base_failed": base_failed,
            "character_distance": F.when(F.col("characters") > 0, _distance("class_counts", "characters", "class_reference")),
            "word_distance": F.when(F.col("n_words") > 0, _distance("common_counts", "n_words", "common_reference")),
        })
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(far, F.lit(False)))
        .drop("language", "characters", "class_counts", "common_counts", "class_reference", "common_reference")
    )


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality verdict on every document of a folder."""
    return judge_documents(stored(measure_documents(read_documents(spark, source_dir)).drop("row"), "quality"))


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The documents that the quality rules keep, with their own columns."""
    return judge_documents(stored(measure_documents(documents), "quality")).filter("kept").select("row.*")
