"""Find licences named in documents with ordered signature rules.

A text is brought to lower-case words.  Documents without any licence
keyword end there.  In the others every word carries its position, so that
whatever a rule's regular expression matches says by itself where it starts
and ends.  Only the rules whose keyword occurs are tried.  Where detections
overlap, one that lies inside another is dropped, and of two over the same
words the rule that comes first wins: "apache license version 2 0" hides
the plain "apache license" within it.

Everything is built-in DataFrame functions over each document's own row; no
row leaves its partition.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.llm.sources import read_documents

#: A word: letters a-z, digits and every character beyond ASCII.  Java looks
#: a list of single characters up in a bit set, but tries ranges one by one.
LICENSE_WORD = "[^" + "".join(rf"\x{i:02X}" for i in range(128) if chr(i) not in string.ascii_lowercase + string.digits) + "]+"

#: Base phrases and their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Licence families: label, keyword, names (words; "?" makes the word before it optional), versions.
FAMILIES = [
    ("agpl", "affero", ["gnu? affero general public license", "affero gpl"], ["1.0", "3.0"]),
    ("agpl", "agpl", ["agpl"], ["1.0", "3.0"]),
    ("lgpl", "lesser", ["gnu? lesser general public license"], ["2.1", "3.0"]),
    ("lgpl", "library", ["gnu? library general public license"], ["2.0", "2.1"]),
    ("lgpl", "lgpl", ["lgpl"], ["2.0", "2.1", "3.0"]),
    ("gfdl", "documentation", ["gnu? free documentation license"], ["1.1", "1.2", "1.3"]),
    ("gpl", "general", ["gnu? general public license"], ["1.0", "2.0", "3.0"]),
    ("gpl", "gpl", ["gnu? gpl"], ["1.0", "2.0", "3.0"]),
    ("apache", "apache", ["apache software? license", "apache"], ["1.0", "1.1", "2.0"]),
    ("mpl", "mozilla", ["mozilla public license"], ["1.0", "1.1", "2.0"]),
    ("mpl", "mpl", ["mpl"], ["1.0", "1.1", "2.0"]),
    ("epl", "eclipse", ["eclipse public license"], ["1.0", "2.0"]),
    ("edl", "eclipse", ["eclipse distribution license"], ["1.0"]),
    ("cddl", "distribution", ["common development and distribution license"], ["1.0", "1.1"]),
    ("cpl", "common", ["common public license"], ["1.0"]),
    ("eupl", "european", ["european union public license"], ["1.0", "1.1", "1.2"]),
    ("eupl", "eupl", ["eupl"], ["1.0", "1.1", "1.2"]),
    ("artistic", "artistic", ["artistic license"], ["1.0", "2.0"]),
    ("bsl", "boost", ["boost software license"], ["1.0"]),
    ("busl", "business", ["business source license"], ["1.0", "1.1"]),
    ("sspl", "server", ["server side public license"], ["1.0"]),
    ("ofl", "font", ["sil? open font license"], ["1.0", "1.1"]),
    ("osl", "open", ["open software license"], ["1.0", "2.0", "2.1", "3.0"]),
    ("afl", "academic", ["academic free license"], ["1.1", "1.2", "2.0", "2.1", "3.0"]),
    ("psf", "python", ["python software foundation license"], ["2.0"]),
    ("psf", "psf", ["psf license"], ["2.0"]),
    ("php", "php", ["php license"], ["3.0", "3.01"]),
    ("zpl", "zope", ["zope public license"], ["1.1", "2.0", "2.1"]),
    ("lppl", "latex", ["latex project public license"], ["1.0", "1.1", "1.2", "1.3"]),
    ("ms-pl", "microsoft", ["microsoft public license"], []),
    ("ms-rl", "microsoft", ["microsoft reciprocal license"], []),
    ("cecill", "cecill", ["cecill"], ["1.0", "1.1", "2.0", "2.1"]),
    ("odbl", "database", ["open database license"], ["1.0"]),
    ("odc-by", "attribution", ["open data commons attribution license"], ["1.0"]),
    ("bsd-2-clause", "bsd", ["bsd 2 clause", "simplified bsd"], []),
    ("bsd-2-clause", "freebsd", ["freebsd license"], []),
    ("bsd-3-clause", "bsd", ["bsd 3 clause", "new bsd", "modified bsd"], []),
    ("bsd-4-clause", "bsd", ["bsd 4 clause", "original bsd"], []),
    ("bsd", "bsd", ["bsd license", "bsd style license"], []),
    ("isc", "isc", ["isc license"], []),
    ("zlib", "zlib", ["zlib license", "zlib libpng license"], []),
    ("unlicense", "unlicense", ["the unlicense"], []),
    ("wtfpl", "wtfpl", ["wtfpl"], ["2.0"]),
    ("0bsd", "0bsd", ["0bsd"], []),
    ("mit", "mit", ["mit license", "mit expat license", "mit x11 license"], []),
    ("mit", "permission", ["permission is hereby granted free of charge to any person obtaining a copy"], []),
    ("cc0", "cc0", ["cc0"], ["1.0"]),
    ("public-domain", "domain", ["released into the public domain", "dedicated to the public domain"], []),
    ("all-rights-reserved", "rights", ["all rights reserved"], []),
]
#: Creative Commons terms: short form and long name, with "by" alone last.
CREATIVE_COMMONS = {
    "by nc nd": "attribution non? commercial no derivatives",
    "by nc sa": "attribution non? commercial share alike",
    "by nc": "attribution non? commercial",
    "by nd": "attribution no derivatives",
    "by sa": "attribution share alike",
    "by": "attribution",
}
CREATIVE_COMMONS_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]


def _expression(words: str) -> str:
    """A regular expression for words that carry their positions."""
    out = []
    for word in words.split():
        one = rf"\d+:{word.rstrip('?')} "
        out.append(f"(?:{one})?" if word.endswith("?") else one)
    return "".join(out)


def _version(version: str) -> str:
    """The words of a version; a final ".0" may be missing where no further number follows."""
    major, minor = version.split(".")
    tail = rf"(?:\d+:{minor} |(?!\d+:\d))" if minor == "0" else rf"\d+:{minor} "
    return rf"(?:\d+:(?:version|v) )?\d+:v?{major} {tail}"


def license_rules() -> list[tuple[str, str, str]]:
    """The ordered rules (keyword, expression, label): each name with each version, then without one."""
    families = [(f"cc-{short.replace(' ', '-')}", "cc", [f"cc {short}"], CREATIVE_COMMONS_VERSIONS) for short in CREATIVE_COMMONS]
    families += [
        (f"cc-{short.replace(' ', '-')}", "commons", [f"creative commons {name}"], CREATIVE_COMMONS_VERSIONS)
        for short, name in CREATIVE_COMMONS.items()
    ]
    rules = []
    for label, keyword, names, versions in FAMILIES + families:
        for name in names:
            rules += [(keyword, _expression(name) + _version(v), f"{label}-{v}") for v in versions]
            if " " in name or not versions or label != "apache":
                rules.append((keyword, _expression(name), label))
    return rules


def _ends(match: Column) -> tuple[Column, Column]:
    """First and last word position of a matched stretch."""
    words = F.split(F.rtrim(match), " ")

    def at(word: Column) -> Column:
        return F.substring_index(word, ":", 1).cast("bigint")

    return at(F.element_at(words, 1)), at(F.element_at(words, -1))


def scan_licenses(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licence mentions of each document, one row a document.

    ``n_base``, ``first_word`` and ``last_word`` count and locate the places
    of the base phrases (words from 0; null without one); ``labels`` adds
    what the signature rules find to the base labels.  ``score`` is 0 without
    a licence, and else tells how specific the finding is: 0.5 for a family,
    1 for a version.  A null or empty text has no words and no labels.
    """
    rules = license_rules()
    upper, lower = string.ascii_uppercase, string.ascii_lowercase
    keywords = sorted({keyword for keyword, _, _ in rules})
    rows = documents.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    words = F.regexp_extract_all(F.translate("text", upper, lower), F.lit(LICENSE_WORD), F.lit(0))
    placed = F.concat(F.array_join(F.transform("words", lambda w, i: F.concat(i.cast("string"), F.lit(":"), w)), " "), F.lit(" "))
    base = "|".join(_expression(phrase) for phrase in BASE_PHRASES)
    rows = (
        rows.select("doc_id", words.alias("words"))
        .withColumn("present", F.array_intersect("words", F.array(*map(F.lit, keywords))))
        .withColumn("placed", F.when(F.size("present") > 0, placed))
        .select("doc_id", F.size("words").cast("bigint").alias("n_words"), "present", "placed")
        .withColumn("base", F.coalesce(F.regexp_extract_all("placed", F.lit(rf"(?<!\S)(?:{base})"), F.lit(0)), F.array().cast("array<string>")))
    )
    table = F.array(*[F.struct(F.lit(i).alias("rank"), *[F.lit(x).alias(n) for n, x in zip(("keyword", "expression", "label"), r)]) for i, r in enumerate(rules)])

    def detections(rule: Column) -> Column:
        found = F.regexp_extract_all(F.col("placed"), F.concat(F.lit(r"(?<!\S)"), rule["expression"]), F.lit(0))

        def place(match: Column) -> Column:
            start, end = _ends(match)
            return F.struct(start.alias("start"), (-end).alias("minus_end"), rule["rank"].alias("rank"), rule["label"].alias("label"))

        return F.transform(found, place)

    tried = F.filter(table, lambda rule: F.array_contains(F.col("present"), rule["keyword"]))
    found = F.sort_array(F.flatten(F.transform(tried, detections)))
    nothing = F.struct(F.lit(-1).cast("bigint").alias("end"), F.array().cast("array<string>").alias("labels"))

    def outermost(seen: Column, one: Column) -> Column:
        # sorted by start, longest first, then by rule: whatever ends no later than one before it lies inside that one
        inside = -one["minus_end"] <= seen["end"]
        return F.struct(
            F.greatest(seen["end"], -one["minus_end"]).alias("end"),
            F.when(inside, seen["labels"]).otherwise(F.array_union(seen["labels"], F.array(one["label"]))).alias("labels"),
        )

    starts = F.transform("base", lambda match: _ends(match)[0])
    plain = F.transform("base", lambda match: F.regexp_replace(F.rtrim(match), r"\d+:", ""))
    names = F.create_map(*[F.lit(x) for pair in BASE_PHRASES.items() for x in pair])
    return (
        rows.withColumn("found", F.when(F.col("placed").isNotNull(), found))
        .withColumn("method", F.coalesce(F.aggregate("found", nothing, outermost)["labels"], F.array().cast("array<string>")))
        .withColumn("named", F.transform(F.array_distinct(plain), lambda phrase: names[phrase]))
        .withColumn("all_labels", F.array_union("named", "method"))
        .select(
            "doc_id", "n_words", F.size("base").cast("bigint").alias("n_base"),
            F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
            F.array_join(F.sort_array("named"), ",").alias("base_labels"),
            F.array_join(F.sort_array("all_labels"), ",").alias("labels"),
            F.when(F.exists("all_labels", lambda x: x.rlike(r"\d\.\d")), 1.0)
            .when(F.size("all_labels") > 0, 0.5).otherwise(0.0).alias("score"),
        )
    )


def license_mentions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences named in the documents of a folder."""
    return scan_licenses(read_documents(spark, source_dir))
