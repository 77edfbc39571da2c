"""Quality rules: does a document look like running text of a known language?

A document's histograms of character classes and common words are compared with
those of each language by Jensen-Shannon distance.  All of it is column
expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mentionlens.session import cut_lineage

SPACE = r"[\x20\x09-\x0D]+"

#: Character classes as regular expressions; other letters and marks are the rest.
CLASSES = {"upper": r"\p{Lu}", "digit": r"\p{N}", "stop": r"[.,;:'\"?-]", "symbol": r"[^\p{L}\p{M}\p{N}\s.,;:'\"?-]"}

#: Common words of each language; only words up to this length are counted.
COMMON_WORDS, COMMON_LENGTH = 10, 5

#: A document is kept if its distance to some language is at most this.
MOST_DISTANCE = 0.28

#: Common words say little about a shorter text, which is judged by characters alone.
LEAST_WORDS = 100

#: The least number of words of a document, and the most that may lie in repeated 3-word windows, in percent.
BASE_WORDS, BASE_REPEATED = 50, 50


def common_words(docs: DataFrame) -> list[str]:
    """The most frequent short words of all languages that ``docs`` name."""
    words = docs.filter("lang is not null and text is not null").select("lang", F.explode(F.split("text", SPACE)).alias("word"))
    counted = words.filter((F.length("word") <= COMMON_LENGTH) & (F.col("word") != "")).groupBy("lang", "word").count()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    chosen = counted.withColumn("rank", rank).filter(F.col("rank") <= COMMON_WORDS).select("word").distinct()
    return sorted(r.word for r in chosen.collect())


def repeated_words() -> Column:
    """How many of ``words`` lie in a 3-word window whose hash in ``windows`` occurs twice or more."""
    placed = F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))

    def covered(ordered: Column) -> Column:
        same = F.filter(ordered, lambda x, i: F.coalesce((x.hash == F.get(ordered, i - 1).hash) | (x.hash == F.get(ordered, i + 1).hash), x.hash == F.get(ordered, i - 1).hash, x.hash == F.get(ordered, i + 1).hash, F.lit(False)))
        starts = F.transform(same, lambda x: x["at"])
        return F.size(F.array_union(F.array_union(starts, F.transform(starts, lambda i: i + 1)), F.transform(starts, lambda i: i + 2)))

    counted = F.transform(F.array(F.sort_array(placed)), covered)[0]
    return F.when(F.size(F.array_distinct("windows")) < F.size("windows"), counted).otherwise(0)


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.regexp_replace(line, SPACE, "") != "")
    return F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))[0]


def measure(docs: DataFrame, common: list[str]) -> DataFrame:
    """Counts for each row of ``docs`` (doc_id, text, lang): what the rules and references need.

    ``classes`` counts characters in words by class, the rest last; ``common``
    counts the common words, other words last.
    """
    text = F.coalesce("text", F.lit(""))
    # two spaces around each word, so that neighbours share none
    spaced = docs.select("doc_id", "lang", text.alias("text"), F.concat(F.lit("  "), F.regexp_replace(text, SPACE, "  "), F.lit("  ")).alias("spaced"))
    split = spaced.select("*", F.filter(F.split("text", SPACE), lambda w: w != "").alias("words"))
    hashes = F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    windows = F.slice(hashes, F.lit(1), F.greatest(F.size("words") - 2, F.lit(0)))
    counted = split.select(
        "doc_id",
        "lang",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.replace("spaced", F.lit(" "))).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        repeated_lines(F.col("text")).cast("long").alias("n_dup_lines"),
        windows.alias("windows"),
        F.array(*(F.regexp_count("text", F.lit(pattern)) for pattern in CLASSES.values())).alias("classes"),
        F.array(*(((F.octet_length("spaced") - F.octet_length(F.replace("spaced", F.lit(f" {w} ")))) / (len(w.encode()) + 2)).cast("int") for w in common)).alias("common"),
    )

    def with_rest(counts: str, total: str) -> Column:
        rest = F.col(total) - F.aggregate(counts, F.lit(0).cast("long"), lambda a, x: a + x)
        return F.concat(F.col(counts).cast("array<long>"), F.array(F.greatest(rest, F.lit(0)))).alias(counts)

    return counted.select(
        "doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", repeated_words().cast("long").alias("n_repeat_words"), with_rest("classes", "word_chars"), with_rest("common", "n_words")
    )


def references(measured: DataFrame) -> list[tuple[list[float], list[float]]]:
    """For each language: its shares of character classes and of common words."""

    def summed(column: str, size: int) -> list[Column]:
        return [F.sum(F.get(column, k)).alias(f"{column}{k}") for k in range(size)]

    first = measured.select(F.size("classes").alias("classes"), F.size("common").alias("common")).first()
    if first is None:
        return []
    sizes = first.asDict()
    named = measured.filter("lang is not null and n_words > 0").groupBy("lang")
    rows = named.agg(*(c for column, size in sizes.items() for c in summed(column, size))).orderBy("lang").collect()
    totals = [[[r[f"{column}{k}"] for k in range(size)] for column, size in sizes.items()] for r in rows]
    return [tuple([n / max(1, sum(counts)) for n in counts] for counts in both) for both in totals]


def distance(counts: str, total: str, reference: list[float]) -> Column:
    """Jensen-Shannon distance of a histogram to a reference, from 0 to 1; ``total`` is its sum."""
    total = F.greatest(total, F.lit(1))

    def part(p: Column, m: Column) -> Column:
        return F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)

    terms = []
    for k, q in enumerate(reference):
        p = F.get(counts, k) / total
        terms.append(part(p, (p + q) / 2) + part(F.lit(q), (p + q) / 2))
    return F.sqrt(F.greatest(reduce(Column.__add__, terms) / 2, F.lit(0.0)))


def judge_quality(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text, lang): counts, base_failed, distance and kept.

    ``distance`` is that to the nearest language which the rows name, over both
    histograms, or over characters alone for short texts; without languages it is
    0.  Null texts count as empty; they and other short texts fail the base rules.
    """
    measured = cut_lineage(measure(docs, common_words(docs)))
    distances = []
    for classes, common in references(measured):
        by_class = distance("classes", "word_chars", classes)
        distances.append(F.when(F.col("n_words") < LEAST_WORDS, by_class).otherwise((by_class + distance("common", "n_words", common)) / 2))
    nearest = F.array_min(F.array(*distances)) if distances else F.lit(0.0)
    failed = (F.col("n_words") < BASE_WORDS) | (100 * F.col("n_repeat_words") > BASE_REPEATED * F.col("n_words"))
    judged = measured.select("*", failed.alias("base_failed"), nearest.alias("distance")).drop("lang", "classes", "common")
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= MOST_DISTANCE))


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents look like running text of one of the languages in the table."""
    return judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang"))
