"""Language identification of mixed-language text, word by word.

A word's script narrows the languages it can be in.  Each word then scores for
each of these by its character sequences, and the Viterbi algorithm finds the
labels with the best total, where a change of language costs a fixed penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlens.llm.text import Pieces, byte_slices, split_words, widened

#: Character sequences are counted in so many buckets.
BUCKETS = 1 << 14

#: Scripts that tell languages apart; a word belongs to the first one it has a letter of.
SCRIPTS = ["Latin", "Cyrillic", "Greek", "Arabic", "Hebrew", "Devanagari", "Bengali", "Tamil", "Thai", "Hangul", "Hiragana", "Katakana", "Han"]
OTHER_SCRIPT = len(SCRIPTS)

#: A language is a candidate for a script with at least this share of its words.
SCRIPT_SHARE = 0.001

#: What a change of language costs, in natural-log units.
SWITCH_PENALTY = 12.0

#: The most that one character sequence can speak for or against a language.
CLIP = 4.0

NO_LANGUAGE = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    #: Log probability of each bucket in each language, less the languages' mean.
    scores: np.ndarray
    #: Whether a language is a candidate for a script.
    candidates: np.ndarray


def features(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For words as UTF-8: the buckets of their 2- to 4-byte sequences, whose they are, and scripts.

    The script is -1 for words without a letter; those have no sequences.
    """
    strings = pc.utf8_lower(words.cast(pa.large_string()))
    lettered = pc.match_substring_regex(strings, r"\pL").to_numpy(zero_copy_only=False)
    script = np.full(len(words), OTHER_SCRIPT)
    for k, name in reversed([*enumerate(SCRIPTS)]):
        script[pc.match_substring_regex(strings, rf"\p{{{name}}}").to_numpy(zero_copy_only=False)] = k
    script[~lettered] = -1
    space, nothing = (pa.scalar(text, pa.large_string()) for text in (" ", ""))
    bounded = pc.binary_join_element_wise(space, strings, space, nothing)
    _, offsets, data = bounded.buffers()
    offsets = np.frombuffer(offsets, np.int64)[: len(words) + 1]
    data = np.frombuffer(data, np.uint8)[: offsets[-1]].astype(np.uint32)
    owner = np.repeat(np.arange(len(words)), np.diff(offsets))
    buckets, owners = [], []
    for size in (2, 3, 4):
        n = len(data) - size + 1
        if n <= 0:
            continue
        code = np.full(n, size, np.uint32)
        for k in range(size):
            code = code * np.uint32(0x01000193) ^ data[k : k + n]
        inside = (owner[:n] == owner[size - 1 :]) & (script[owner[:n]] >= 0)
        buckets.append((code[inside] * np.uint32(0x9E3779B1)) >> np.uint32(18))
        owners.append(owner[:n][inside])
    if not buckets:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64), script
    return np.concatenate(buckets), np.concatenate(owners), script


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Count character sequences and scripts per language over all ``docs`` with a language.

    Every task sends at most BUCKETS counts a language; the model has as many.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in byte_slices(batches, text):
            words = split_words(batch.column(text))
            buckets, owner, script = features(words.distinct)
            labels = batch.column(lang).dictionary_encode()
            label = labels.indices.to_numpy(zero_copy_only=False)[words.rows]
            for k, name in enumerate(labels.dictionary.to_pylist()):
                times = np.bincount(words.codes[label == k], minlength=len(script))
                total = totals.setdefault(name, np.zeros(BUCKETS + OTHER_SCRIPT + 1))
                total[:BUCKETS] += np.bincount(buckets, times[owner], BUCKETS)
                total[BUCKETS:] += np.bincount(script[script >= 0], times[script >= 0], OTHER_SCRIPT + 1)
        for name, total in totals.items():
            filled = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": [name] * len(filled), "bucket": pa.array(filled, pa.int32()), "n": total[filled]})

    known = docs.filter(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(text, lang)
    rows = known.mapInArrow(count, "lang string, bucket int, n double").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((BUCKETS + OTHER_SCRIPT + 1, len(languages)))
    counts[rows["bucket"], np.searchsorted(languages, rows["lang"])] = rows["n"]
    sequences, scripts = counts[:BUCKETS] + 0.5, counts[BUCKETS:]
    logs = np.log(sequences / sequences.sum(0))
    scores = np.clip(logs - logs.mean(1, keepdims=True), -CLIP, CLIP) if languages else logs
    return LanguageModel(languages, scores, scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(0), 1))


def score_words(model: LanguageModel, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Scores of distinct words in each language, and whether they have a letter."""
    buckets, owner, script = features(words)
    scores = np.stack([np.bincount(owner, model.scores[buckets, k], len(words)) for k in range(len(model.languages))], 1)
    possible = model.candidates[script]
    scores[(script >= 0)[:, None] & possible.any(1, keepdims=True) & ~possible] = -1e3
    return scores, script >= 0


def best_labels(words: Pieces, scores: np.ndarray) -> np.ndarray:
    """The language of each word on the best path through each row, all rows at once."""
    counts, k = words.counts, scores.shape[1]
    order = np.argsort(-counts, kind="stable")
    starts, alive = words.starts[:-1][order], np.searchsorted(-counts[order], -np.arange(counts.max(initial=0)), side="left")
    total = np.zeros((len(order), k))
    number = np.min_scalar_type(k)  # the smallest type that holds every language
    came_from = np.zeros((len(words.codes), k), number)
    own = np.arange(k, dtype=number)
    for step, n in enumerate(alive):
        at, before = starts[:n] + step, total[:n]
        top = before.argmax(1)
        switched = before[np.arange(n), top][:, None] - (SWITCH_PENALTY if step else 0)
        stay = before >= switched
        came_from[at] = np.where(stay, own, top[:, None])
        total[:n] = np.where(stay, before, switched) + scores[words.codes[at]]
    labels = np.zeros(len(words.codes), number)
    now = total.argmax(1).astype(number)
    for step in range(len(alive) - 1, -1, -1):
        at = starts[: alive[step]] + step
        labels[at] = now[: alive[step]]
        now[: alive[step]] = came_from[at, now[: alive[step]]]
    return labels


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add spans, lang_pred and score to ``docs``; the text column is left out.

    ``spans`` lists the stretches of one language: its name, the first word and
    the number of words.  ``lang_pred`` is the language with most bytes in words,
    of which it has the share ``score``; without any letter, or for null, it is
    ``und`` with a score of 0 and no spans.
    """
    columns = [c for c in docs.columns if c not in (text, "spans", "lang_pred", "score")]
    schema = widened(docs.select(columns), "spans array<struct<lang: string, first: int, words: int>>, lang_pred string, score double")

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, NO_LANGUAGE], object)
        none, size = len(names) - 1, len(names)
        for batch in byte_slices(batches, text):
            words, rows = split_words(batch.column(text)), batch.num_rows
            row = words.rows
            if none and len(words.codes):
                scores, lettered = score_words(model, words.distinct)
                labels = best_labels(words, scores)
                weight = np.where(lettered, pc.binary_length(words.distinct).to_numpy(zero_copy_only=False), 0)[words.codes]
            else:
                labels, weight = np.full(len(row), none), np.zeros(len(row))
            shares = np.bincount(row * size + labels, weight, rows * size).reshape(rows, size)
            filled = shares.sum(1) > 0
            chosen = np.where(filled, shares.argmax(1), none)
            first = np.flatnonzero(np.append(True, (labels[1:] != labels[:-1]) | (row[1:] != row[:-1]))) if len(row) else np.zeros(0, np.int64)
            length = np.diff(np.append(first, len(row)))
            first, length = first[filled[row[first]]], length[filled[row[first]]]
            spans = pa.StructArray.from_arrays([pa.array(names[labels[first]], pa.string()), pa.array(first - words.starts[row[first]], pa.int32()), pa.array(length, pa.int32())], ["lang", "first", "words"])
            bounds = np.searchsorted(row[first], np.arange(rows + 1)).astype(np.int32)
            score = shares.max(1) / np.maximum(shares.sum(1), 1)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.ListArray.from_arrays(pa.array(bounds), spans), pa.array(names[chosen], pa.string()), pa.array(score)], names=schema.names
            )

    return docs.select(*columns, text).mapInArrow(label, schema)


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those that name one."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    model = learn_languages(docs.filter("not held_out"))
    return identify_languages(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score", "spans")
