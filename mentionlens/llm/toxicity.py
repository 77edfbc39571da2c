"""Toxicity scores by weak supervision.

A lexicon of words and word beginnings is mined from labelled documents and
dealt out to many voters.  A generative label model estimates from all documents
how accurate the voters are and which of them say the same thing; its posterior
labels then train a linear classifier.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlens.llm.text import byte_slices, frees_memory, split_words, widened
from mentionlens.session import cut_lineage

#: The lexicon is mined from about so many labelled documents at most.
LABELLED_ROWS = 20_000

#: The classifier is fitted to about so many documents at most.
CLASSIFIER_ROWS = 40_000

#: A term is in the lexicon if at least so many labelled documents with it are toxic, and this share of them.
LEAST_DOCUMENTS, LEAST_SHARE = 5, 0.8

#: Word beginnings of these lengths are patterns; they catch inflected and compound forms.
PATTERN_LENGTHS = (4, 5, 6)

#: Voters with words, voters for each pattern length, and two that count terms.
WORD_VOTERS, PATTERN_VOTERS = 4, 2
VOTERS = WORD_VOTERS + PATTERN_VOTERS * len(PATTERN_LENGTHS) + 2

#: The counting voters: so many different terms, and so many for each hundred different words.
REPEATED, DENSE = 3, 1.0

#: Words of this length are rare enough to tell documents apart.
LONG_WORD = 10

STRIPPED = r"^\PL+|\PL+$"


class Classifier(NamedTuple):
    terms: np.ndarray
    votes: np.ndarray
    bias: float


def mine_lexicon(labelled: DataFrame) -> list[str]:
    """Terms that mark toxic documents, out of ``text`` and ``toxic`` (0 or 1).

    A pattern is written with a star at its end.  The terms of every document
    count, but those that near copies share count once, or any word of a much copied
    toxic document would be in the lexicon.  Near copies mostly agree in the least
    of two independent hashes of their long words, which other texts hardly do.  The bound on labelled documents bounds the lexicon.
    """
    words = F.transform(F.split(F.lower("text"), r"[\x20\x09-\x0D]+"), lambda w: F.regexp_replace(w, STRIPPED, ""))
    forms = F.flatten(F.transform(F.array_distinct(words), lambda w: F.array(w, *(F.when(F.length(w) > k, F.concat(F.left(w, F.lit(k)), F.lit("*"))) for k in PATTERN_LENGTHS))))
    long = F.filter(words, lambda w: F.length(w) >= LONG_WORD)
    least = [F.coalesce(F.array_min(F.transform(long, lambda w, seed=seed: F.xxhash64(w, F.lit(seed)))), F.xxhash64("text")) for seed in (1, 2)]
    labelled = labelled.withColumn("least", F.struct(*least))
    terms = labelled.select("toxic", "least", F.explode(F.array_distinct(forms)).alias("term")).filter("term != ''").distinct()
    counted = terms.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
    chosen = counted.filter((F.col("toxic") >= LEAST_DOCUMENTS) & (F.col("toxic") >= LEAST_SHARE * F.col("n")))
    return [r.term for r in chosen.orderBy(F.desc("toxic"), "term").collect()]


def voter_of(place: int, term: str) -> int:
    """The voter that a term of the lexicon belongs to."""
    if not term.endswith("*"):
        return place % WORD_VOTERS
    return WORD_VOTERS + PATTERN_VOTERS * PATTERN_LENGTHS.index(len(term) - 1) + place % PATTERN_VOTERS


def cast_votes(docs: DataFrame, lexicon: list[str]) -> DataFrame:
    """Replace ``text`` by ``_terms``, the lexicon's terms in it, and ``_votes``, a bit for each voter."""
    columns = [c for c in docs.columns if c not in ("text", "_terms", "_votes")]
    schema = widened(docs.select(columns), "_terms array<int>, _votes int")
    places = {term: k for k, term in enumerate(lexicon)}
    bits = np.array([1 << voter_of(k, term) for term, k in places.items()], np.int64)

    @frees_memory
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches):
            words, rows = split_words(batch.column("text")), batch.num_rows
            plain = pc.replace_substring_regex(pc.utf8_lower(words.distinct.cast(pa.large_string())), STRIPPED, "").to_pylist()
            found = [(i, places[form]) for i, word in enumerate(plain) for form in (word, *(word[:k] + "*" for k in PATTERN_LENGTHS if len(word) > k)) if form in places]
            owner, term = np.array(found, np.int64).reshape(-1, 2).T
            first, last = np.searchsorted(owner, words.codes), np.searchsorted(owner, words.codes, side="right")
            hit = np.flatnonzero(last > first)
            many = (last - first)[hit]
            flat = np.arange(many.sum()) + np.repeat(first[hit] - np.cumsum(many) + many, many)
            pairs = np.unique(np.repeat(words.rows[hit], many) * len(places) + term[flat]) if len(hit) else np.zeros(0, np.int64)
            row, term = pairs // max(1, len(places)), pairs % max(1, len(places))
            n = np.bincount(row, minlength=rows)
            votes = np.zeros(rows, np.int64)
            np.bitwise_or.at(votes, row, bits[term] if len(term) else term)
            votes |= (n >= REPEATED).astype(np.int64) << (VOTERS - 2) | ((n > 0) & (100 * n >= DENSE * words.counts)).astype(np.int64) << (VOTERS - 1)
            terms = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n)), pa.int32()), pa.array(term, pa.int32()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), terms, pa.array(votes, pa.int32())], names=schema.names)

    return docs.select(*columns, "text").mapInArrow(vote, schema)


def spread(votes: np.ndarray) -> np.ndarray:
    """A column of 0 and 1 for each voter."""
    return (votes[:, None] >> np.arange(VOTERS) & 1).astype(float)


def label_model(votes: np.ndarray, counts: np.ndarray, prior: float) -> np.ndarray:
    """The posterior probability of toxicity for each pattern of votes.

    Expectation maximisation over two hidden classes.  ``counts`` says how many
    documents cast each pattern.  A voter that goes along with others within a
    class counts for less, in proportion to these correlations.
    """
    x, said = spread(votes), np.array([bin(v).count("1") for v in votes])
    posterior = np.where(said >= 3, 0.95, np.where(said > 0, 0.4, 0.01))
    for _ in range(50):
        evidence, shared = np.zeros(len(votes)), np.zeros((VOTERS, VOTERS))
        rates = []
        for weight in (counts * posterior, counts * (1 - posterior)):
            rate = (weight @ x + 0.5) / (weight.sum() + 1)
            off = x - rate
            spreads = np.sqrt(rate * (1 - rate))
            shared += 0.5 * np.abs((off * weight[:, None]).T @ off / (weight.sum() + 1) / np.outer(spreads, spreads))
            rates.append(rate)
        np.fill_diagonal(shared, 1)
        own = 1 / shared.sum(1)  # 1 for a voter without correlations
        toxic, clean = rates
        evidence = (x * np.log(toxic / clean) + (1 - x) * np.log((1 - toxic) / (1 - clean))) @ own
        posterior = 1 / (1 + np.exp(-np.clip(evidence + np.log(prior / (1 - prior)), -30, 30)))
    return posterior


def flattened(terms: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Each term of a column of lists, with the place of its row."""
    return np.repeat(np.arange(len(terms)), terms.map(len).to_numpy(np.int64)), np.concatenate([np.zeros(0, np.int64), *terms]).astype(np.int64)


def fit_classifier(sample: pd.DataFrame, n_terms: int) -> Classifier:
    """Logistic regression of ``target`` on the terms and votes of some documents."""
    row, term = flattened(sample.terms)
    x, target = spread(sample.votes.to_numpy(np.int64)), sample.target.to_numpy()
    terms, votes, bias = np.zeros(n_terms), np.zeros(VOTERS), -3.0
    rate = 4.0 / (1 + VOTERS)
    for _ in range(400):
        score = bias + x @ votes + np.bincount(row, terms[term], len(sample))
        miss = target - 1 / (1 + np.exp(-score))
        # each weight's step is scaled by how often its feature occurs
        terms += rate * np.bincount(term, miss[row], n_terms) / (10 + np.bincount(term, minlength=n_terms)) - 1e-3 * terms
        votes += rate * (miss @ x) / (10 + x.sum(0)) - 1e-3 * votes
        bias += rate * miss.mean()
    return Classifier(terms, votes, bias)


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: str | None = None) -> DataFrame:
    """Add ``score`` (0 to 1) to ``docs``, whose ``text`` column is left out.

    ``labels`` has doc_id and toxic (0 or 1); rows of ``docs`` where the boolean
    column ``held_out`` is true teach nothing.  Null and empty texts get the
    score of a text without any term.  Without toxic labels, all scores are 0.
    """
    teaching = docs.filter(~F.col(held_out)) if held_out else docs
    labels = labels.filter("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = teaching.select("doc_id").join(labels, "doc_id").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    if not known.toxic:
        return docs.drop("text", "score").withColumn("score", F.lit(0.0))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    labelled = teaching.select("doc_id", "text").filter((part < 1e6 * LABELLED_ROWS / known.n) & F.col("text").isNotNull()).join(labels, "doc_id")
    lexicon = mine_lexicon(labelled)

    voted = cut_lineage(cast_votes(docs, lexicon))
    taught = voted.filter(~F.col(held_out)) if held_out else voted
    patterns = taught.groupBy(F.col("_votes").alias("votes")).count().toPandas()  # 2 ** VOTERS rows at most
    posterior = dict(zip(patterns.votes, label_model(patterns.votes.to_numpy(np.int64), patterns["count"].to_numpy(float), known.toxic / known.n)))
    sample = taught.filter(part < 1e6 * CLASSIFIER_ROWS / patterns["count"].sum()).select(F.col("_terms").alias("terms"), F.col("_votes").alias("votes")).toPandas()
    classifier = fit_classifier(sample.assign(target=sample.votes.map(posterior)), len(lexicon))

    @F.pandas_udf("double")
    def score(terms: pd.Series, votes: pd.Series) -> pd.Series:
        row, term = flattened(terms)
        summed = np.bincount(row, classifier.terms[term], len(terms))
        return pd.Series(1 / (1 + np.exp(-(classifier.bias + spread(votes.to_numpy(np.int64)) @ classifier.votes + summed))))

    return voted.withColumn("score", score("_terms", "_votes")).drop("_terms", "_votes")


#: Documents with at least this score count as toxic.
TOXIC = 0.3


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; a quarter of them is held out from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    scored = score_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), "held_out")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
