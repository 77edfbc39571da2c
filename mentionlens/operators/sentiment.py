"""Lexicon sentiment scoring in the style of VADER (Hutto and Gilbert, 2014).

Each token's valence comes from a lexicon; a booster or dampener just before
it strengthens or weakens it, an all-caps token in mixed-case text is
emphasised, a negation among the three preceding tokens flips and shrinks
it, and words before "but" count half while words after count one and a
half.  Exclamation marks (up to four) push the sum away from zero.  The sum
is normalised to a compound score s / sqrt(s^2 + 15) in [-1, 1].

The lexicon is a table of words.  Each task gets it as a hash table and looks up
the tokens of many documents at once in Arrow, so the cost does not grow with
the lexicon.  The rules are column expressions: scoring is one projection per
document, without a join or a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words that negate the sentiment of the next three tokens.
NEGATIONS = ["not", "no", "never", "none", "nobody", "nothing", "neither", "nor", "nowhere",
             "cannot", "cant", "can't", "dont", "don't", "doesnt", "doesn't", "didnt", "didn't",
             "isnt", "isn't", "wasnt", "wasn't", "arent", "aren't", "werent", "weren't",
             "wont", "won't", "wouldnt", "wouldn't", "shouldnt", "shouldn't", "couldnt", "couldn't",
             "hasnt", "hasn't", "havent", "haven't", "hadnt", "hadn't", "aint", "ain't", "without"]

# Intensifiers that strengthen the next token.
BOOSTERS = ["absolutely", "amazingly", "awfully", "completely", "considerably", "decidedly",
            "deeply", "enormously", "entirely", "especially", "exceptionally", "extremely",
            "fabulously", "greatly", "highly", "hugely", "incredibly", "intensely", "majorly",
            "more", "most", "particularly", "purely", "quite", "really", "remarkably", "so",
            "substantially", "thoroughly", "totally", "tremendously", "truly", "unbelievably",
            "utterly", "very"]

# Hedges that weaken the next token.
DAMPENERS = ["almost", "barely", "hardly", "kinda", "less", "little", "marginally",
             "occasionally", "partly", "scarcely", "slightly", "somewhat", "sorta"]

BOOST = 0.293
CAPS_BOOST = 0.733
NEGATION_SCALE = -0.74
EXCLAMATION_BOOST = 0.292
NORMALIZER = 15.0


def lexicon_lookup(lexicon: DataFrame, token_col: str = "token", valence_col: str = "valence") -> Callable[[Column], Column]:
    """A function from an array of lower-case tokens to their valences, NULL for tokens that the lexicon lacks.

    Of entries that differ only in case, the one with the larger valence counts.
    """
    words = lexicon.select(F.lower(token_col).alias("token"), F.col(valence_col).cast("double").alias("valence")).dropna()
    known = words.groupBy("token").agg(F.max("valence").alias("valence")).toArrow().combine_chunks()
    tokens, valences = (known.column(c).combine_chunks() for c in ("token", "valence"))

    @F.arrow_udf("array<double>")
    def look_up(texts: pa.Array) -> pa.Array:
        places = pc.index_in(texts.flatten().cast(tokens.type), value_set=tokens)
        sizes = pc.fill_null(pc.list_value_length(texts), 0).to_numpy(zero_copy_only=False)
        offsets = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
        return pa.ListArray.from_arrays(offsets, valences.take(places))

    return look_up


def _token_valence(z, mixed: Column, but_at: Column) -> Column:
    base = F.coalesce(z["known"], F.lit(0.0))
    sign = F.signum(base)
    boosts = F.array(*[F.lit(w) for w in BOOSTERS])
    damps = F.array(*[F.lit(w) for w in DAMPENERS])
    negs = F.array(*[F.lit(w) for w in NEGATIONS])
    v = base + F.when(F.array_contains(boosts, z["p1"]), sign * BOOST) \
        .when(F.array_contains(damps, z["p1"]), -sign * BOOST).otherwise(0.0)
    w = z["w"]
    is_caps = (w == F.upper(w)) & (w != F.lower(w))
    v = v + F.when(mixed & is_caps, sign * CAPS_BOOST).otherwise(0.0)
    negated = F.array_contains(negs, z["p1"]) | F.array_contains(negs, z["p2"]) | F.array_contains(negs, z["p3"])
    v = F.when(negated, v * NEGATION_SCALE).otherwise(v)
    pos = z["pos"]
    v = F.when(but_at == 0, v).when(pos < but_at, v * 0.5).when(pos > but_at, v * 1.5).otherwise(v)
    return F.when(base == 0.0, F.lit(0.0)).otherwise(v)


def _shifted(arr: Column, k: int) -> Column:
    """The array moved right by k places, padded with empty strings."""
    keep = F.greatest(F.size(arr) - F.lit(k), F.lit(0))
    return F.concat(F.array_repeat(F.lit(""), F.least(F.lit(k), F.size(arr))), F.slice(arr, 1, keep))


def score_texts(df: DataFrame, text: Column, look_up: Callable[[Column], Column], out_col: str = "sentiment_score") -> DataFrame:
    """Add the compound polarity of ``text`` in [-1, 1]; empty or NULL text
    scores 0.0.  ``look_up`` comes from ``lexicon_lookup``.

    Token arrays are materialised as columns first and each token's context
    (the three previous tokens) is zipped in, so the per-token lambda reads
    only its own element and the work stays linear in the text length.
    """
    t = F.coalesce(text, F.lit(""))
    cols = df.columns
    step = df.withColumn("_st", t)
    step = step.withColumn("_sw", F.transform(F.filter(F.split(F.col("_st"), r"\s+"), lambda x: x != ""),
                                              lambda x: F.regexp_replace(x, r"^[^\p{L}\p{N}']+|[^\p{L}\p{N}']+$", "")))
    step = step.withColumn("_sl", F.transform(F.col("_sw"), lambda x: F.lower(x)))
    step = step.withColumn("_sz", F.arrays_zip(
        F.col("_sw").alias("w"), look_up(F.col("_sl")).alias("known"),
        _shifted(F.col("_sl"), 1).alias("p1"), _shifted(F.col("_sl"), 2).alias("p2"),
        _shifted(F.col("_sl"), 3).alias("p3"),
        F.sequence(F.lit(1), F.greatest(F.size(F.col("_sl")), F.lit(1))).alias("pos")))
    step = step.withColumn("_sb", F.array_position(F.col("_sl"), "but")).withColumn(
        "_sm", F.col("_st") != F.upper(F.col("_st")))
    step = step.withColumn("_sv", F.transform(F.col("_sz"), lambda z: _token_valence(z, F.col("_sm"), F.col("_sb"))))
    s = F.aggregate(F.col("_sv"), F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))
    step = step.withColumn("_ss", s)
    s = F.col("_ss")
    bangs = F.least(F.length(F.col("_st")) - F.length(F.regexp_replace(F.col("_st"), "!", "")), F.lit(4))
    s = s + F.signum(s) * bangs * EXCLAMATION_BOOST
    score = s / F.sqrt(s * s + F.lit(NORMALIZER))
    score = F.least(F.greatest(score, F.lit(-1.0)), F.lit(1.0))
    score = F.when(F.length(F.trim(F.col("_st"))) == 0, F.lit(0.0)).otherwise(F.round(score, 4))
    return step.withColumn(out_col, score).select(*[c for c in cols if c != out_col], out_col)


def score_sentiment(docs: DataFrame, text_col: str, lexicon: DataFrame, out_col: str = "sentiment_score") -> DataFrame:
    """Add a compound polarity per row of ``docs`` (one score per document)."""
    return score_texts(docs, F.col(text_col), lexicon_lookup(lexicon), out_col)
