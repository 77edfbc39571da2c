"""Token counts: how many tokens a tokenizer makes of each text, without the tokens.

Texts are cut where the tokenizer can never join two sides, each distinct part
is encoded once per slice, and only lengths leave the Arrow function.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlens.llm.text import Pieces, byte_slices, cut, text_bytes, widened

#: Lengths of so many parts are remembered from slice to slice in a Python worker.
REMEMBERED = 1_000_000

#: Documents with more tokens than this do not fit the usual training window.
TOKEN_LIMIT = 1024


@cache
def load_tokenizer(path: str):
    """The tokenizer of a ``tokenizers`` JSON file, once for each Python worker."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def safe_parts(texts: pa.Array) -> Pieces:
    """Cut texts before each space that follows a letter or other visible character.

    The byte-level split pattern takes white space only at the start of a part or
    in runs of white space, so no token spans such a place.  Only ASCII and
    Latin-1 characters are trusted to be visible; after others the part goes on.
    """
    data, rows = text_bytes(texts)
    first = np.zeros(len(data), bool)
    if len(data) > 1:
        before = data[:-1]
        visible = (before > 32) & (before < 127)
        visible[1:] |= (before[1:] >= 128) & (before[:-1] == 0xC3)
        first[1:] = (data[1:] == 32) & visible
    first[rows[:-1][rows[:-1] < len(data)]] = True
    return cut(data, np.flatnonzero(first), rows)


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` (long) to ``docs``: the length of each whole text's encoding.

    ``tokenizer`` is the path of a byte-level BPE file for the ``tokenizers``
    library, readable on every executor.  No begin, end or padding tokens are
    counted; special strings inside a text count as the library's default has
    it.  Null and empty texts have 0 tokens.  An existing ``n_tokens`` column is
    replaced; other columns pass through.
    """
    docs = docs.drop("n_tokens")
    schema = widened(docs, "n_tokens long")

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, known = load_tokenizer(tokenizer), {}
        for batch in byte_slices(batches, text):
            parts = safe_parts(batch.column(text))
            distinct = parts.distinct.cast(pa.large_string()).to_pylist()
            if len(known) > REMEMBERED:
                known.clear()
            new = [part for part in distinct if part not in known]
            known.update(zip(new, map(len, encoder.encode_batch_fast(new, add_special_tokens=False))))
            each = np.fromiter(map(known.__getitem__, distinct), np.int64, len(distinct))
            total = np.append(0, np.cumsum(each[parts.codes]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.diff(total[parts.starts]))], names=schema.names)

    return docs.mapInArrow(lengths, schema)


def run_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds TOKEN_LIMIT.

    The tokenizer file lies in the folder that the environment variable
    TOKENIZER_DIR names.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    counted = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counted.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )
