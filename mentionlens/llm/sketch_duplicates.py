"""Near duplicates found with HyperMinHash sketches.

A document's set of 3-word shingles is dealt into buckets by hash.  For each
bucket the least hash is kept as its count of leading zeros and the bits after
them.  Bands of such registers bring together documents that may be similar,
the share of equal registers estimates the similarity, and whole sets confirm it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlens.llm.near_duplicates import name_components, read_sets, set_hashes, shingle_sets
from mentionlens.llm.similar_groups import Near, clusters, connected_parts, sharing_members, similar_sets, stored
from mentionlens.llm.text import byte_slices

SHINGLE = 3

#: Hundredths of Jaccard similarity from which documents link.
THRESHOLD = 85

#: Registers of a sketch (a power of two), and the bits after the leading zeros that each keeps.
REGISTERS, MANTISSA = 128, 10

#: Registers in a band.  Of pairs at the threshold, 4 in 10 million agree in none of the 25 bands.
BAND = 5

#: Standard errors below the threshold at which an estimate still counts as near.
ERRORS = 4

#: For each bucket, the order in which an empty one looks for a register to borrow.
LENDERS = np.random.default_rng(1).permuted(np.tile(np.arange(REGISTERS), (REGISTERS, 1)), axis=1)


def compressed(hashes: np.ndarray) -> np.ndarray:
    """Leading zeros and mantissa of 53-bit hashes in 16 bits each."""
    mantissa, exponent = np.frexp(hashes.astype(np.float64) + 0.5)
    return ((53 - exponent) * 2**MANTISSA + ((2 * mantissa - 1) * 2**MANTISSA).astype(np.int64)).astype(np.uint16)


def sketches(hashes: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """The registers of ``n`` rows, whose shingle hashes are sorted by row and hash.

    An empty bucket borrows from the first bucket in its own random order that
    holds a shingle, so that small sets agree as often as they are similar.
    """
    bits = 64 - (REGISTERS - 1).bit_length()
    places = rows * REGISTERS + (hashes.view(np.uint64) >> np.uint64(bits)).astype(np.int64)
    first = np.flatnonzero(np.append(True, places[1:] != places[:-1])[: len(places)])  # the least hash of a bucket
    registers, filled = np.zeros(n * REGISTERS, np.uint16), np.zeros(n * REGISTERS, bool)
    registers[places[first]] = compressed((hashes[first].view(np.uint64) << np.uint64(64 - bits)) >> np.uint64(11))
    filled[places[first]] = True
    lent, empty = filled.copy(), np.flatnonzero(~filled & np.repeat(np.bincount(rows, minlength=n) > 0, REGISTERS))
    for turn in range(REGISTERS):
        if not len(empty):
            break
        lender = empty - empty % REGISTERS + LENDERS[empty % REGISTERS, turn]
        found = lent[lender]
        registers[empty[found]] = registers[lender[found]]
        empty = empty[~found]
    return registers.reshape(n, REGISTERS)


def bands(registers: np.ndarray) -> np.ndarray:
    """A hash of each band of each row's registers."""
    count = REGISTERS // BAND
    parts = registers[:, : count * BAND].reshape(-1, count, BAND).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, count + 1, dtype=np.uint64), parts.shape[:2])
    for k in range(BAND):
        keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k]
    return ((keys ^ (keys >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)).view(np.int64)


def chance(sizes: np.ndarray) -> np.ndarray:
    """For sets of these sizes, the share of least hashes with each count of leading zeros."""
    edges = 2.0 ** -np.arange(41)
    kept = np.exp(-np.outer(np.maximum(sizes / REGISTERS, 1), edges))
    return np.diff(kept, axis=1)


def similar_sketches(table: pa.Table) -> Near:
    """Whether sketches are so alike that the sets may reach the threshold."""
    registers = table.column("registers").combine_chunks()
    _, offsets, data = registers.buffers()
    start = np.frombuffer(offsets, np.int32)[registers.offset]
    all_of = np.frombuffer(data, np.uint16, len(registers) * REGISTERS, start).reshape(-1, REGISTERS)
    sizes = table.column("n_shingles").to_numpy()
    zeros = chance(sizes)

    def near(row: int, others: np.ndarray) -> np.ndarray:
        equal = (all_of[others] == all_of[row]).mean(1)
        collisions = zeros[others] @ zeros[row] / 2**MANTISSA  # registers of different hashes that look the same
        estimate = (equal - collisions) / (1 - collisions)
        limit = THRESHOLD / 100
        error = np.sqrt(limit * (1 - limit) * (1 / REGISTERS + 1 / np.minimum(sizes[row], sizes[others])))
        return estimate >= limit - ERRORS * error

    return near


def sketched(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): n_shingles, the set's hash ``kind``, its ``registers`` and ``bands``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches):
            hashes, rows = shingle_sets(batch.column("text"), SHINGLE)
            n = np.bincount(rows, minlength=batch.num_rows)
            registers = sketches(hashes, rows, batch.num_rows)
            keys = bands(registers)
            columns = [
                batch.column("doc_id"),
                pa.array(n),
                pa.array(set_hashes(hashes, np.append(0, np.cumsum(n)))),
                pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * REGISTERS), len(registers), [None, pa.py_buffer(registers)]).cast(pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * keys.shape[1], pa.int32()), pa.array(keys.ravel())),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "kind", "registers", "bands"])

    kind_of_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sketch, f"doc_id {kind_of_id}, n_shingles long, kind long, registers binary, bands array<long>")


def find_sketch_duplicates(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): n_shingles and component_id.

    Documents link if their sets of 3-word shingles, letters A-Z in lower case,
    have a Jaccard similarity of 0.85 or more; a text with fewer words is one
    shingle.  ``component_id`` is the smallest doc_id that links reach.  Null
    texts and those without a word link with nothing.  Rows and ids may repeat;
    further columns are left out.
    """
    signed = stored(sketched(docs))
    linkable = signed.filter("n_shingles > 0")
    kinds = linkable.groupBy("kind").agg(F.min("doc_id").alias("doc_id"))
    single = linkable.dropDuplicates(["kind"])
    members = stored(sharing_members(single.select("kind", F.explode("bands").alias("value"))))
    likely = stored(clusters(connected_parts(members, single.select("kind", "n_shingles", "registers"), similar_sketches)))
    sets = read_sets(docs, likely.select("kind").join(kinds, "kind"), SHINGLE)
    return name_components(signed, kinds, connected_parts(likely, sets, similar_sets(THRESHOLD)))


def run_sketch_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, and whether it is the one to keep."""
    found = find_sketch_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
