"""How the tokens of two tokenizers correspond, counted over a whole corpus.

Tokens of a byte-level vocabulary (side A) and of a SentencePiece vocabulary
(side B) are linked where their bytes overlap.  Each slice of documents becomes
a run: its linked pairs, dealt to radix partitions by the A id, sorted and
compressed, with the documents that hold them.  For each partition a task merges
the pairs of all runs, counts the documents of each pair and sends the counts
back to the runs, which add them up per document.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from mentionlens.llm.similar_groups import stored, whole_groups
from mentionlens.llm.text import byte_slices, text_bytes
from mentionlens.llm.token_counts import safe_parts

#: Radix partitions of the pairs, by A id.
PARTS = 128

#: Bytes of text in a run; its tokens and pairs take some hundred times as much memory.
RUN_BYTES = 2_000_000

#: Bits of a token id, and of a document's place in its run.
ID_BITS, PLACE_BITS = 17, 20

#: Pairs of the leading run that are merged at once.
STEP = 4096

DOC_COLUMNS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


@cache
def load_sides(byte_file: str, piece_file: str):
    """Both tokenizers with the bytes of each of their tokens, once for each Python worker."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(byte_file), SentencePieceProcessor(model_file=piece_file)
    a.encode_special_tokens = True  # their strings are plain text
    # byte-level entries write printable Latin-1 bytes as themselves and the others, in order, from U+0100 on
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in shown]
    byte_of = {chr(byte): byte for byte in shown} | {chr(256 + k): byte for k, byte in enumerate(hidden)}
    a_bytes = [bytes(byte_of.get(c, 0) for c in a.id_to_token(i) or "") for i in range(a.get_vocab_size())]
    pieces = [b.id_to_piece(i) for i in range(b.get_piece_size())]
    b_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
    assert not any("▁" in p.lstrip("▁") for p in pieces), "a piece spans words, so texts cannot be cut between them"
    return a, b, a_bytes, b_bytes


class Parts(NamedTuple):
    """The alignment of some pieces of text; those that a side does not reproduce byte by byte are not ``good`` and have none."""

    good: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    #: The linked pairs of part k are those from ``starts[k]`` to ``starts[k + 1]``.
    starts: np.ndarray
    a: np.ndarray
    b: np.ndarray
    #: A ids, |, B ids of each group; groups are separated by semicolons.
    groups: list[str]


def align_parts(parts: list[str], sides) -> Parts:
    """Align the tokens of both sides in texts that begin with a space."""
    a, b, a_bytes, b_bytes = sides
    ids_a = [e.ids for e in a.encode_batch_fast(parts, add_special_tokens=False)]
    ids_b = b.encode([part[1:] for part in parts], num_threads=1)  # it adds the space itself, but not to nothing
    ids_b = [ids or [b.piece_to_id("▁")] for ids in ids_b]
    good = np.zeros(len(parts), bool)
    for k, part in enumerate(parts):
        text = part.encode()
        good[k] = b"".join([a_bytes[i] for i in ids_a[k]]) == text == b"".join([b_bytes[i] for i in ids_b[k]])
        if not good[k]:
            ids_a[k] = ids_b[k] = []
    n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(parts)) for ids in (ids_a, ids_b))
    flat_a, flat_b = (np.fromiter((i for own in ids for i in own), np.int64) for ids in (ids_a, ids_b))
    ends_a, ends_b = (np.cumsum(np.fromiter((len(table[i]) for i in flat.tolist()), np.int64, len(flat))) for table, flat in ((a_bytes, flat_a), (b_bytes, flat_b)))
    begins_a, begins_b = (np.append(0, ends)[:-1] for ends in (ends_a, ends_b))
    # each A token overlaps a stretch of B tokens
    low, high = np.searchsorted(ends_b, begins_a, "right"), np.searchsorted(begins_b, ends_a, "left")
    links = high - low
    link_ends = np.append(0, np.cumsum(links))
    one = np.repeat(np.arange(len(flat_a)), links)
    two = np.arange(len(one)) - link_ends[one] + low[one]
    cuts = np.intersect1d(ends_a, ends_b)
    part_ends_a = np.append(0, np.cumsum(n_a))
    part_cuts = np.searchsorted(cuts, np.append(0, ends_a)[part_ends_a], "right")
    names_a, names_b = ([*map(str, flat.tolist())] for flat in (flat_a, flat_b))
    group_a, group_b = ([0, *(np.searchsorted(ends, cuts) + 1).tolist()] for ends in (ends_a, ends_b))
    groups = [",".join(names_a[i:j]) + "|" + ",".join(names_b[k:m]) for i, j, k, m in zip(group_a, group_a[1:], group_b, group_b[1:])]
    bounds = part_cuts.tolist()
    joined = [";".join(groups[i:j]) for i, j in zip(bounds, bounds[1:])]
    return Parts(good, n_a, n_b, np.diff(part_cuts), link_ends[part_ends_a], flat_a[one], flat_b[two], joined)


def stretches(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of stretches that begin at ``starts`` and have these sizes, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class Slice(NamedTuple):
    """The alignment of a slice of documents, and its linked pairs by document."""

    counts: list[np.ndarray]
    groups: list[str]
    a: np.ndarray
    b: np.ndarray
    places: np.ndarray


def align_slice(texts: pa.Array, sides) -> Slice:
    """n_a, n_b, n_groups and n_links of each text, its groups as one string, and the pairs that its tokens link."""
    data, rows = text_bytes(texts)
    filled = np.diff(rows) > 0
    nothing, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    spaced = pc.binary_join_element_wise(nothing, texts.filter(pa.array(filled)).cast(pa.large_string()), space)
    parts = safe_parts(spaced)
    found = align_parts(parts.distinct.cast(pa.large_string()).to_pylist(), sides)
    bad = np.bincount(parts.rows, ~found.good[parts.codes], len(spaced)) > 0
    places = np.flatnonzero(filled)
    used = ~bad[parts.rows]
    codes, own = parts.codes[used], places[parts.rows[used]]
    sizes = np.diff(found.starts)
    counts = [np.bincount(own, each[codes], len(texts)).astype(np.int64) for each in (found.n_a, found.n_b, found.n_groups, sizes)]
    groups, bounds, names = [""] * len(texts), parts.starts.tolist(), found.groups
    for k in np.flatnonzero(~bad).tolist():
        groups[places[k]] = ";".join([names[c] for c in parts.codes[bounds[k] : bounds[k + 1]].tolist()])
    at = stretches(found.starts[codes], sizes[codes])
    return Slice(counts, groups, found.a[at], found.b[at], np.repeat(own, sizes[codes]))


def packed(*arrays: np.ndarray) -> bytes:
    """Numbers below 2**32 in compressed form; all first bytes come first, then all second ones."""
    whole = np.stack([array.astype(np.uint32) for array in arrays])
    return zstandard.compress(np.ascontiguousarray(whole.view(np.uint8).reshape(-1, 4).T).tobytes(), 3)


def unpacked(blob: bytes, arrays: int) -> np.ndarray:
    """The arrays of ``packed``, as rows."""
    data = np.frombuffer(zstandard.decompress(blob), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(data.T).view(np.uint32).reshape(arrays, -1).astype(np.int64)


def sorted_runs(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """One row per run with its documents, and one per run and radix partition with its sorted pairs and their postings."""
    kind_of_id = docs.schema["doc_id"].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides, run = load_sides(byte_file, piece_file), TaskContext.get().partitionId() << 32
        for batch in byte_slices(batches, most=RUN_BYTES):
            found = align_slice(batch.column("text"), sides)
            digests = pa.array([sha256(g.encode()).hexdigest() if g else "" for g in found.groups])
            fields = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
            own = pa.StructArray.from_arrays([batch.column("doc_id"), *map(pa.array, found.counts), digests], fields)
            listed = pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own)
            none = pa.array([None], pa.binary())
            names = ["run", "part", "docs", "pairs", "postings"]
            yield pa.RecordBatch.from_arrays([pa.array([run]), pa.array([-1], pa.int32()), listed, none, none], names=names)

            keys = ((found.a % PARTS << ID_BITS | found.a // PARTS) << ID_BITS | found.b) << PLACE_BITS | found.places
            keys, times = np.unique(keys, return_counts=True)
            pairs, places = keys >> PLACE_BITS, keys & (1 << PLACE_BITS) - 1
            first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[: len(pairs)])
            held, pairs = np.diff(np.append(first, len(keys))), pairs[first]
            bounds = np.searchsorted(pairs, np.arange(PARTS + 1) << 2 * ID_BITS)
            parts, blobs, postings = np.flatnonzero(np.diff(bounds)), [], []
            for part in parts:
                inside = slice(bounds[part], bounds[part + 1])
                high = pairs[inside] >> ID_BITS & (1 << ID_BITS) - 1
                blobs.append(packed(np.diff(high, prepend=0), pairs[inside] & (1 << ID_BITS) - 1, held[inside]))
                entries = slice(first[bounds[part]], first[bounds[part]] + held[inside].sum())
                postings.append(packed(places[entries], times[entries]))
            empty = pa.array([None] * len(parts), listed.type)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(parts), run)), pa.array(parts, pa.int32()), empty, pa.array(blobs, pa.binary()), pa.array(postings, pa.binary())], names=names)
            run += 1

    listed = DOC_COLUMNS.replace(" ", ": ").replace(",:", ",")
    return docs.select("doc_id", "text").mapInArrow(align, f"run long, part int, docs array<struct<doc_id: {kind_of_id}, {listed}>>, pairs binary, postings binary")


def merged_counts(runs: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """For each run, given as sorted pairs and how many documents hold them there: the count over all runs, and whether it is the highest of its A id.

    A heap knows where each run goes on.  The one with the least pair leads, and
    all pairs up to the end of its next stretch, with whole A ids, are counted together.
    """
    heads = [(pairs[0], k) for k, (pairs, _) in enumerate(runs) if len(pairs)]
    heapq.heapify(heads)
    read, answers = [0] * len(runs), [[] for _ in runs]
    while heads:
        leader = heads[0][1]
        pairs = runs[leader][0]
        end = (pairs[min(read[leader] + STEP, len(pairs)) - 1] >> ID_BITS) + 1 << ID_BITS
        taken = []
        while heads and heads[0][0] < end:
            k = heapq.heappop(heads)[1]
            taken.append((k, slice(read[k], int(np.searchsorted(runs[k][0], end)))))
        distinct, codes = np.unique(np.concatenate([runs[k][0][part] for k, part in taken]), return_inverse=True)
        totals = np.bincount(codes, np.concatenate([runs[k][1][part] for k, part in taken])).astype(np.int64)
        first = np.flatnonzero(np.append(True, np.diff(distinct >> ID_BITS) > 0))
        best = totals == np.repeat(np.maximum.reduceat(totals, first), np.diff(np.append(first, len(totals))))
        at = 0
        for k, part in taken:
            own = codes[at : at + part.stop - part.start]
            at += len(own)
            answers[k].append(np.stack([totals[own], best[own]]))
            read[k] = part.stop
            if part.stop < len(runs[k][0]):
                heapq.heappush(heads, (runs[k][0][part.stop], k))
    return [np.concatenate(own, axis=1) for own in answers]


def count_pairs(runs: DataFrame) -> DataFrame:
    """``counts`` for each run and radix partition, in the order of its pairs."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["part"]):
            for begin, end in zip(starts[:-1], starts[1:]):
                own = table.slice(begin, end - begin)
                opened = [unpacked(blob, 3) for blob in own.column("pairs").to_pylist()]
                answers = merged_counts([(np.cumsum(high) << ID_BITS | low, held) for high, low, held in opened])
                blobs = pa.array([packed(totals & 0xFFFFFFFF, totals >> 32, best, held) for (totals, best), (_, _, held) in zip(answers, opened)], pa.binary())
                yield pa.RecordBatch.from_arrays([own.column("run").combine_chunks(), own.column("part").combine_chunks(), blobs], names=["run", "part", "counts"])

    pairs = runs.filter("part >= 0").select("run", "part", "pairs")
    return pairs.repartition("part").sortWithinPartitions("part", "run").mapInArrow(merge, "run long, part int, counts binary")


def score_links(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): how its tokens correspond, and how usual that is in all of ``docs``.

    ``byte_file`` is a byte-level BPE file for the ``tokenizers`` library (side A),
    ``piece_file`` a SentencePiece model (side B); every executor can read both.
    A space goes before each text.  Returns n_a and n_b (tokens), n_groups (least
    stretches that both sides cut alike), n_links (pairs of overlapping tokens),
    groups_sha256, n_best (links whose pair is in as many documents as any pair
    of its A id) and count_sum (documents of each link's pair, summed).

    Null and empty texts, and those that a side does not reproduce byte by byte,
    have zeros and an empty digest.  Rows that repeat count as documents of their
    own; further columns are left out.
    """
    runs = stored(sorted_runs(docs, byte_file, piece_file))
    answered = runs.drop("pairs").unionByName(count_pairs(runs), allowMissingColumns=True)
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {DOC_COLUMNS}, n_best long, count_sum long"
    names = [field.split()[0] for field in schema.split(", ")]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["run"]):
            for begin, end in zip(starts[:-1], starts[1:]):
                own = table.slice(begin, end - begin)
                listed = own.column("docs").combine_chunks().drop_null().flatten()
                sums = np.zeros((2, len(listed)), np.int64)
                counts = {part: blob for part, blob in zip(own.column("part").to_pylist(), own.column("counts").to_pylist()) if blob}
                held = {part: blob for part, blob in zip(own.column("part").to_pylist(), own.column("postings").to_pylist()) if blob}
                for part, blob in held.items():
                    places, times = unpacked(blob, 2)
                    low, high, best, documents = unpacked(counts[part], 4)
                    at = np.repeat(np.arange(len(low)), documents)
                    np.add.at(sums[0], places, times * best[at])
                    np.add.at(sums[1], places, times * (high << 32 | low)[at])
                yield pa.RecordBatch.from_arrays([*listed.flatten(), *map(pa.array, sums)], names=names)

    return answered.repartition("run").sortWithinPartitions("run", "part").mapInArrow(add_up, schema)


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """For each row of ``docs`` (doc_id, text) its ``groups``: ids of A, |, ids of B, for each least stretch that both cut alike.

    Groups are separated by semicolons; texts without tokens (see ``score_links``) have an empty string.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, most=RUN_BYTES):
            found = align_slice(batch.column("text"), load_sides(byte_file, piece_file))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.groups, pa.string())], names=["doc_id", "groups"])

    return docs.select("doc_id", "text").mapInArrow(align, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, groups string")


def run_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of both vocabularies correspond in every document.

    The vocabularies lie in the folder that the environment variable TOKENIZER_DIR names.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return score_links(docs, *files)
