"""SentencePiece encoding and decoding of whole texts with a byte-fallback BPE model.

Encoding works on a slice of texts at once.  The distinct parts of the texts are
joined into one string and indexed with a suffix array; every piece of the model
is looked up there by binary search, which gives all places where it occurs.
These edges are sorted by position and relaxed from left to right: the last
token of each prefix is the one that the model's merge order leaves beside the
token before it.  The result equals that of the SentencePiece library.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlens.llm.text import Pieces, byte_slices, cut, frees_memory, slices, text_bytes, widened

#: The character that stands for a space in pieces.
SPACE = "▁"

#: Encodings of so many parts are remembered from slice to slice in a Python worker.
REMEMBERED = 250_000

#: Code points that are indexed at once.
INDEXED = 300_000

#: Tokens that are decoded at once; those of a longer text are a slice of their own.
DECODED = 1_000_000

#: The rank limit of a pair from which nothing has been undone yet.
NO_LIMIT = 1 << 30


class PieceModel:
    """The pieces of a model with what encoding needs to know about their merges."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.texts = [model.id_to_piece(i) for i in range(size)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(size)]
        self.first_byte = next(i for i in range(size) if model.is_byte(i))
        self.ids = {t: i for i, t in enumerate(self.texts) if not (special[i] or model.is_byte(i))}
        self.unknown = size  # stands for a character without a piece
        best_first = sorted({model.get_score(i) for t, i in self.ids.items() if len(t) > 1}, reverse=True)
        place = {score: k for k, score in enumerate(best_first)}
        #: When a piece is merged, the earliest first; single characters are there from the start.
        self.rank = np.full(size + 1, -1, np.int64)
        for t, i in self.ids.items():
            if len(t) > 1:
                self.rank[i] = place[model.get_score(i)]

        self.left, self.right = np.arange(size + 1), np.arange(size + 1)
        self.whole = np.zeros(size + 1, bool)  # pieces that their own text encodes to
        for t, i in self.ids.items():
            tokens, halves = self.merge(t)
            self.whole[i] = tokens == [i]
            if halves and self.whole[i]:
                self.left[i], self.right[i] = halves
        joins = sorted((self.ids[t[:k]] * (size + 1) + self.ids[t[k:]], self.rank[i]) for t, i in self.ids.items() for k in range(1, len(t)) if t[:k] in self.ids and t[k:] in self.ids)
        self.join_keys, self.join_ranks = np.array(joins, np.int64).T

        letters = sorted({c for t in self.ids for c in t})
        self.letter = np.zeros(0x110000, np.uint16)
        self.letter[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.single = np.full(len(letters) + 1, self.unknown)
        for k, c in enumerate(letters):
            self.single[k + 1] = self.ids.get(c, self.unknown)
        searched = [(i, t) for t, i in self.ids.items() if len(t) > 1 and self.whole[i]]
        self.searched = np.array([i for i, _ in searched])
        self.lengths = np.ones(size + 1, np.int64)
        self.lengths[self.searched] = [len(t) for _, t in searched]
        self.depth = -(-max(self.lengths) // 4)
        spelled = np.zeros((len(searched), self.depth * 4), np.uint64)
        for row, (_, t) in zip(spelled, searched):
            row[: len(t)] = self.letter[[ord(c) for c in t]]
        after = np.arange(self.depth * 4) >= self.lengths[self.searched][:, None]
        self.low, self.high = packed(spelled), packed(np.where(after, np.uint64(0xFFFF), spelled))

        #: What each token adds to a decoded text.
        self.bytes = [b"" if odd else t.replace(SPACE, " ").encode() for t, odd in zip(self.texts, special)]
        self.bytes[self.first_byte : self.first_byte + 256] = [bytes([b]) for b in range(256)]

    def merge(self, text: str) -> tuple[list[int], tuple[int, int] | None]:
        """Tokens of a short text by merging the best pair again and again; the halves merged last."""
        tokens = [self.ids.get(c, self.unknown) for c in text]
        spans = [*text]
        after, before = [*range(1, len(text) + 1)], [*range(-1, len(text) - 1)]
        queue: list[tuple[int, int, str]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(text) and (joined := spans[i] + spans[after[i]]) in self.ids:
                heapq.heappush(queue, (self.rank[self.ids[joined]], i, joined))

        for i in range(len(text)):
            offer(i)
        halves = None
        while queue:
            _, i, joined = heapq.heappop(queue)
            j = after[i]
            if not spans[i] or j >= len(text) or spans[i] + spans[j] != joined:
                continue
            halves = tokens[i], tokens[j]
            tokens[i], spans[i], spans[j], after[i] = self.ids[joined], joined, "", after[j]
            if after[i] < len(text):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [t for t, s in zip(tokens, spans) if s], halves

    def side_by_side(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether tokens a and b stay apart when their joined text is encoded.

        The merges on both sides of the border are undone, the latest first; if a
        pair across the border would have been merged before, they don't.
        """
        apart = np.ones(len(a), bool)
        limit, left = np.full(len(a), NO_LIMIT), np.arange(len(a))
        while len(left):
            key = a * (self.unknown + 1) + b
            at = np.minimum(np.searchsorted(self.join_keys, key), len(self.join_keys) - 1)
            crossed = (self.join_keys[at] == key) & (self.join_ranks[at] < limit)
            apart[left[crossed]] = False
            ra, rb = self.rank[a], self.rank[b]
            on = ~crossed & ((ra >= 0) | (rb >= 0))
            a, b, ra, rb, left = a[on], b[on], ra[on], rb[on], left[on]
            undo_b = rb >= ra
            limit = np.where(undo_b, rb + 1, ra)
            a, b = np.where(undo_b, a, self.right[a]), np.where(undo_b, self.left[b], b)
        return apart


def packed(letters: np.ndarray) -> np.ndarray:
    """Four 16-bit letters in one number, along the last axis."""
    letters = letters.astype(np.uint64).reshape(*letters.shape[:-1], -1, 4)
    return letters[..., 0] << 48 | letters[..., 1] << 32 | letters[..., 2] << 16 | letters[..., 3]


def bisect(keys: np.ndarray, low: np.ndarray, high: np.ndarray, values: np.ndarray, right: bool) -> np.ndarray:
    """``bisect_left`` or ``bisect_right`` of each value in its own range of ``keys``."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        found = keys[np.minimum(middle, len(keys) - 1)]
        up = open_ & ((found <= values) if right else (found < values))
        low, high = np.where(up, middle + 1, low), np.where(open_ & ~up, middle, high)
    return low


@cache
def load_model(path: str) -> PieceModel:
    """The model of a SentencePiece file, once for each Python worker."""
    return PieceModel(path)


def occurrences(model: PieceModel, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places where pieces of two or more characters occur: ends and tokens, by end."""
    padded = np.append(letters, np.zeros(model.depth * 4, np.uint16)).astype(np.uint64)
    n = len(letters)
    four = padded[:-3] << 48 | padded[1:-2] << 32 | padded[2:-1] << 16 | padded[3:]
    keys = [four[4 * k : 4 * k + n] for k in range(model.depth)]
    suffixes = np.lexsort(keys[::-1])
    low, high = np.zeros(len(model.searched), np.int64), np.full(len(model.searched), n)
    for k, key in enumerate(keys):
        key = key[suffixes]
        low, high = bisect(key, low, high, model.low[:, k], False), bisect(key, low, high, model.high[:, k], True)
    found = high - low
    tokens = np.repeat(model.searched, found)
    places = np.arange(found.sum()) + np.repeat(low - np.cumsum(found) + found, found)
    ends = suffixes[places] + model.lengths[tokens]
    order = np.argsort(ends, kind="stable")
    return ends[order], tokens[order]


def encode_parts(model: PieceModel, parts: list[str]) -> list[bytes]:
    """The tokens of each part, as the bytes of an int32 array."""
    points = np.frombuffer("\0".join([*parts, ""]).replace(" ", SPACE).encode("utf-32-le"), np.uint32)
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    begins = np.append(0, np.cumsum(lengths + 1))[:-1]
    inside = np.ones(len(points), bool)
    inside[begins + lengths] = False
    letters = np.where(inside, model.letter[points], 0)
    ends, tokens = occurrences(model, letters)

    # last[p]: the last token of the part's text up to p, the position after it
    single = np.flatnonzero(inside)
    ends = np.append(ends, single + 1)
    tokens = np.append(tokens, model.single[letters[single]])
    begin = np.repeat(begins, lengths + 1)  # of the part that each character is in
    offsets = ends - begin[ends - 1]
    order = np.argsort(offsets, kind="stable")
    ends, tokens = ends[order], tokens[order]
    starts = ends - model.lengths[tokens]
    last = np.full(len(points) + 1, -1)
    steps = np.append(0, np.cumsum(np.bincount(offsets)))
    for a, b in zip(steps[:-1], steps[1:]):
        if a < b:
            e, t, s = ends[a:b], tokens[a:b], starts[a:b]
            before, good = last[s], s == begin[s]
            check = np.flatnonzero(~good & (before >= 0))
            good[check] = model.side_by_side(before[check], t[check])
            last[e[good]] = t[good]

    # from the end of each part back to its start
    at, of = begins + lengths, np.arange(len(parts))
    found_at, found = [], []
    while len(of := of[(more := at > begins[of])]):
        at = at[more]
        found_at.append(at)
        found.append(last[at])
        at = at - model.lengths[last[at]]
    result = np.full(len(points) + 1, -1)
    if found:
        result[np.concatenate(found_at)] = np.concatenate(found)
    places = np.flatnonzero(result >= 0)
    flat, bounds = result[places].astype(np.int32), np.searchsorted(places, np.append(begins, len(points) + 1), side="right")
    data = flat.tobytes()
    encoded = [data[4 * a : 4 * b] for a, b in zip(bounds[:-1], bounds[1:])]
    for i in np.unique(np.searchsorted(begins, places[flat == model.unknown], side="left") - 1):
        encoded[i] = spelled_out(model, parts[i], np.frombuffer(encoded[i], np.int32))
    return encoded


def spelled_out(model: PieceModel, part: str, tokens: np.ndarray) -> bytes:
    """Tokens with each character that has no piece replaced by its bytes."""
    ids, at = [], 0
    for token in tokens.tolist():
        if token == model.unknown:
            ids += [model.first_byte + b for b in part[at].encode()]
        else:
            ids.append(token)
        at += int(model.lengths[token])
    return np.array(ids, np.int32).tobytes()


def parts_of(texts: pa.Array) -> Pieces:
    """Texts with a space in front, cut before each run of spaces and around line feeds.

    No piece has a space after another character, or a line feed.
    """
    data, rows = text_bytes(texts)
    filled = rows[:-1][np.diff(rows) > 0]
    data = np.insert(data, filled, 32)
    rows = rows + np.append(0, np.cumsum(np.diff(rows) > 0))
    first = np.zeros(len(data), bool)
    if len(data):
        space = data == 32
        mark = np.frombuffer(SPACE.encode(), np.uint8)  # means the same in a text
        space[2:] |= (data[2:] == mark[2]) & (data[1:-1] == mark[1]) & (data[:-2] == mark[0])
        first[1:] = (data[1:] == 32) & ~space[:-1] | (data[1:] == 10) | (data[:-1] == 10)
        first[rows[:-1][rows[:-1] < len(data)]] = True
    return cut(data, np.flatnonzero(first), rows)


def encode(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Add ``tokens`` (array of int) to ``docs``: the encoding of each whole text.

    ``model_file`` is a SentencePiece BPE model with byte fallback, readable on
    every executor.  No begin or end tokens are added.  Null and empty texts have
    no tokens.  An existing ``tokens`` column is replaced; others pass through.
    """
    docs = docs.drop("tokens")
    schema = widened(docs, "tokens array<int>")

    @frees_memory
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = load_model(model_file), {}
        for batch in byte_slices(batches, text):
            parts = parts_of(batch.column(text))
            distinct = parts.distinct.cast(pa.large_string()).to_pylist()
            if len(known) > REMEMBERED:
                known.clear()
            block, size = [], 0
            for part in [p for p in distinct if p not in known] + [None]:
                if block and (part is None or size > INDEXED):
                    known.update(zip(block, encode_parts(model, block)))
                    block, size = [], 0
                if part is None:
                    break
                plain = part.replace(" ", SPACE)
                if SPACE * 2 in plain:  # pieces of spaces alone all have one rank, so only their order decides
                    known[part] = spelled_out(model, plain, np.array(model.merge(plain)[0]))
                else:
                    block.append(part)
                    size += len(part) + 1
            each = [known[p] for p in distinct]
            lengths = np.fromiter(map(len, each), np.int64, len(each)) // 4
            begins, flat = np.append(0, np.cumsum(lengths)), np.frombuffer(b"".join(each), np.int32)
            chosen = lengths[parts.codes]
            total = np.append(0, np.cumsum(chosen))
            places = np.arange(total[-1]) + np.repeat(begins[parts.codes] - total[:-1], chosen)
            tokens = pa.ListArray.from_arrays(pa.array(total[parts.starts], pa.int32()), pa.array(flat[places]))
            yield pa.RecordBatch.from_arrays([*batch.columns, tokens], names=schema.names)

    return docs.mapInArrow(encoded, schema)


def decode(encoded: DataFrame, model_file: str, tokens: str = "tokens", into: str = "decoded") -> DataFrame:
    """Add the text that ``tokens`` stand for; null tokens count as none.

    Bytes that form no valid UTF-8 become the replacement character.
    """
    encoded = encoded.drop(into)
    schema = widened(encoded, f"{into} string")

    @frees_memory
    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pa.array(load_model(model_file).bytes, pa.large_binary())
        def running(batch: pa.RecordBatch) -> np.ndarray:
            return np.cumsum(pc.list_value_length(batch.column(tokens)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)

        for batch in (part for whole in batches for part in slices(whole, running(whole), DECODED)):
            lists, ends = batch.column(tokens), running(batch)
            _, offsets, data = pieces.take(lists.flatten()).buffers()  # the pieces' bytes one after another
            offsets = np.frombuffer(offsets, np.int64)[np.append(0, ends)]
            data = np.frombuffer(data, np.uint8)[: offsets[-1]] if offsets[-1] else np.zeros(0, np.uint8)
            filled = np.diff(offsets) > 0
            spaced = filled.copy()
            spaced[filled] = data[offsets[:-1][filled]] == 32  # the space that encoding put in front
            data = np.delete(data, offsets[:-1][spaced])
            offsets = offsets - np.append(0, np.cumsum(spaced))
            joined = pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
            try:
                column = joined.cast(pa.string())
            except pa.ArrowInvalid:
                column = pa.array([b.decode(errors="replace") for b in joined.to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=schema.names)

    return encoded.mapInArrow(texts, schema)


def run_sentencepiece_codec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again and compare.

    Returns doc_id, tokens, n_tokens and whether the decoded text is the
    document's.  The model lies in the folder that TOKENIZER_DIR names.
    """
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    decoded = decode(encode(docs, model_file), model_file)
    return decoded.select("doc_id", "tokens", F.size("tokens").cast("long").alias("n_tokens"), (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))
