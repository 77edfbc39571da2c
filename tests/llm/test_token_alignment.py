"""Token links of two vocabularies against a count of every pair. All texts are made up for the tests."""

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from mentionlens.llm import token_alignment

TEXTS = [None, "", " ", "\n", "a", "a  a\n\n\ta", "ß é 中文 😀", "x" * 3000, "the cat " * 500, "<|endoftext|> 's  ! 12", " lead", "trail ", "a▁b <s> <0x41>", "a b  c\x00d", "ﬁ Å é ́x", "  two  ", "  two  "]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def linked(text, sides):
    """Tokens of both sides, their groups and their links, token by token."""
    sizes, ids = [], []
    for encode, table, given in ((lambda t: sides[0].encode(t, add_special_tokens=False).ids, sides[2], " " + text), (sides[1].encode, sides[3], text)):
        ids.append(encode(given))
        if b"".join(table[i] for i in ids[-1]) != (" " + text).encode():
            return None
        sizes.append([len(table[i]) for i in ids[-1]])
    spans = [[(sum(s[:k]), sum(s[: k + 1])) for k in range(len(s))] for s in sizes]
    links = [(a, b) for a, (i, j) in zip(ids[0], spans[0]) for b, (k, m) in zip(ids[1], spans[1]) if i < m and k < j]
    groups, start = [], 0
    for cut in sorted({j for _, j in spans[0]} & {j for _, j in spans[1]}):
        groups.append("|".join(",".join(str(i) for i, (_, end) in zip(own, s) if start < end <= cut) for own, s in zip(ids, spans)))
        start = cut
    return len(ids[0]), len(ids[1]), groups, links


@pytest.mark.parametrize("parts", [token_alignment.PARTS, 2])
def test_links_equal_brute_force(spark, files, monkeypatch, parts):
    monkeypatch.setattr(token_alignment, "PARTS", parts)
    sides = token_alignment.load_sides(*files)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a string").repartition(3)
    each = [linked(t, sides) if t else None for t in TEXTS]
    counts = Counter(pair for e in each if e for pair in set(e[3]))
    highest = {}
    for (a, _), n in counts.items():
        highest[a] = max(n, highest.get(a, 0))
    want = {}
    for i, e in enumerate(each):
        want[i] = (0, 0, 0, 0, "", 0, 0)
        if e:
            digest = sha256(";".join(e[2]).encode()).hexdigest()
            want[i] = (*e[:2], len(e[2]), len(e[3]), digest, sum(counts[p] == highest[p[0]] for p in e[3]), sum(counts[p] for p in e[3]))
    assert {r[0]: tuple(r)[1:] for r in token_alignment.score_links(docs, *files).collect()} == want
    groups = {r.doc_id: r.groups for r in token_alignment.align_tokens(docs, *files).collect()}
    assert groups == {i: ";".join(e[2]) if e else "" for i, e in enumerate(each)}
    assert token_alignment.score_links(docs.limit(0), *files).count() == 0


def test_merged_runs_count_every_pair(monkeypatch):
    monkeypatch.setattr(token_alignment, "STEP", 3)
    rnd = np.random.default_rng(2)
    runs = []
    for _ in range(20):
        pairs = np.unique(rnd.integers(0, 30, 60) << token_alignment.ID_BITS | rnd.integers(0, 9, 60))
        runs.append((pairs, rnd.integers(1, 5, len(pairs))))
    counts = Counter()
    for pairs, held in runs:
        counts.update(dict(zip(pairs.tolist(), held.tolist())))
    for (pairs, _), (totals, best) in zip(runs, token_alignment.merged_counts(runs)):
        assert totals.tolist() == [counts[p] for p in pairs.tolist()]
        side = [max(n for q, n in counts.items() if q >> token_alignment.ID_BITS == p >> token_alignment.ID_BITS) for p in pairs.tolist()]
        assert best.tolist() == [int(n == m) for n, m in zip(totals.tolist(), side)]
