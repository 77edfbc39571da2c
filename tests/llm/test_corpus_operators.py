"""Corpus operators against brute force, round trips and held-out labels.

All texts are made up for the tests.
"""

import hashlib
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mentionlens.llm import exact_dedup, html_text, language_id, quality_rules, sentencepiece_codec, sharding, similar_groups, sketch_duplicates, source_mixing, token_counts, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_tokens string"
ODD = [None, "", " ", "\n", "a", "a  a\n\n\ta", "ß é 中文 😀", "x" * 3000, "the cat " * 2000, "<|endoftext|> 's  ! 12", " lead", "trail "]


def table(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, "s" if i % 4 else None, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    return table(spark, ODD + ODD[:6])


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def made_up_words(seed, n, letters):
    rnd = random.Random(seed)
    return ["".join(rnd.choices(letters, k=rnd.randrange(2, 9))) for _ in range(n)]


def test_token_counts_equal_the_library(odd, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = token_counts.load_tokenizer(path)
    for r in token_counts.count_tokens(odd, path).collect():
        assert r.n_tokens == len(library.encode(r.text or "", add_special_tokens=False).ids)
    assert token_counts.count_tokens(empty, path).count() == 0


def test_pieces_equal_the_library_and_decode(odd, empty):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    for r in sentencepiece_codec.decode(sentencepiece_codec.encode(odd, path), path).collect():
        assert r.tokens == library.encode(r.text or "")
        assert r.decoded == (r.text or "")
    assert sentencepiece_codec.encode(empty, path).count() == 0


def test_pipeline_decodes_its_tokens(spark, odd, monkeypatch):
    assert {r.round_trip for r in corpus_pipeline.tokenise(spark, odd, "").collect()} == {True}
    decode = sentencepiece_codec.decode
    monkeypatch.setattr(sentencepiece_codec, "decode", lambda *args: decode(*args).withColumn("decoded", F.lit("wrong")))
    assert {r.round_trip for r in corpus_pipeline.tokenise(spark, odd, "").collect()} == {False}


@pytest.mark.parametrize("hot", [exact_dedup.HOT, 5])
def test_exact_copies(odd, empty, monkeypatch, hot):
    monkeypatch.setattr(exact_dedup, "HOT", hot)  # every group is hot, or none
    texts = {r.doc_id: re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "") for r in odd.collect()}
    for r in exact_dedup.find_exact_copies(odd).collect():
        same = [i for i, t in texts.items() if t == texts[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (min(same), len(same), r.doc_id == min(same))
    for r in exact_dedup.find_exact_copies(odd, hash_all=True).collect():
        assert r.text_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
    assert exact_dedup.find_exact_copies(empty).count() == 0


def test_exact_copies_among_repeated_rows(spark):
    rows = [(1, "a text"), (1, "a text"), (2, "a  text"), (2, "the only one"), (3, "alone"), (4, "twice"), (5, "twice")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(tuple(r) for r in exact_dedup.drop_exact_copies(docs).collect())
    assert kept == [(1, "a text"), (2, "the only one"), (3, "alone"), (4, "twice")]
    unique = docs.filter("doc_id > 2")
    assert sorted(r.doc_id for r in exact_dedup.drop_exact_copies(unique).collect()) == [3, 4]


@pytest.mark.parametrize("block", [similar_groups.BLOCK, 5])
@pytest.mark.parametrize(("find", "length", "percent"), [(sketch_duplicates.find_sketch_duplicates, 3, 85)])
def test_near_duplicates_equal_brute_force(spark, empty, monkeypatch, block, find, length, percent):
    monkeypatch.setattr(similar_groups, "BLOCK", block)
    rnd = random.Random(3)
    texts = [None, "", "one two", "One two", "one two three"]
    for seed in range(12):
        base = made_up_words(seed, 60, "abcdefg")
        for copy in range(12):
            words = list(base)
            for _ in range(copy // 3):
                words[rnd.randrange(60)] = "changed"
            texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1))} if words else set())
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in find(table(spark, texts)).collect()}
    assert found == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, component))}
    assert find(empty).count() == 0


def test_large_groups_are_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar_groups, "BLOCK", 50)
    members = spark.range(1000).selectExpr("1L AS sharers", "1000L AS sharing", "id AS kind", "IF(id < 900, 0L, id) AS part")
    for first in (True, False):
        units = similar_groups.dealt(members, first).groupBy("unit").agg(F.collect_set("kind").alias("kinds")).collect()
        assert len(units) > 10 and max(len(r.kinds) for r in units) < 200
    together = {(a, b) for r in units for a in r.kinds if a >= 900 for b in r.kinds if a != b}
    assert len(together) == 100 * 999  # the last round leaves out only pairs within the largest part
    assert similar_groups.dealt(members.withColumn("part", F.lit(0)), False).isEmpty()


def test_estimates_follow_the_similarity():
    rnd = np.random.default_rng(4)
    for size, shared in ((40, 36), (5000, 4800)):
        sets = [rnd.integers(-(2**63), 2**63 - 1, size=size + size - shared) for _ in range(200)]
        pairs = [np.sort(x) for s in sets for x in (s[:size], s[size - shared :])]
        rows = np.repeat(np.arange(400), size)
        registers = sketch_duplicates.sketches(np.concatenate(pairs), rows, 400)
        equal = (registers[::2] == registers[1::2]).mean()
        assert abs(equal - shared / (2 * size - shared)) < 0.02


@pytest.mark.parametrize("alone", [121, 621])
def test_shards_are_even_and_keep_copies_together(spark, empty, alone):
    texts = [f"text {i % 40}" for i in range(120)] + ["hot"] * 60 + [f"alone {i}" for i in range(alone)]
    rows = sharding.shard_documents(table(spark, texts).withColumn("shard", F.lit("clash")), F.col("text")).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == len(texts) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == k) == list(range(n)) for k, n in sizes.items())
    assert all(len({r.shard for r in rows if r.text == f"text {i}"}) == 1 for i in range(40))
    assert sharding.shard_documents(empty, F.col("text")).count() == 0


def test_a_hot_text_keeps_no_pair_apart(spark):
    link = F.expr("CASE WHEN doc_id % 3 = 0 THEN -1 WHEN doc_id < 6000 THEN doc_id % 3000 END")  # a third hot, a fifth in pairs
    docs = spark.range(20_000).select(F.col("id").alias("doc_id")).withColumn("copy_of", link)
    shards = sharding.shard_documents(docs, F.col("copy_of"))
    found = {r.copy_of: r.shards for r in shards.filter("copy_of is not null").groupBy("copy_of").agg(F.countDistinct("shard").alias("shards")).collect()}
    assert found.pop(-1) <= 4 and set(found.values()) == {1}


def test_mix_reaches_weights(spark, empty):
    docs = spark.range(6000).selectExpr("id AS doc_id", "CASE WHEN id % 3 = 0 THEN 'a' WHEN id % 3 = 1 THEN 'b' END AS source", "1 AS copy")
    found = {r.source: r["count"] for r in source_mixing.mix_sources(docs, {"a": 3.0, None: 1.0}).groupBy("source").count().collect()}
    assert set(found) == {"a", None} and abs(found["a"] - 4500) < 300 and abs(found[None] - 1500) < 200
    assert source_mixing.mix_sources(empty).count() == 0


def test_quality_counts_equal_brute_force(odd, empty):
    for r in quality_rules.judge_quality(odd).join(odd.select("doc_id", "text"), "doc_id").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        lines = [line for line in (r.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", r.text or "")), len(lines) - len(set(lines)))
        assert not r.kept  # all are too short or repeat themselves
    assert quality_rules.judge_quality(empty).count() == 0


def test_quality_keeps_running_text_only(spark):
    rnd, names = random.Random(5), {"aa": made_up_words(1, 400, "abcdefgh"), "bb": made_up_words(2, 400, "жшщюяабв")}
    rows = [(i, " ".join(rnd.choices(names[lang], k=150)) + ".", lang) for i, lang in enumerate(["aa", "bb"] * 20)]
    odd_ones = [(1000, " ".join(f"#{k}*{k * 7}|$%" for k in range(150)), None), (1001, "line one | two\n" * 3 + "\n \n" + rows[0][1], None), (1002, " ".join(rows[0][1].split()[:49]), None)]
    judged = {r.doc_id: r for r in quality_rules.judge_quality(spark.createDataFrame(rows + odd_ones, "doc_id long, text string, lang string")).collect()}
    assert all(judged[i].kept for i, _, _ in rows)
    assert not judged[1000].kept and not judged[1000].base_failed  # rejected by its characters alone
    assert (judged[1001].n_symbols, judged[1001].n_dup_lines) == (3, 2)
    assert judged[1002].base_failed and not judged[1002].kept


def test_languages_of_mixed_text(spark, odd):
    letters = {"aa": "abcde", "bb": "vwxyz", "cc": "жшщюя"}
    rows = [(k, " ".join(made_up_words(k, 80, letters[lang])), lang) for k, lang in enumerate([*letters] * 10)]
    model = language_id.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    mixed = " ".join(made_up_words(99, 30, letters["aa"]) + made_up_words(98, 50, letters["bb"]))
    row = language_id.identify_languages(spark.createDataFrame([(1, mixed)], "doc_id long, text string"), model).first()
    assert row.lang_pred == "bb" and [(s.lang, s.words) for s in row.spans] == [("aa", 30), ("bb", 50)]
    assert all(r.lang_pred == "und" for r in language_id.identify_languages(odd, model).filter("doc_id < 4").collect())


def test_toxicity_on_held_out_rows(spark, odd):
    rnd, rows = random.Random(5), []
    plain, bad = made_up_words(1, 3000, "abcdefghij"), ["grobian", "mudlark", "knaveish", "dolthead"]
    for i in range(600):
        words = rnd.choices(plain, k=60)
        if i % 6 == 0:
            words[5:9] = rnd.choices(bad, k=4)
        rows.append((i, " ".join(words), int(i % 6 == 0), i % 4 == 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, held_out boolean")
    scored = toxicity.score_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"), "held_out").join(docs.select("doc_id", "toxic"), "doc_id")
    assert all((r.score >= toxicity.TOXIC) == bool(r.toxic) for r in scored.filter("held_out").collect())
    assert toxicity.score_toxicity(odd, docs.select("doc_id", "toxic").limit(0)).filter("score = 0").count() == odd.count()


def test_lexicon_counts_near_copies_once_and_other_texts_each(spark):
    plain = made_up_words(4, 400, "abcdefghij")
    copied = " ".join([*plain[:60], "extraordinarily", "unmistakably", "grobian"])
    rows = [(f"{copied} {word}", 1) for word in plain[60:90]]
    rows += [(" ".join([*plain[9 * i : 9 * i + 9], *(f"longest{i}{letter * 5}" for letter in "abcdef"), "extraordinarily", "mudlark"]), 1) for i in range(8)]
    lexicon = toxicity.mine_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert "mudlark" in lexicon and "grobian" not in lexicon


def test_columns_of_any_name_pass_through(spark):
    names = "link cell rank rate terms votes n source_".split()
    docs = spark.createDataFrame([(i, f"text {i % 3}", "s", *names) for i in range(9)], ["doc_id", "text", "source", *names])
    labels = spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, toxic int")
    for found in (sharding.shard_documents(docs, F.col("text")), source_mixing.mix_sources(docs), toxicity.score_toxicity(docs, labels)):
        rows = found.select(names).collect()
        assert rows and all(list(r) == names for r in rows)


def test_more_languages_than_a_byte_holds(spark):
    letters = [chr(0x4E00 + 40 * k) for k in range(300)]
    rows = [(k, " ".join([letter * 3] * 40), f"l{k:03}") for k, letter in enumerate(letters)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.learn_languages(docs)
    found = language_id.identify_languages(docs, model).collect()
    assert sum(r.lang_pred == r.lang for r in found) >= 290


def test_main_text():
    page = (
        "<html><head><title>T</title></head><body><header><h1>Site</h1></header><div class='menu'><a href='/'>Home</a></div>"
        "<div id=content><h1>Head &amp; tail</h1><p>First <b>bold</b>\n text, with a comma.<p>Second one.<br>Same block.</div>"
        "<div class='comments'><p>A reader, who says: much, much more. Than the, article.</p></div><footer>Foot</footer></body></html>"
    )
    assert html_text.main_text(page) == "Head & tail\nFirst bold text, with a comma.\nSecond one. Same block."
    assert [html_text.main_text(p) for p in (None, "", "<p>", "</div><nav>x</nav>")] == [""] * 4


ARTICLE_HTML = "<h2><a href='#a'>A linked heading</a></h2><p>The first paragraph, with a comma.</p><ul><li><a href='/r'>A reference</a></li></ul><p>The second one, longer than that.</p>"
ARTICLE_TEXT = "A linked heading\nThe first paragraph, with a comma.\nA reference\nThe second one, longer than that."


@pytest.mark.parametrize("around", ["<div class='content with-sidebar'>{}</div>", "<div id=no-sidebar>{}</div>", "<form action='/'>{}</form>"])
def test_main_text_in_a_wrapper_with_a_misleading_name(around):
    side = "<div class=sidebar><p>Buy this, now.</p></div>"
    assert html_text.main_text("<body>" + around.format(f"<article>{ARTICLE_HTML}</article>{side}") + "</body>") == ARTICLE_TEXT
    assert html_text.main_text("<body>" + around.format(f"<p>Plain text, without an article.</p>{side}") + "</body>") == "Plain text, without an article."


@pytest.mark.parametrize("tag", ["article", "div"])
def test_main_text_shorter_than_an_advert(tag):
    advert = "<div class=ad><p>Buy this now, not tomorrow, and save a lot.</p></div>"
    assert html_text.main_text(f"<body>{advert}<{tag}><p>A short article, with little text.</p></{tag}></body>") == "A short article, with little text."


@pytest.mark.parametrize("tag", ["main", "div"])
def test_main_text_keeps_links_between_paragraphs(tag):
    menu, more = "<ul><li><a href='/'>Home</a></li></ul>", "<ol><li><a href='/n'>Next story</a></li></ol>"
    assert html_text.main_text(f"<body>{menu}<{tag}>{ARTICLE_HTML}{more}</{tag}></body>") == ARTICLE_TEXT


def test_main_text_is_the_innermost_article():
    teasers = "<section class=more><p>Another story, in short.</p></section>"
    assert html_text.main_text(f"<body><main><article>{ARTICLE_HTML}</article>{teasers}</main></body>") == ARTICLE_TEXT


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f"<article><div class='entry-header'><h1>The title</h1></div>{ARTICLE_HTML}</article>", "The title\n" + ARTICLE_TEXT),
        (f"<div class='market-share'>{ARTICLE_HTML}</div><div class='site-footer'>Foot, of the page.</div>", ARTICLE_TEXT),
        ("<article><p>See the <span class='ad-rate'>price</span> here.</p></article>", "See the price here."),
        ("<article><p>See the <span class='ad'>offer</span> price.</p></article>", "See the price."),
        (f"<article>{ARTICLE_HTML}</article><article><p>A teaser, short.</p></article><article><p>One more, too.</p></article>", ARTICLE_TEXT),
        (f"<article>{ARTICLE_HTML}<div class='ads'><p>Buy, now.</p></div><div class='newsletter'>Subscribe.</div></article>", ARTICLE_TEXT),
        ("<p>1 < 2 &amp; 3 &lt; 4, so.</p><!-- <p>no</p> --><script>if (a < b) '<p>no, no.</p>'</script>", "1 < 2 & 3 < 4, so."),
    ],
)
def test_main_text_tells_names_and_articles_apart(page, text):
    assert html_text.main_text(f"<body>{page}</body>") == text


@pytest.mark.parametrize("piece", ["<div>x", "<a ", "<div class='ad-box'>x", "<!--", "<p title=\"a>", "<div class='menu'><p>a, b", "<", "</p>", "<script>"])
def test_main_text_of_deep_and_broken_pages_takes_seconds(piece):
    """The pages are broken on purpose."""
    start = time.monotonic()
    html_text.main_text(piece * (1_000_000 // len(piece)))
    assert time.monotonic() - start < 30
