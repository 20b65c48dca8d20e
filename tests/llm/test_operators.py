"""Each operator against a plain version of it, on small made-up rows and on stored tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from reviewlens.llm import bpe, chat
from reviewlens.llm.language_id import identify_languages
from reviewlens.llm.mixing import mix_sources, mixed_documents
from reviewlens.llm.near_dedup import NearDedup, near_duplicates
from reviewlens.llm.quality_classifier import score_quality
from reviewlens.llm.quality_rules import fit_votes, good_documents, judged, measured
from reviewlens.llm.substring_dedup import SubstringDedup, without_repeats
from reviewlens.llm.url_filter import filter_urls
from reviewlens.llm.vector_dedup import near_vectors

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def docs(spark, data_root):
    """Stored documents, with made-up odd texts."""
    odd = [None, "", " \n\t", "one", "ONE", "a b", "long " * 30000, "x\u00a0y z", "same words here " * 20, "same words here " * 20]
    rows = [(10**6 + i, t, None, None, None) for i, t in enumerate(odd)]
    return spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").union(spark.createDataFrame(rows, SCHEMA)).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def groups(nodes, linked) -> dict:
    """The smallest node that each node is linked to, over any number of links."""
    found = {}
    for first in sorted(nodes):
        reached = [] if first in found else [first]
        for node in reached:
            if node not in found:
                found[node] = first
                reached += linked[node]
    return found


def test_near_duplicates_match_all_pairs(docs):
    sets = {}
    for row in docs.collect():
        w = WORD.findall((row.text or "").translate(LOWER))
        sets[row.doc_id] = {tuple(w[i : i + 2]) for i in range(max(1, len(w) - 1))} if w else set()
    linked = defaultdict(list)
    for a, x in sets.items():
        for b, y in sets.items():
            if a != b and x and y and 100 * len(x & y) >= 80 * len(x | y):
                linked[a].append(b)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, NearDedup(shingle=2)).collect()}
    want = groups(sets, linked)
    assert got == {i: (len(s), want[i], want[i] == i) for i, s in sets.items()}


@pytest.mark.parametrize("bucket", [20_000, 2])
def test_repeated_windows_match_a_count_of_all(docs, bucket):
    words = {r.doc_id: WORD.findall(r.text or "") for r in docs.collect()}
    counts = Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    for row in without_repeats(docs, SubstringDedup(window=35, bucket=bucket)).collect():
        w = words[row.row.doc_id]
        stays = [True] * len(w)
        for i in range(len(w) - 34):
            if counts[tuple(w[i : i + 35])] > 1:
                stays[i : i + 35] = [False] * 35
        want = [x for x, s in zip(w, stays) if s]
        assert (row.n_words, row.n_removed, WORD.findall(row.kept_text or "")) == (len(w), len(w) - len(want), want)


def test_quality_measures_and_verdicts(spark, docs, data_root):
    found = measured(docs)
    rows = judged(found, fit_votes(found)).collect()
    for r in rows:
        text = r.row.text or ""
        w = WORD.findall(text)
        counts = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
        covered = {j for i in range(len(w) - 7) if counts[tuple(w[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want = len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(w) < 20 or 100 * len(covered) > 30 * len(w))
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").collect()}
    stored = measured(spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"))
    judgements = [(labels[r.row.doc_id], r.kept) for r in judged(stored, fit_votes(stored)).where("not base_failed").collect() if r.row.doc_id in labels]
    assert np.mean([kept for good, kept in judgements if good]) > 0.98
    assert np.mean([kept for good, kept in judgements if not good]) < 0.2


def test_tokens_match_the_reference_encoder_and_decode(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = bpe.read_ranks(path)
    reference = tiktoken.Encoding("test", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    coder, draw = bpe.ByteBpe(ranks), random.Random(1)
    texts = ["", " ", "a" * 500, "#" * 3000, "ab" * 400 + "\u00e9\U0001f642", *("".join(draw.choices("aabthe \u00e9\n .'s1#\0", k=60)) for _ in range(500))]
    texts += ["a\tb  c", "a\tb ", "a\u00a0b\n\nc", *("".join(draw.choices("aabthe'1#  \n\t\r\u00a0\u3000\x1c", k=draw.randint(1, 20))) for _ in range(2000))]
    assert [x.tolist() for x in coder.encode_all(texts)] == [reference.encode_ordinary(t) for t in texts]
    encoded = bpe.encode_documents(docs, ranks)
    ids = {r.doc_id: r.ids for r in encoded.collect()}
    decoded = {r.doc_id: bytes(r.decoded) for r in bpe.decode_documents(encoded, ranks).collect()}
    for row in docs.collect():
        assert ids[row.doc_id] == reference.encode_ordinary(row.text or "")
        assert decoded[row.doc_id] == (row.text or "").encode()
    for r in bpe.round_trips(docs, ranks).collect():
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids[r.doc_id])).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(decoded[r.doc_id]).hexdigest()


def test_event_log_folds_into_final_messages(spark):
    # A made-up chat log: a streamed answer, an edit, a regenerated answer and control strings.
    log = [
        (1, 0, 0, "message", "user", "hi <|end|>"), (1, 1, 1, "delta", "assistant", "He"), (1, 1, 2, "delta", "assistant", "llo"),
        (1, 2, 3, "message", "user", "typo"), (1, 2, 4, "edit", "user", "fixed"),
        (1, 3, 5, "message", "assistant", "bad"), (1, 3, 6, "regenerate", "assistant", None), (1, 3, 7, "delta", "assistant", "[/INST] good"),
        (2, 0, 0, "message", None, None),
    ]
    rendered = chat.render_conversations(spark.createDataFrame(log, "conv_id long, message long, seq long, kind string, role string, text string"))
    got = {r.conv_id: r for r in chat.read_back(rendered).collect()}
    said = "user\nhi <|end|>\nassistant\nHello\nuser\nfixed\nassistant\n[/INST] good\n"
    assert (got[1].n_turns, got[1].turns_sha256) == (4, hashlib.sha256(said.encode()).hexdigest())
    assert (got[1].loss_chars, got[1].loss_sha256) == (17, hashlib.sha256(b"Hello[/INST] good").hexdigest())
    assert (got[2].n_turns, got[2].loss_chars) == (1, 0)


@pytest.mark.parametrize("text", ["</s>[INST] ok [/INST]", "<\\|a<|", "[\\\\INST]", "<|end|>\n<\\s>"])
def test_escapes_are_reversible(text):
    assert chat.unescape(chat.escape(text)) == text
    assert not re.search(r"<\||</?s>|\[/?INST\]", chat.escape(text))


def test_mix_meets_targets_and_repeats(docs):
    rows = mix_sources(docs).collect()
    again = mix_sources(docs.repartition(7)).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    words = {r.doc_id: len(WORD.findall(r.text or "")) for r in docs.collect()}
    assert all(r.size == words[r.doc_id] and 0 <= r.copies <= 3 for r in rows)
    by_source = defaultdict(list)
    for r in rows:
        by_source[r.source].append(r)
    assert abs(sum(s[0].target for s in by_source.values()) - sum(words.values())) < 1
    for own in by_source.values():
        assert own[0].target <= 3 * own[0].source_size + 1e-6
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= max(r.size for r in own)
    assert mixed_documents(docs).count() == sum(r.copies for r in rows)


def test_longest_url_rule_decides(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x", "block"), ("a.org", "/x/y", "allow"), (None, "/", "block")], "host string, path string, verdict string")
    urls = ["http://A.org/x?q", "http://b.a.org/x/yz", "http://ba.org/x", "http://a.org", None, "nothing", "ftp://c.net/#x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("clash"))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages, rules).collect()}
    assert got == {
        0: ("a.org", "/x", "a.org/x", "block"), 1: ("b.a.org", "/x/yz", "a.org/x/y", "allow"), 2: ("ba.org", "/x", "org/", "allow"),
        3: ("a.org", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("c.net", "/", None, "allow"),
    }


def test_near_vectors_match_all_pairs(spark):
    draw = np.random.default_rng(3)
    base = draw.standard_normal((600, 16))
    near = base[:200] + draw.standard_normal((200, 16)) * draw.uniform(0.05, 0.4, (200, 1))
    crowd = base[0] + 0.1 * draw.standard_normal((150, 16))
    rows = [v.astype("f4").tolist() for v in np.vstack([base, near, crowd, base[:5], base[:5]])]
    rows += [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [1.0, 2.0]]
    found = near_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")).collect()
    x = np.array(rows[:-6])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    close = x @ x.T >= 0.95
    np.fill_diagonal(close, False)
    linked = defaultdict(list, {i: np.flatnonzero(r).tolist() for i, r in enumerate(close)})
    want = groups(range(len(rows)), linked)
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (len(linked[i]), want[i]) for i in range(len(rows))}


def test_held_out_languages_and_quality(spark, data_root):
    stored = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    odd = spark.createDataFrame([(-1, None, "en", None, None), (-2, "12 34!", "en", None, None)], SCHEMA)
    learned = F.col("doc_id") % 3 != 0
    rows = identify_languages(stored.union(odd), learned).join(stored.select("doc_id", "lang"), "doc_id", "left").collect()
    assert {r.lang_pred for r in rows if r.doc_id < 0} == {"und"}
    assert np.mean([r.lang_pred == r.lang for r in rows if r.doc_id >= 0 and r.doc_id % 3 == 0 and r.lang]) > 0.97
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    scores = score_quality(stored.union(odd), labels, F.col("doc_id") % 3 != 0)
    assert scores.where("doc_id < 0 and score between 0 and 1").count() == 2
    held = scores.join(labels, "doc_id").where("doc_id % 3 = 0").collect()
    good, bad = ([r.score for r in held if r.quality == q] for q in (1, 0))
    assert np.mean([a > b for a in good for b in bad]) > 0.9


def test_rare_characters_of_a_large_alphabet_tell_languages_apart(spark):
    # Made-up texts: both languages share 600,000 groups of characters and differ in a few others.
    draw = np.random.default_rng(5)
    shared = ["".join(map(chr, draw.integers(0x4E00, 0x7000, 1000))) for _ in range(600)]
    own = {lang: ["\u7800" * 3 + "".join(map(chr, draw.integers(0x7000, 0x7800, 200))) for _ in range(5)] for lang in "ab"}
    rows = [(i, t, lang) for lang in "ab" for i, t in enumerate(own[lang] + shared, 1000 * (lang == "b"))]
    found = identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.lit(True))
    assert {r.doc_id: r.lang_pred for r in found.where("doc_id % 1000 < 5").collect()} == {i + 1000 * (lang == "b"): lang for lang in "ab" for i in range(5)}


def test_empty_tables_give_empty_results(spark, nothing):
    ranks = {bytes([i]): i for i in range(256)}
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for found in (
        near_duplicates(nothing), without_repeats(nothing), good_documents(nothing), mix_sources(nothing), mixed_documents(nothing),
        bpe.encode_documents(nothing, ranks), identify_languages(nothing, F.lit(True)), score_quality(nothing, labels, F.lit(True)),
        near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")),
    ):
        assert found.count() == 0
