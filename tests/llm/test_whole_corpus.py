"""Operators with exact results, against plain versions over small made-up texts."""

import hashlib
import random
import re

import numpy as np
import pytest

from corpus_pipeline import drop_near_duplicates, hide_secrets, mix, run
from storeledger.llm import repeats
from storeledger.llm.mixing import mix_sources
from storeledger.llm.near_duplicates import similar_groups
from storeledger.llm.neighbours import nearest_neighbours
from storeledger.llm.quality import binomial_tail, quality_verdicts, text_measures
from storeledger.llm.repeats import repeat_report
from storeledger.llm.secrets import find_secrets, redact_secrets, secret_report
from storeledger.llm.suffixes import ranked_suffixes, sort_suffixes
from storeledger.session import materialize
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def texts():
    """Random words with copies, near copies, shared passages and odd texts among them."""
    draw = random.Random(5)
    words = ["".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 6))) for _ in range(300)]
    text = lambda n: " ".join(draw.choice(words) for _ in range(n))
    passage = text(60)
    out = [text(draw.randint(3, 250)) for _ in range(60)]
    out += [f"{text(30)}\n{passage}\t{text(30)}" for _ in range(12)]
    out += [out[3], out[3], out[3].upper(), out[20] + " end", out[5] + "\n" + out[5]]
    for _ in range(12):  # near copies of one text
        near = out[7].split(" ") if len(out[7]) > 400 else text(150).split(" ")
        near[draw.randrange(len(near))] = "x"
        out.append(" ".join(near))
    return [*out, None, "", "  \n ", "one", "one", "one two three four", "One two  three four", "ab" * 400, "é" * 130, passage]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns named like those that operators add must not clash.
    return spark.createDataFrame([(i, t, "s", 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string, n long").repartition(3).cache()


def test_suffixes_are_sorted():
    draw = random.Random(1)
    for _ in range(200):
        text = bytes(draw.choices(b"ab\x00\xff", k=draw.randint(0, 50)))
        assert sort_suffixes(text, 100).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_suffixes_have_equal_ranks_if_their_first_bytes_are_equal():
    draw = random.Random(2)
    for depth in (1, 7, 10, 30):
        text = bytes(draw.choices(b"ab\x00", k=400)) * 2
        order, ranks = ranked_suffixes(text, depth)
        first = [text[i:i + depth] for i in order]
        assert first == sorted(first)
        assert [a == b for a, b in zip(ranks, ranks[1:])] == [a == b for a, b in zip(first, first[1:])]


def test_repeats_match_a_plain_scan(docs, texts):
    got = {r.doc_id: r for r in repeat_report(docs).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = True
            seen.add(data[at:at + 100])
        left = np.frombuffer(data, np.uint8)[~gone].tobytes()
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        assert tuple(got[i])[1:] == (len(data), int(gone.sum()), runs, hashlib.sha256(left).hexdigest()), i


def test_repeats_are_found_when_batches_change_between_reads(spark, monkeypatch):
    rows_per_batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(rows_per_batch)

    def stored(frame, name):
        out = materialize(frame, name)
        spark.conf.set(rows_per_batch, "1")
        return out

    monkeypatch.setattr(repeats, "materialize", stored)
    text = " ".join(map(str, range(100)))
    docs = spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string").coalesce(1)
    try:
        assert {r.doc_id: r.n_removed for r in repeat_report(docs).collect()} == {1: 0, 2: len(text)}
    finally:
        spark.conf.set(rows_per_batch, before)


@pytest.mark.parametrize("parts", [1, 4])
def test_one_of_equal_rows_keeps_its_text(spark, parts):
    text, other = " ".join(map(str, range(100))), " ".join(map(str, range(200, 300)))
    rows = [(1, text), (1, text), (1, other), (1, text), (2, other), (None, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
    got = sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in repeat_report(docs).collect())
    a, b = len(text), len(other)
    assert got == sorted([(0, a, 0), (1, a, 0), (1, a, a), (1, a, a), (1, b, 0), (2, b, b)])


def groups_by_all_pairs(texts):
    sets = []
    for text in texts:
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))})
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and group[i] != group[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_near_duplicates_match_all_pairs(docs, texts):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs).collect()}
    assert got == groups_by_all_pairs(texts)


@pytest.mark.parametrize("length, most", [(40, 3), (120, 9)])
def test_very_many_near_copies_on_both_sides_of_the_limit(spark, length, most):
    draw = random.Random(length)
    text = [f"w{i}" for i in range(length)]
    copies = []
    for i in range(500):
        near = list(text)
        for at in draw.sample(range(length), draw.randint(0, most)):
            near[at] = draw.choice(["", f"x{i}", "y"])  # left out, replaced by a new word or by a common one
        copies.append(" ".join(near))
    docs = spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs).collect()}
    expected = groups_by_all_pairs(copies)
    assert len({c for _, c in expected.values()}) > 10
    assert got == expected


def test_near_duplicates_of_a_text_that_also_comes_without_an_id(spark):
    words = [f"w{i}" for i in range(100)]
    text, near = " ".join(words), " ".join([*words, "x"])
    docs = spark.createDataFrame([(None, text), (1, text), (2, near)], "doc_id long, text string").coalesce(1)
    assert {r.doc_id: r.component_id for r in similar_groups(docs).collect()} == {None: None, 1: 1, 2: 1}


def test_one_document_of_each_group_stays(spark):
    words = [f"w{i}" for i in range(100)]
    text, near, other = " ".join(words), " ".join([*words, "x"]), " ".join(words[::-1])
    rows = [(1, text), (1, text), (2, near), (None, near), (None, other), (None, other), (3, "one"), (3, "two")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, text), (None, other), (3, "one"), (3, "two")], key=str)


def test_neighbours_match_all_distances(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(700, 8)).tolist()
    vectors[10:310] = [vectors[0]] * 300  # very many copies
    rows = [*enumerate(vectors), (1000, None), (1050, [0.0] * 8), (1100, [float("nan")] * 8), (1150, [None] * 8)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = {}
    for r in nearest_neighbours(frame, F.col("vec_id") % 50 == 0, shard_rows=200, block_rows=5).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert sorted(found) == list(range(0, 700, 50))
    for query, near in found.items():
        score = np.round((unit * unit[query]).sum(axis=1), 12)
        score[query] = -2
        assert near == np.lexsort((np.arange(700), -score))[:5].tolist()


def test_measures_match_a_plain_count(docs, texts):
    got = {r.doc_id: r for r in text_measures(docs).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(WORD, text)
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if re.search(WORD, x)]
        assert (got[i].n_words, got[i].word_chars, got[i].n_dup_lines, got[i].n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))


def test_binomial_tail(spark):
    value = spark.range(1).select(binomial_tail(F.lit(2).cast("long"), F.lit(10).cast("long"), 0.1)).first()[0]
    assert value == pytest.approx(0.9298092)


def test_verdicts_without_labels_use_the_base_rules(spark, docs):
    labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    assert all(r.kept != r.base_failed for r in quality_verdicts(docs, labels).collect())


def test_secrets_and_their_parts(spark):
    # All credentials here are made up for this test.
    rows = [(0, None), (1, "é token = 'abcdef' and secret=abc"), (2, "AKIA" + "Q7" * 9 + " " + "0a" * 13),
            (3, "user: bob then Zx81" + "kQ9v" * 6), (4, "only Zx81" + "kQ9v" * 6), (5, "password=" + "ab" * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in secret_report(docs).collect()}
    assert [got[i].spans for i in range(6)] == [
        "", "assign:2:17", "access:0:22,hex:23:49", "identifier:0:9,random:15:43", "", "assign:0:49,hex:9:49"]
    assert (got[5].n_assign, got[5].n_access, got[5].n_hex) == (1, 0, 1)
    assert got[0].base_sha256 == hashlib.sha256(b"").hexdigest()
    clean = {r.doc_id: r.text for r in redact_secrets(docs).collect()}
    assert clean[0] is None and clean[1] == "é [REDACTED]' and secret=abc" and clean[5] == "[REDACTED]"


def test_very_many_secrets_keep_their_places(spark):
    text = " ".join(["ab" * 12] * 1000)  # made-up hexadecimal strings
    spans = find_secrets(spark.createDataFrame([(text,)], "text string")).first().base_spans
    assert [s.start for s in spans] == [25 * i for i in range(1000)]


def test_mixing_reaches_the_weights(spark):
    rows = [(i, "x" * 10, "big" if i % 10 else None) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs, {"big": 1.0, None: 1.0}).groupBy("source").count().collect()
    assert {r.source: r["count"] for r in mixed} == {"big": pytest.approx(2000, rel=0.1), None: pytest.approx(2000, rel=0.1)}
    assert mix_sources(docs).collect() == mix_sources(docs).collect()


@pytest.mark.parametrize("apply", [
    mix_sources, find_secrets, text_measures, lambda d: drop_near_duplicates(d.sparkSession, d, ""),
    lambda d: hide_secrets(d.sparkSession, d, ""), lambda d: mix(d.sparkSession, d, "")])
def test_columns_of_the_caller_are_kept(spark, apply):
    extra = ["mix_row", "mix_cdf", "mix_copy", "s_all", "s_hex", "q_words", "row_number", "column_0", "n"]
    docs = spark.createDataFrame([(i, "one two", "s", 7, *extra) for i in range(9)],
                                 ["doc_id", "text", "source", "n_chars", *extra])
    assert {tuple(r) for r in apply(docs).select(extra).collect()} == {tuple(extra)}


def test_all_stages_in_turn(spark, small):
    # What is left was neither rejected nor repeated by another document, and its ids give its text.
    docs = run(spark, small).collect()
    assert docs and all(d.exact and d.n_tokens == len(d.ids) for d in docs)
    known = {r.doc_id for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id").collect()}
    assert {d.doc_id for d in docs} < known


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for frame in (repeat_report(docs), similar_groups(docs), secret_report(docs), mix_sources(docs),
                  quality_verdicts(docs, labels), nearest_neighbours(vectors, F.lit(True))):
        assert frame.count() == 0
