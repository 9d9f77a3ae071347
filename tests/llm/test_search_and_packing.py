"""Spelling variants, lexical search and packing, against plain versions over small made-up texts."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storeledger.llm import lexical, spelling
from storeledger.llm.bpe import encode_documents, read_tokenizer
from storeledger.llm.lexical import rank_documents
from storeledger.llm.packing import best_two_fit, pack_pieces, token_pieces
from storeledger.llm.spelling import spelling_variants

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def texts_with_variants():
    """Words of few letters, so that many are one edit apart, some of them far commoner than others."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abÀé") for _ in range(draw.randint(5, 9)))
    words = [word() for _ in range(400)]
    weights = [draw.choice([1, 1, 1, 40]) for _ in words]
    texts = [" ".join(draw.choices(words, weights, k=100)) for _ in range(80)]
    return [*texts, texts[0].upper(), None, "", "  ", "é" * 3000 + " x " + ("a" * 2500 + " ") * 6 + ("a" * 2501 + "9") * 40]


def plain_variants(texts):
    n = Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in n.items() if len(w) >= 6 and k >= 5}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    form, met = {}, {}
    for w in n:
        met[w] = [v for v in n if v != w and abs(len(v) - len(w)) < 2 and near(v, w)]
        best = min(met[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 5 * n[w] else None
    rows = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (form[w], root, n[w], len(met[w]), n.get(form[w]))
    return rows


@pytest.mark.parametrize("block", [2048, 32])
def test_spelling_variants_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)  # small blocks are cut into tiles
    texts = texts_with_variants()
    docs = spark.createDataFrame([(t, 0, "x") for t in texts], "text string, n long, word string").repartition(3)
    expected = plain_variants(texts)
    assert {r.word: tuple(r)[1:] for r in spelling_variants(docs).collect()} == expected
    assert any(form for form, *_ in expected.values())


def test_no_frequent_words_give_no_variants(spark):
    docs = spark.createDataFrame([(None,), ("once only",)], "text string")
    assert spelling_variants(docs).collect() == spelling_variants(docs.limit(0)).collect() == []


def plain_ranking(docs, queries, top):
    terms = lambda t: [w.translate(LOWER) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "")]
    held = [(i, Counter(terms(t))) for i, t in docs]
    n = sum(1 for _, c in held if c)
    total = sum(sum(c.values()) for _, c in held)
    df = Counter(w for _, c in held for w in c)
    rows = []
    for item, text in queries:
        found = []
        for i, c in held:
            m = 50 + 50 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1)))
                        * (10 ** 9 * c[w] // (1000 * c[w] + 20 * m)) for w in set(terms(text)) if w in c)
            if score > 0 and i is not None:
                found.append((-score, i))
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(found)[:top], 1)]
    return sorted(rows)


@pytest.mark.parametrize("sketch, block", [(4096, 1024), (8, 3)])
def test_ranking_matches_scoring_every_document(spark, monkeypatch, sketch, block):
    monkeypatch.setattr(lexical, "QUERIES", block)
    draw = random.Random(4)
    words = ["".join(draw.choice("abcÄé7") for _ in range(draw.randint(1, 4))) for _ in range(300)]
    text = lambda n: draw.choice([" ", "-", "\n"]).join(draw.choices(words, range(1, 301), k=n))
    docs = [(i, text(draw.randint(1, 120))) for i in range(300)]
    docs += [(300 + i, docs[i % 3][1]) for i in range(30)]  # ties
    docs += [(400, None), (401, ""), (402, "--"), (403, text(30000)), (None, docs[0][1])]
    queries = [(i, text(12)) for i in range(7)] + [(7, docs[1][1]), (8, None), (9, "unknown")]
    frame = spark.createDataFrame([(*d, 0, 1) for d in docs], "doc_id long, text string, score int, query int")
    got = rank_documents(frame.repartition(3), spark.createDataFrame(queries, "item_id long, text string"), top=20)
    assert sorted(map(tuple, got.collect())) == plain_ranking(docs, queries, 20)


def test_ranking_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = docs.select(F.col("doc_id").alias("item_id"), "text")
    assert rank_documents(docs.limit(0), queries).collect() == []
    assert rank_documents(docs, queries.limit(0)).collect() == []


def plain_two_fit(lengths, size):
    """The same rule, one sequence and one piece at a time."""
    left, out = sorted(lengths, reverse=True), []
    while left:
        chosen, room = [], size
        for length in list(left):
            if length <= room:
                left.remove(length)
                chosen.append(length)
                room -= length
        pairs = [(a + b, a, b) for i, a in enumerate(left) for b in left[i + 1:] if chosen[-1] < a + b <= room + chosen[-1]]
        if len(chosen) > 1 and pairs:
            total = max(p[0] for p in pairs)
            _, a, b = min((p for p in pairs if p[0] == total), key=lambda p: p[2])
            left.remove(a)
            left.remove(b)
            left = sorted([*left, chosen.pop()], reverse=True)
            chosen += [a, b]
        out.append(chosen)
    return out


def test_plan_equals_filling_one_sequence_after_another():
    draw = random.Random(6)
    for _ in range(200):
        size = draw.randint(2, 40)
        lengths = [draw.randint(1, size) for _ in range(draw.randint(0, 60))]
        plan = best_two_fit(np.bincount(np.array(lengths, np.int64), minlength=size + 1))
        assert [chosen for chosen, copies in plan for _ in range(copies)] == plain_two_fit(lengths, size)


def test_packed_sequences_hold_every_token_once(spark):
    tokenizer_json = read_tokenizer()
    draw = random.Random(7)
    texts = [" ".join(str(draw.random()) for _ in range(draw.randint(0, 60))) for _ in range(200)]
    texts += [None, "", "", "word " * 9000, *texts[:9]]
    docs = spark.createDataFrame([(i if i != 5 else None, t) for i, t in enumerate(texts)], "doc_id long, text string")
    pieces = token_pieces(docs.repartition(5), tokenizer_json, size=512).withColumn("row", F.lit("kept"))
    rows = pack_pieces(pieces, 512).collect()
    plain, parts, sequences = Tokenizer.from_str(tokenizer_json), defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.row == "kept" and r.length * 4 == len(r.ids) and (r.length == 512 or r.piece == 0)
        parts[r.doc_id].append((r.start, r.ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = b"".join(part for _, part in sorted(parts[i if i != 5 else None]))
        assert np.frombuffer(ids, "<u4").tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 0]
    for held in sequences.values():
        ends = np.cumsum([length for _, length in sorted(held)])
        assert [offset for offset, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 512
    assert len(sequences) == len(plain_two_fit([r.length for r in rows], 512))
    assert pack_pieces(pieces.limit(0), 512).collect() == []


def test_a_run_of_two_million_blanks_is_encoded(spark):
    text = "a" + " " * 2_000_000 + "b"
    row = encode_documents(spark.createDataFrame([(1, text)], "doc_id long, text string"), read_tokenizer()).head()
    assert row.decoded == text
    assert row.ids == Tokenizer.from_str(read_tokenizer()).encode(text, add_special_tokens=False).ids
