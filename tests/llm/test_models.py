"""Learned operators and the tokenizer round trip."""

import os
import random
import time

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storeledger.llm.bpe import ChunkEncoder, cut_places, encoding_digests, load_tokenizer, read_tokenizer
from storeledger.llm.labelled_pages import PAGES
from storeledger.llm.language import fold, identify_languages, learn_languages
from storeledger.llm.pages import MAIN, ContentModel, Page, extract_main_text, labelled_states
from storeledger.llm.toxicity import ToxicityModel, learn_toxicity, score_toxicity


def test_languages_of_held_out_documents(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = learn_languages(docs.where(~held_out))
    found = identify_languages(docs.where(held_out).select("lang", "text"), model)
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 ?!")], "id long, text string")
    assert {(r.lang_pred, r.score) for r in identify_languages(odd, model).collect()} == {("und", 0.0)}
    nothing = learn_languages(docs.where("false"))
    assert identify_languages(docs.limit(3), nothing, lang_col="l").select("l").distinct().collect()[0][0] == "und"


def test_toxicity_of_held_out_texts(spark):
    # The texts and the abusive words in them are made up.
    draw = random.Random(2)
    plain = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(600):
        words = draw.choices(plain, k=80)
        toxic = i % 5 == 0
        if toxic:
            words[20:24] = draw.choices(["grobnik", "plurfing", "snagwort"], k=4)
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = learn_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic").where("doc_id % 3 <> 1"))
    scored = score_toxicity(docs.where("doc_id % 3 = 1"), model).withColumn("found", F.col("score") >= 0.7)
    assert scored.where(F.col("found") != (F.col("toxic") == 1)).count() <= 2
    (start, end, _), = model.passages("w1 w2 grobnik snagwort w3")
    assert (start, end) == (6, 22)
    odd = score_toxicity(spark.createDataFrame([(None,), ("",)], "text string"), model, "text", "p")
    assert all(0 <= r.p < 0.7 for r in odd.collect())


def test_all_passages_are_found():
    # The listed words are made up.
    model = ToxicityModel(odds={"grobnik": 9.0, "plurfing": 8.0, "snagwort": 2.0}, other=-1.0)
    text = "grobnik plurfing" + " w" * 10 + " plurfing w snagwort w"
    assert model.passages(text) == [(0, 16, 17.0), (37, 56, 9.0)]
    draw = random.Random(3)
    for _ in range(300):
        words = draw.choices(["grobnik", "plurfing", "snagwort", "w", "w", "w", "w", "w"], k=draw.randint(0, 30))
        words = [w for i, w in enumerate(words) if w == "w" or w not in words[:i]]  # repeats would count less
        sums = [0.0]
        for word in words:
            sums.append(sums[-1] + (model.odds.get(word) or model.other))

        def largest(a, b):  # the passage with the largest sum, then those on both sides of it
            best = max(((sums[j] - sums[i], i - j, -i) for i in range(a, b) for j in range(i + 1, b + 1)), default=(0,))
            if best[0] <= 0:
                return []
            i = -best[2]
            j = i - best[1]
            return [*largest(a, i), best[0], *largest(j, b)]

        assert [s for _, _, s in model.segments(" ".join(words))[0]] == largest(0, len(words))


def test_chunks_encode_like_the_whole_text(spark):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder = ChunkEncoder(load_tokenizer(read_tokenizer()))
    draw = random.Random(4)
    parts = ["the ", " of", "\n", "\n\n ", "  ", "'s", "é", "漢字", "🙂", "12", "!?", "<|endoftext|>", " ", "\t", "word "]
    texts = ["".join(draw.choices(parts, k=n)) for n in (0, 1, 50, 400, 3000)] + ["a" * 5000, " " * 5000]
    assert max(len(cut_places(t)) for t in texts) > 5
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids
        assert encoder.tokenizer.decode(ids.tolist()) == text
    rows = encoding_digests(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), read_tokenizer())
    assert [r.n_tokens for r in rows.collect()] == [0, 0]


@pytest.mark.parametrize("left_out", range(len(PAGES)))
def test_pages_held_out(left_out):
    source = PAGES[left_out]
    model = ContentModel([p for i, p in enumerate(PAGES) if i != left_out])
    page = Page(source)
    states = labelled_states(page)
    wanted = {text for i, text in page.blocks if states[i] == MAIN}
    got = set(model.main_text(source.replace(" main>", ">").replace(" other>", ">")).split("\n\n"))
    assert len(wanted & got) >= 0.6 * len(wanted)


@pytest.mark.parametrize("after", ["<body>", "</head><body>", "", "<b></b>", "<br>"])
def test_a_head_ends_without_its_closing_tag(after):
    page = Page(f"<html><head><meta charset=utf-8><title>T</title> <style>p {{}}</style>\n{after}<p>one</p>two")
    assert [text for (i, text) in page.blocks if not page.hidden()[i]] == ["one", "two"]
    page = Page("<head><title>T</title>one <i>two</i><script>var x</script>")
    assert [text for (i, text) in page.blocks if not page.hidden()[i]] == ["one two"]


def test_page_blocks(spark):
    html = ("<nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>one\n  <b>two<br>three<p>four</article>"
            "<script>var t = '</p>';</script><footer>&copy; us</footer>")
    rows = extract_main_text(spark.createDataFrame([(1, html), (2, None), (3, "")], "page_id long, html string")).collect()
    assert [r.text for r in rows] == ["A & B\n\none two three\n\nfour", "", ""]
    assert rows[0].n_chars == len(rows[0].text)


@pytest.mark.parametrize("source, texts", [
    ("<p title=it's>Don't stop here now.</p>", ["Don't stop here now."]),
    ("""<p title="a > b" class='x>y' data-z=">">one</p><p a = b/ c'd=e>two</p>""", ["one", "two"]),
    ("<p =x>one</p><p a=>two</p><p a='1'b=\"2\">three</p>", ["one", "two", "three"]),
    ("1 < 2 <!-- > --> <!doctype x> and <br/>3", ["1 < 2 and 3"]),
    ("<p>shown</p><p title='never closed>hidden", ["shown"]),
])
def test_tags_follow_the_rules_for_attributes(source, texts):
    assert [text for _, text in Page(source).blocks] == texts


@pytest.mark.parametrize("piece", ["<a b='x", "<a b=\"x ", "<a ", "<!x", "<a b='x\" c=y", "<!--"])
def test_long_broken_pages_take_linear_time(piece):
    start = time.process_time()
    Page("<p>text</p>" + piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 5
