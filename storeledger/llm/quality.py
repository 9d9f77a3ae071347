"""Document quality rules whose cutoffs carry a guarantee on false rejections.

Plain measures of each text (symbols, capitals, repeated lines and repeated
passages) are combined into one score of how bad it looks.  Labelled documents
then decide, for each class of text length, how low the cutoff of that score
may go: a cutoff is certified only if an exact binomial test shows that good
documents are rejected at most at the stated rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.llm.rows import named_back, renamed
from storeledger.session import materialize

BLANKS = "\\x20\\x09-\\x0D"
WINDOW = 5
# Upper ends of the classes of text length, in words; each class is a stratum.
LENGTH_CLASSES = (100, 400, 1500)
CUTOFFS = tuple(round(0.05 * i, 2) for i in range(1, 20))


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with measures of the whole text added.

    n_words and word_chars count words and their code points, n_symbols the
    characters ``#*$%&|<>``, n_upper capital letters, n_lines lines that hold a
    word, n_dup_lines those equal to an earlier line, and n_repeat_words the
    words inside five-word windows that occur more than once in the text.  A
    null text counts as empty.  Equally named columns are replaced.
    """
    measures = ("n_words", "word_chars", "n_symbols", "n_upper", "n_lines", "n_dup_lines", "n_repeat_words")
    docs, names = renamed(docs)
    kept = [new for old, new in names.items() if old != text_col and old not in measures]
    text = F.coalesce(F.col("q_text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda s: s.rlike(f"[^{BLANKS}]"))
    words = F.filter(F.split(text, f"[{BLANKS}]+", -1), lambda w: w != "")
    split = docs.select(*kept, F.col(names[text_col]).alias("q_text")).select(
        *kept,
        words.alias("q_words"), lines.alias("q_lines"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("\\p{Lu}")).cast("long").alias("n_upper"))
    hashed = split.select(
        *kept, "n_symbols", "n_upper",
        F.size("q_words").cast("long").alias("n_words"),
        F.length(F.array_join("q_words", "")).cast("long").alias("word_chars"),
        F.size("q_lines").cast("long").alias("n_lines"),
        (F.size("q_lines") - F.size(F.array_distinct("q_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("q_words", lambda w: F.xxhash64(w)).alias("q_hashes"))
    last = F.size("q_hashes") - WINDOW
    windows = F.when(last >= 0, F.transform(
        F.sequence(F.lit(0), last),
        lambda i: F.xxhash64(*[F.get("q_hashes", i + k) for k in range(WINDOW)])))
    windowed = hashed.withColumn("q_windows", windows).drop("q_hashes")
    # Only texts with an equal pair of windows need the places of those windows.
    some = F.size(F.array_distinct("q_windows")) < F.size("q_windows")
    placed = F.when(some, F.sort_array(F.transform(
        "q_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    sorted_ = windowed.withColumn("q_sorted", placed).drop("q_windows")

    def again(x: Column, i: Column) -> Column:
        before = F.get("q_sorted", i - 1)["h"].eqNullSafe(x["h"])
        return before | F.get("q_sorted", i + 1)["h"].eqNullSafe(x["h"])

    starts = F.sort_array(F.transform(F.filter("q_sorted", again), lambda x: x["i"]))
    started = sorted_.withColumn("q_starts", starts).drop("q_sorted")
    covered = F.aggregate(
        F.transform("q_starts", lambda p, i: F.least(
            F.coalesce(F.get("q_starts", i + 1) - p, F.lit(WINDOW)), F.lit(WINDOW))),
        F.lit(0), lambda a, b: a + b)
    return started.select(*named_back(names, (text_col, *measures)), *measures[:-1],
                          F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def badness() -> Column:
    """How bad the measures of a text look, from 0 to 1: its worst aspect."""
    chars, words, lines = (F.greatest(F.col(c), F.lit(1)) for c in ("word_chars", "n_words", "n_lines"))
    return F.least(F.lit(1.0), F.greatest(
        4 * F.col("n_symbols") / chars, F.col("n_upper") / chars,
        F.col("n_dup_lines") / lines, F.col("n_repeat_words") / words))


def length_class() -> Column:
    out = F.lit(len(LENGTH_CLASSES))
    for i, most in reversed(list(enumerate(LENGTH_CLASSES))):
        out = F.when(F.col("n_words") <= most, i).otherwise(out)
    return out


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X binomial(n, p), summed term by term from logarithms."""
    odds = F.lit(p / (1 - p))
    first = n * F.log(F.lit(1 - p))
    start = F.struct(first.alias("log"), F.exp(first).alias("sum"))

    def step(acc: Column, i: Column) -> Column:
        log = acc["log"] + F.log((n - i + 1) / i * odds)
        return F.struct(log.alias("log"), (acc["sum"] + F.exp(log)).alias("sum"))

    terms = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(terms, start, step, lambda acc: acc["sum"])


def certified_cutoffs(labelled: DataFrame, rate: float = 0.02, risk: float = 0.05) -> DataFrame:
    """The lowest certified cutoff per length class: (length_class, cutoff).

    ``labelled`` has (length_class, badness, good).  A cutoff is certified if,
    were good documents of its class rejected at more than ``rate``, so few
    rejections as seen would have at most the probability ``risk``, shared by
    all cutoffs of all classes tried (Bonferroni).  A class with too few good
    documents for any such proof has no row.
    """
    tests = (len(LENGTH_CLASSES) + 1) * len(CUTOFFS)
    seen = labelled.where("good").groupBy("length_class").agg(
        F.count("*").alias("n"),
        *[F.count(F.when(F.col("badness") > c, 1)).alias(f"over_{i}") for i, c in enumerate(CUTOFFS)])
    tried = seen.select("length_class", "n", F.explode(F.array(*[
        F.struct(F.lit(c).alias("cutoff"), F.col(f"over_{i}").alias("k")) for i, c in enumerate(CUTOFFS)])).alias("t"))
    proven = F.when(F.col("t.k") < F.col("n") * rate,
                    binomial_tail(F.col("t.k"), F.col("n"), rate) <= risk / tests)
    return tried.where(proven).groupBy("length_class").agg(F.min("t.cutoff").alias("cutoff"))


def quality_verdicts(docs: DataFrame, labels: DataFrame, rate: float = 0.02, risk: float = 0.05,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its measures, base_failed and kept.

    base_failed: fewer than ten words, or over a fifth of the words in
    repeated windows.  kept is false for those and for texts over the
    certified cutoff of their length class.  ``labels`` has (doc_id, quality)
    with quality 1 for good; null labels teach nothing, and without labels
    only the base rules reject.  Repeated rows give repeated rows.
    """
    measured = materialize(
        text_measures(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")))
        .withColumn("badness", badness()).withColumn("length_class", length_class()), "text-measures")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    good = labels.where("quality is not null").select(
        F.col("doc_id").alias("labelled_id"), (F.col("quality") == 1).alias("good"))
    labelled = (measured.where(~failed).join(good, F.col("doc_id") == F.col("labelled_id"))
                .select("length_class", "badness", "good"))
    # At most one row per length class, so the broadcast has a fixed size.
    cutoffs = F.broadcast(certified_cutoffs(labelled, rate, risk))
    over = F.coalesce(F.col("badness") > F.col("cutoff"), F.lit(False))
    return (measured.join(cutoffs, "length_class", "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & ~over).alias("kept"), "badness", "cutoff"))
