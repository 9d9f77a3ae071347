"""Score texts for toxic passages.

Words get log-odds of occurring in toxic rather than other texts, from counts
smoothed by a Dirichlet prior.  The toxic passages of a text are the segments
of words with the largest sums.  Under the model of ordinary text, the best sum
of a text of n words exceeds s with a probability near n * exp(-s)
(extreme-value theory for log-likelihood ratios), which makes passages in short
and long texts comparable.  A logistic curve turns that into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm.batches import bound_batches
from storeledger.session import materialize

WORD = re.compile(r"\w+")
STEMS = (4, 5, 6, 7)
PRIOR_WORDS = 500.0
LEAST_TEXTS = 5
LEAST_Z = 3.0
LEAST_ODDS = 1.5
KNOWN_WORDS = 1 << 18


def word_features(word: str) -> list[str]:
    """The word and its stems of a few lengths, which reach forms not seen in learning."""
    return [word, *(f"{word[:n]}*" for n in STEMS if len(word) > n)]


def _hold(held: list[tuple[int, int, float, float, int]], start: int, end: int, low: float, high: float) -> None:
    """Add a passage to ``held``, joined with earlier ones where that gives a larger sum.

    Each has its start and end, the running sums before and after it, and the
    place of the last one before it that starts from a lower sum.
    """
    at = len(held) - 1
    while at >= 0 and held[at][2] >= low:
        at = held[at][4]
    while at >= 0 and held[at][3] < high:
        start, _, low, _, before = held[at]
        del held[at:]
        at = before
    held.append((start, end, low, high, at))


@dataclass
class ToxicityModel:
    """Log-odds of listed features and of any other word; slope and offset of the logistic curve."""

    odds: dict[str, float] = field(default_factory=dict)
    other: float = -0.01
    slope: float = 1.0
    offset: float = -3.0
    #: Odds of words met so far; emptied when it has grown to KNOWN_WORDS.
    known: dict[str, float] = field(default_factory=dict, repr=False, compare=False)

    def word_odds(self, word: str) -> float:
        """The largest log-odds among the features of a lower-case word; 0 if none is listed."""
        odds = self.known.get(word)
        if odds is None:
            if len(self.known) >= KNOWN_WORDS:
                self.known.clear()
            odds = self.known[word] = max(self.odds.get(f, 0.0) for f in word_features(word))
        return odds

    def segments(self, text: str) -> tuple[list[tuple[int, int, float]], int]:
        """All maximal toxic passages as (start, end, sum), and the number of words.

        No passage can be made longer or shorter for a larger sum.  The scan is
        linear: each listed word is a passage, which joins earlier ones when
        that gives more than any of them has; once the sum has fallen to zero,
        the passages so far are final (Ruzzo and Tompa).  A listed word
        that keeps coming back counts twice, so that a rare word which a text
        repeats without end is no passage by itself.
        """
        found, held, total, last, times, n = [], [], 0.0, "", 0, 0
        for match in WORD.finditer(text):
            n += 1
            word = match[0].lower()
            odds = self.word_odds(word)
            if odds:
                times = times + 1 if word == last else 1
            if odds and times <= 2:
                before = max(total, 0.0)
                total = before + odds
                last = word
                _hold(held, match.start(), match.end(), before, total)
            elif total > 0:
                total += self.other
                if total <= 0:
                    found += [(start, end, high - low) for start, end, low, high, _ in held]
                    held.clear()
                    last = ""
        found += [(start, end, high - low) for start, end, low, high, _ in held]
        return found, n

    def evidence(self, text: str | None) -> float:
        """Minus the logarithm of how many passages this bad ordinary text of this length would have."""
        found, n = self.segments(text or "")
        return max((s for _, _, s in found), default=0.0) - math.log(n + 1)

    def passages(self, text: str, expected: float = 0.05) -> list[tuple[int, int, float]]:
        """The significant toxic passages: ordinary text has at most ``expected`` such."""
        found, n = self.segments(text)
        return [x for x in found if x[2] - math.log(n + 1) >= -math.log(expected)]

    def probability(self, text: str | None) -> float:
        return 1 / (1 + math.exp(min(700.0, -(self.slope * self.evidence(text) + self.offset))))


def _odds(toxic: int, other: int, all_toxic: int, all_other: int) -> tuple[float, float]:
    """Log-odds ratio with a Dirichlet prior from all texts, and its z-score."""
    prior = 0.5 + PRIOR_WORDS * (toxic + other) / (all_toxic + all_other)
    logit = lambda k, n: math.log((k + prior) / (n + PRIOR_WORDS - k - min(prior, PRIOR_WORDS / 2)))
    odds = logit(toxic, all_toxic) - logit(other, all_other)
    return odds, odds / math.sqrt(1 / (toxic + prior) + 1 / (other + prior))


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", most_texts: int = 20000) -> ToxicityModel:
    """Learn from the texts that ``labels`` marks 1 (toxic) or 0; nulls teach nothing.

    At most about ``most_texts`` labelled texts are drawn, at random, which
    bounds the work and memory of learning at any corpus size.  Without texts
    of both kinds the model finds nothing toxic.
    """
    bound_batches(docs.sparkSession)
    known = labels.select(F.col(f"`{id_col}`").alias("labelled_id"), F.col(f"`{label_col}`").alias("label")).dropna()
    n = known.count()
    # A sample of a set size, so it may be broadcast.
    drawn = F.broadcast(known.where(F.rand(11) < min(1.0, most_texts / max(n, 1))))
    texts = materialize(
        docs.select(F.col(f"`{id_col}`").alias("labelled_id"), F.col(f"`{text_col}`").alias("text"))
        .join(drawn, "labelled_id").select("text", (F.col("label") == 1).alias("toxic")), "toxic-texts")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[bool, Counter] = {True: Counter(), False: Counter()}
        for batch in batches:
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                words = set(WORD.findall((text or "").lower()))
                counts[toxic].update({f for w in words for f in word_features(w)})
                counts[toxic][""] += len(words)
        names = list(counts[True].keys() | counts[False].keys())
        for at in range(0, len(names), 50000):
            part = names[at:at + 50000]
            yield pa.RecordBatch.from_pydict({
                "feature": part, "toxic": [counts[True][f] for f in part], "other": [counts[False][f] for f in part]})

    counted = (texts.mapInArrow(count, "feature string, toxic long, other long")
               .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
               .where((F.col("toxic") >= LEAST_TEXTS) | (F.col("feature") == "")))
    rows = {r["feature"]: (r["toxic"], r["other"]) for r in counted.collect()}
    all_toxic, all_other = rows.pop("", (0, 0))
    if not all_toxic or not all_other:
        return ToxicityModel()
    model = ToxicityModel()
    for feature, (toxic, other) in rows.items():
        odds, z = _odds(toxic, other, all_toxic, all_other)
        if odds >= LEAST_ODDS and z >= LEAST_Z:
            model.odds[feature] = odds

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, 2))
        for batch in batches:
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                for word in WORD.findall((text or "").lower()):
                    seen[int(toxic), int(model.word_odds(word) > 0)] += 1
        yield pa.RecordBatch.from_pydict({"a": [seen[0, 0]], "b": [seen[0, 1]], "c": [seen[1, 0]], "d": [seen[1, 1]]})

    a, b, c, d = texts.mapInArrow(listed, "a double, b double, c double, d double").agg(
        *[F.sum(x) for x in "abcd"]).first()
    model.other = min(-1e-4, math.log((c + 1) / (c + d + 1)) - math.log((a + 1) / (a + b + 1)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([model.evidence(t) for t in batch.column(0).to_pylist()], pa.float64()), batch.column(1)],
                names=["evidence", "toxic"])

    # One number and label for each text of the sample.
    pairs = texts.mapInArrow(weigh, "evidence double, toxic boolean").toPandas()
    model.slope, model.offset = logistic_fit(pairs["evidence"].to_numpy(), pairs["toxic"].to_numpy(float))
    return model


def logistic_fit(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve through 0/1 values, by Newton's method with a weak prior."""
    x = np.clip(x, -12, 12)
    features, weights = np.stack([x, np.ones_like(x)], axis=1), np.array([0.5, -1.0])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-features @ weights))
        slope = features.T @ (y - p) - 0.01 * weights
        bend = (features * (p * (1 - p))[:, None]).T @ features + 0.01 * np.eye(2)
        weights = weights + np.clip(np.linalg.solve(bend, slope), -1, 1)
    return float(max(weights[0], 0.01)), float(weights[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
                   score_col: str = "score", keep_text: bool = False) -> DataFrame:
    """``docs`` with the probability that each text is toxic; an equally named column is replaced.

    The whole text is read; null texts count as empty.  ``keep_text`` keeps the
    text column, which is otherwise dropped.
    """
    bound_batches(docs.sparkSession)
    kept = [c for c in docs.columns if c != score_col and (keep_text or c != text_col)]
    shared = docs.sparkSession.sparkContext.broadcast(model)
    wanted = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text_col}`").alias("scored_text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.probability(t) for t in batch.column(batch.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores, pa.float64())],
                                             names=[*kept, score_col])

    schema = docs.select(*[F.col(f"`{c}`") for c in kept], F.lit(0.0).alias(score_col)).schema
    return wanted.mapInArrow(score, schema)
