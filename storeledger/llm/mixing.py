"""Mix sources to target weights by Poisson replication.

Every document is repeated a number of times drawn from a Poisson distribution
whose mean is the repetition rate of its source.  The draw inverts the
distribution at a hash of the document, so it needs no coordination between
tasks and gives the same copies again when a task is rerun.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.llm.rows import named_back, renamed
from storeledger.session import materialize

# A Poisson draw with a large mean is the sum of draws with means up to this.
LARGEST_MEAN = 64.0


def source_rates(docs: DataFrame, weights: dict[str | None, float] | None = None,
                 temperature: float = 0.7, source_col: str = "source",
                 text_col: str = "text") -> DataFrame:
    """Repetition rate per source: (mix_source, mix_parts, mix_cdf).

    A source's share of the mixed characters is its entry in ``weights``
    (scaled to sum to one; sources that are not listed get none).  Without
    ``weights`` the share follows size ** temperature, which lifts small
    sources.  The mixed corpus is expected to be as long as the input.  A null
    source is a source of its own; sources without characters count as one
    character long.
    """
    sizes = materialize(
        docs.groupBy(F.col(source_col).alias("mix_source"))
        .agg(F.greatest(F.sum(F.length(text_col)), F.lit(1)).cast("double").alias("mix_chars")),
        "mix-sizes")
    if weights is None:
        share = F.pow("mix_chars", F.lit(temperature))
    else:
        share = F.lit(0.0)
        for name, weight in weights.items():
            share = F.when(F.col("mix_source").eqNullSafe(F.lit(name)), float(weight)).otherwise(share)
    total = sizes.agg(F.sum("mix_chars").alias("chars"), F.sum(share).alias("shares")).first()
    rate = share / F.lit(total.shares or 1.0) * F.lit(total.chars or 0.0) / F.col("mix_chars")
    parts = F.greatest(F.ceil(rate / LARGEST_MEAN), F.lit(1)).cast("int")
    rated = sizes.select("mix_source", parts.alias("mix_parts"), (rate / parts).alias("mean"))
    return materialize(rated.select("mix_source", "mix_parts", _cdf(F.col("mean")).alias("mix_cdf")), "mix-rates")


def _cdf(mean: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... until what is left is below double precision."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("cdf"))

    def step(acc: Column, k: Column) -> Column:
        p = acc["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(acc["cdf"], F.array(F.element_at(acc["cdf"], -1) + p)).alias("cdf"))

    return F.aggregate(F.sequence(F.lit(1), last), start, step, lambda acc: acc["cdf"])


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None,
                temperature: float = 0.7, seed: int = 0, id_col: str = "doc_id",
                source_col: str = "source", text_col: str = "text",
                copy_col: str = "copy_no") -> DataFrame:
    """``docs`` with each document repeated to its source's rate, in random order.

    Adds ``copy_col``, the number of the copy from 1 (an equally named column
    is replaced).  Rows that share an id and a text get the same number of
    copies.  Null ids, null texts and null sources are mixed like others.  An
    empty table gives an empty table.

    The rates are a stored table with one row per source, so Spark knows its
    size: it broadcasts a small one and otherwise joins by sorting, splitting
    a source that holds much of the corpus.
    """
    rates = source_rates(docs, weights, temperature, source_col, text_col)
    docs, names = renamed(docs)
    row = F.xxhash64(F.lit(seed), F.col(names[id_col]), F.col(names[text_col]))

    def uniform(part: Column) -> Column:
        bits = F.xxhash64(F.col("mix_row"), part).bitwiseAND(F.lit((1 << 53) - 1))
        return (bits + F.lit(0.5)) / F.lit(float(1 << 53))

    draws = F.transform(F.sequence(F.lit(1), F.col("mix_parts")), uniform)
    copies = F.aggregate(draws, F.lit(0), lambda n, u: n + F.size(F.filter("mix_cdf", lambda c: c <= u)))
    counted = (docs.withColumn("mix_row", row)
               .join(rates, F.col(names[source_col]).eqNullSafe(F.col("mix_source")))
               .withColumn("mix_copies", copies)
               .where("mix_copies > 0"))
    repeated = counted.select(*names.values(), "mix_row",
                              F.explode(F.sequence(F.lit(1), F.col("mix_copies"))).alias("mix_copy"))
    place = F.xxhash64(F.lit(seed + 1), F.col("mix_row"), F.col("mix_copy"))
    return (repeated.withColumn("mix_place", place)
            .repartition("mix_place")
            .sortWithinPartitions("mix_place")
            .select(*named_back(names, (copy_col,)), F.col("mix_copy").alias(copy_col)))
