"""Turn raw documents into token ids for training, in stages.

Each stage reads what the one before it has stored, so a stage that failed can
run again by itself.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.bpe import encode_documents, read_tokenizer
from storeledger.llm.mixing import mix_sources
from storeledger.llm.near_duplicates import similar_groups
from storeledger.llm.rows import named_back, renamed, with_row_numbers
from storeledger.llm.secrets import redact_secrets
from storeledger.llm.toxicity import learn_toxicity, score_toxicity
from storeledger.session import materialize

#: Documents are rejected from this probability of being toxic on.
TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that aren't toxic, judged by a model learned from the labelled ones."""
    model = learn_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    docs, names = renamed(docs)
    scored = score_toxicity(docs, model, text_col=names["text"], score_col="toxic_score", keep_text=True)
    return scored.where(F.col("toxic_score") < TOXIC).select(named_back(names))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Rows with the same id or none are documents of their own; those without come last.
    """
    docs, names = renamed(docs)
    rows = with_row_numbers(docs, "row_number", names["doc_id"], names["text"])
    groups = similar_groups(rows, "row_number", names["text"])
    # Stored, so that Spark knows how few they are when it plans the join.
    dropped = materialize(groups.where("component_id <> doc_id").select(F.col("doc_id").alias("row_number")), "near-duplicates")
    return rows.join(dropped, "row_number", "left_anti").select(named_back(names))


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts masked and n_chars brought up to date."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that small sources weigh more, in random order."""
    return mix_sources(docs).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document; exact tells whether they decode to its text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    encoded = encode_documents(docs.select("doc_id", "lang", "source", F.sha2(text, 256).alias("digest"), "text"),
                               read_tokenizer())
    return encoded.select("doc_id", "lang", "source", "ids", F.size("ids").cast("long").alias("n_tokens"),
                          (F.sha2("decoded", 256) == F.col("digest")).alias("exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("mixing", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages applied to the documents in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
