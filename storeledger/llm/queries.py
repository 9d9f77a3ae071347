"""Each operator applied to a whole table of a data folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.bpe import encoding_digests, read_tokenizer
from storeledger.llm.language import fold, identify_languages, learn_languages
from storeledger.llm.lexical import rank_documents
from storeledger.llm.mixing import mix_sources
from storeledger.llm.near_duplicates import similar_groups
from storeledger.llm.neighbours import nearest_neighbours
from storeledger.llm.packing import pack_pieces, token_pieces
from storeledger.llm.pages import extract_main_text
from storeledger.llm.quality import quality_verdicts
from storeledger.llm.repeats import repeat_report
from storeledger.llm.secrets import secret_report
from storeledger.llm.toxicity import learn_toxicity, score_toxicity


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents mixed so that small sources weigh more than their size."""
    return mix_sources(table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in each document."""
    return secret_report(table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict for each document."""
    return quality_verdicts(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from three of four folds of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of each document, learned from two of three folds of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = learn_toxicity(docs, table(spark, data_dir, "labels").where(~held_out))
    scored = score_toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of each document, encoded and decoded again."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return encoding_digests(docs, read_tokenizer(tokenizer_dir))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all others."""
    return nearest_neighbours(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return extract_main_text(table(spark, data_dir, "pages").select("page_id", "url", "html"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return similar_groups(table(spark, data_dir, "documents"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that occur earlier."""
    return repeat_report(table(spark, data_dir, "documents"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents nearest in words to each benchmark item."""
    return rank_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where the tokens of each document go in training sequences of 2048 tokens."""
    pieces = token_pieces(table(spark, data_dir, "documents"), read_tokenizer(tokenizer_dir))
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
