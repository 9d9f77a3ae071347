"""Delimited files in a landing area and the listing of what has landed.

``read_delimited`` loads positional CSV files (header skipped, header names
ignored) as all-string columns; the caller types them with explicit casts.
``landing_files`` summarises delivered feature files from their lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeledger.functions.csv_fields import clean_field, parse_field, strip_line_end
from storeledger.schemas import NULL_TOKENS


def read_delimited(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read comma-separated files positionally into string columns.

    Optional double quotes with a doubled quote as escape; one header line is
    skipped and its names are not used; fields are trimmed and the null tokens
    (NA, NULL, null, empty, quoted empty) become NULL.  ``path`` may be a file,
    directory or glob on any Hadoop file system.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    df = (spark.read.schema(schema)
          .option("header", "true")
          .option("quote", '"')
          .option("escape", '"')
          .option("mode", "PERMISSIVE")
          .csv(path))
    return df.select([clean_field(F.col(c)).alias(c) for c in columns])


def read_typed(spark: SparkSession, path: str, schema: T.StructType, longest: dict[str, int] | None = None) -> DataFrame:
    """Read comma-separated files positionally into typed columns, or fail.

    Files are laid out as for :func:`read_delimited`.  A line with another
    number of fields, a value that doesn't fit its type and a text with more characters than
    ``longest`` allows for its column raise an error when the rows are read,
    so that a table is never loaded in part.
    """
    texts = T.StructType([*[T.StructField(f.name, T.StringType()) for f in schema], T.StructField("_broken", T.StringType())])
    lines = (spark.read.schema(texts).option("header", "true").option("quote", '"').option("escape", '"')
             .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_broken").csv(path))

    def value(field: T.StructField) -> Column:
        text = F.trim(field.name)
        text = F.when(~text.isin(NULL_TOKENS), text)
        if isinstance(field.dataType, T.StringType):
            typed, fits = text, F.length(text) <= (longest or {}).get(field.name, 2**31 - 1)
        else:
            typed = parse_field(text, field.dataType.simpleString())
            fits = typed.isNotNull()
        problem = F.when(F.col("_broken").isNotNull(), F.concat(F.lit("wrong number of fields: "), "_broken")).when(
            text.isNotNull() & ~fits, F.concat(F.lit(f"no valid {field.name}: "), text))
        return F.when(problem.isNotNull(), F.raise_error(problem)).otherwise(typed).cast(field.dataType).alias(field.name)

    return lines.select([value(f) for f in schema])


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Path, size and modification time of every file under ``root``.

    Uses the binary-file source only for its metadata columns; file contents
    are pruned from the scan.
    """
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .load(root).select("path", "length", "modificationTime"))


def landing_files(feature_lines: DataFrame) -> DataFrame:
    """One row per delivered feature file.

    loaded_at is the file's delivery time, n_lines its number of lines (blank
    and junk lines included), n_bytes the UTF-8 size of its lines plus one
    newline each, header the text of line 1 without a trailing carriage return.
    """
    return (feature_lines.groupBy("file_name").agg(
        F.max("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("n_bytes"),
        F.min(F.when(F.col("line_no") == 1, strip_line_end(F.col("line")))).alias("header"),
    ))
