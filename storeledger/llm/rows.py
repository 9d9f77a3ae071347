"""Numbers that tell the rows of a table apart, and names that leave room for more columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.session import materialize


def renamed(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with its columns called column_0, column_1, ..., and those names by the old ones.

    An operator can then add columns of its own without clashing with any of ``docs``.
    """
    names = {c: f"column_{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def named_back(names: dict[str, str], without: tuple[str, ...] = ()) -> list[Column]:
    """The columns of a table from :func:`renamed` under their old names."""
    return [F.col(new).alias(old) for old, new in names.items() if old not in without]


def with_row_numbers(docs: DataFrame, name: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``name`` that has another number in each row and rises with the ids.

    Where every row has an id of its own, that is the number.  Otherwise rows
    with the same id follow each other by a hash of their texts, those without
    an id come last, and the table is stored, so that it keeps its numbers
    however often it is read.
    """
    own = F.col(f"`{id_col}`").cast("long")
    unclear = docs.groupBy(own.alias("id")).agg(F.count("*").alias("n")).where("n > 1 or id is null")
    if not unclear.count():
        return docs.withColumn(name, own)
    # The first numbers follow no order, but they spread rows with equal ids and texts over the sort.
    ordered = docs.withColumn(name, F.monotonically_increasing_id()).orderBy(
        own.asc_nulls_last(), F.xxhash64(F.col(f"`{text_col}`")), name)
    return materialize(ordered.withColumn(name, F.monotonically_increasing_id()), "numbered-rows")
