"""Pack documents into as few token sequences of a fixed size as possible.

Only lengths matter for packing, and there are no more of them than a sequence
has places.  So the plan is made from the number of pieces of each length: it
lists kinds of sequences and how many there are of each, however many pieces
there may be.  Then every piece finds its place by its rank among the pieces of
its length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.llm.batches import bound_batches
from storeledger.llm.bpe import ChunkEncoder, groups, load_tokenizer
from storeledger.session import materialize

SIZE = 2048
#: Lengths and ranks go into one number: ranks take the lower bits.
RANK_BITS = 44


def token_pieces(docs: DataFrame, tokenizer_json: str, size: int = SIZE, end_id: int = 0, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids): the token ids of each document with ``end_id`` after them.

    A document of more than ``size`` ids is cut into pieces of that size, of
    which the first may be shorter; ``start`` counts the document's ids before
    a piece.  ids holds little-endian unsigned 32-bit integers.  A null text
    counts as empty and has the end id alone.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(load_tokenizer(shared.value), shared.value)
        for batch in batches:
            at = 0
            for texts in groups([t or "" for t in batch.column(1).to_pylist()]):
                owners, pieces, starts, parts = [], [], [], []
                for row, ids in enumerate(encoder.encode(texts), at):
                    ids = np.append(ids, np.array(end_id, "<u4"))
                    cuts = [0, *range(len(ids) % size or size, len(ids) + 1, size)]
                    owners += [row] * (len(cuts) - 1)
                    pieces += range(len(cuts) - 1)
                    starts += cuts[:-1]
                    parts += [ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
                at += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owners, pa.int64())), pa.array(pieces, pa.int32()),
                     pa.array(starts, pa.int64()), pa.array([len(p) // 4 for p in parts], pa.int64()),
                     pa.array(parts, pa.binary())], names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col(f"`{id_col}`").cast("long"), F.col(f"`{text_col}`")).mapInArrow(
        encode, "doc_id long, piece int, start long, length long, ids binary")


def best_two_fit(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Kinds of sequences, as lengths of their pieces, and the number of each.

    ``counts`` has the number of pieces of each length from 0 to the size of a
    sequence.  A sequence is filled with the longest piece that fits, again and
    again.  Then its shortest piece gives way to the two pieces left that fill
    the gap best, if they fill it better.  The next sequence is the same as
    long as its pieces last, so whole runs are planned at once.
    """
    left, size, plan = counts.copy(), len(counts) - 1, []
    lengths = np.arange(size + 1)
    while left.any():
        chosen, room, free = [], size, left.copy()
        below = np.maximum.accumulate(np.where(free > 0, lengths, 0))
        while below[room]:
            longest = int(below[room])
            fits = min(int(free[longest]), room // longest)
            chosen += [longest] * fits
            free[longest] -= fits
            room -= fits * longest
            below = np.maximum.accumulate(np.where(free > 0, lengths, 0))
        if len(chosen) > 1 and room:
            gap = room + chosen[-1]
            first = np.flatnonzero(free[:gap + 1])
            second = below[gap - first]
            # A length may serve twice only if two pieces have it.
            sums = np.where((second == 0) | ((second == first) & (free[first] < 2)), 0, first + second)
            if len(sums) and sums.max() > chosen[-1]:
                best = int(sums.argmax())
                chosen[-1:] = sorted((int(first[best]), int(second[best])), reverse=True)
        kind = Counter(chosen)
        copies = min(int(left[length]) // n for length, n in kind.items())
        for length, n in kind.items():
            left[length] -= n * copies
        plan.append((chosen, copies))
    return plan


def places(plan: list[tuple[list[int], int]]) -> np.ndarray:
    """Rows (key, sequence, offset) by rising key: where pieces from a rank on go.

    The key of a piece is its length and its rank among the pieces of that
    length.  A row holds up to the next: the piece so many ranks on goes to
    the sequence so many numbers on, at the same offset.
    """
    ranks, rows, sequence = Counter(), [], 0
    for chosen, copies in plan:
        offset = 0
        for length in chosen:
            rows.append(((length << RANK_BITS) + ranks[length], sequence, offset))
            ranks[length] += copies
            offset += length
        sequence += copies
    return np.array(sorted(rows), np.int64).reshape(-1, 3)


def pack_pieces(pieces: DataFrame, size: int = SIZE, length_col: str = "length") -> DataFrame:
    """``pieces`` with sequence_id and offset: the sequence each goes to, and its place there.

    Lengths must be from 1 to ``size``.  Sequences are filled without gaps from
    0 on and hold whole pieces.  Equal rows are packed one by one.  Columns of
    the result's names are replaced, all others kept.
    """
    spark = pieces.sparkSession
    kept = pieces.drop("sequence_id", "offset")
    held = kept.select(F.struct(*[F.col(f"`{c}`") for c in kept.columns]).alias("row"),
                       F.col(f"`{length_col}`").cast("long").alias("length"))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size + 1, np.int64)
        for batch in batches:
            lengths = batch.column(2).to_numpy()
            if len(lengths) and not 1 <= lengths.min() <= lengths.max() <= size:
                raise ValueError(f"lengths must be from 1 to {size}")
            order = np.argsort(lengths, kind="stable")
            ordered = lengths[order]
            ranks = np.empty(len(lengths), np.int64)
            ranks[order] = np.arange(len(lengths)) - np.searchsorted(ordered, ordered) + seen[ordered]
            seen += np.bincount(lengths, minlength=size + 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ranks)], names=["task", "row", "length", "nth"])

    # Each task ranks the pieces it stores; the ranks of earlier tasks are added below.
    schema = held.select(F.lit(0).alias("task"), "row", "length", F.lit(0).cast("long").alias("nth")).schema
    numbered = materialize(held.select(F.spark_partition_id().alias("task"), "row", "length")
                           .mapInArrow(number, schema), "numbered-pieces")
    tallies = numbered.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = np.zeros(size + 1, np.int64)
    for row in tallies.groupBy("length").agg(F.sum("n").alias("n")).collect():  # ``size`` rows at most
        counts[row["length"]] = row["n"]
    shared = spark.sparkContext.broadcast(places(best_two_fit(counts)))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = tallies.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    ranked = numbered.join(bases, ["length", "task"]).select(
        "row", (F.shiftleft("length", RANK_BITS) + F.col("base") + F.col("nth")).alias("key"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sequences, offsets = shared.value.T
        for batch in batches:
            own = batch.column(1).to_numpy()
            at = np.searchsorted(keys, own, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sequences[at] + own - keys[at]), pa.array(offsets[at])],
                names=["row", "sequence_id", "offset"])

    schema = ranked.select("row", F.col("key").alias("sequence_id"), F.col("key").alias("offset")).schema
    return ranked.mapInArrow(place, schema).select("row.*", "sequence_id", "offset")
