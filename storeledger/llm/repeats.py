"""Remove long passages that occur before, anywhere in a corpus, byte by byte.

Every stretch of LENGTH bytes has an anchor: of its short strings the one with
the smallest hash.  Equal stretches have equal anchors, so anchors bring together
whatever may be equal.  Around most repeated anchors all text is equal, which a
hash shows.  Only at the edges of repeated passages do the texts around an anchor
differ; those are compared by suffix arrays: sorted suffixes with a common prefix
of LENGTH bytes stand next to each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.llm.batches import bound_batches
from storeledger.llm.hashing import PartHashes, mixed
from storeledger.llm.rows import with_row_numbers
from storeledger.llm.suffixes import ranked_suffixes
from storeledger.session import materialize

LENGTH = 100
ANCHOR = 32
#: An anchor with this many different surroundings is split by whole stretches.
MANY = 4000
#: Such anchors that are told apart, the commonest first.
MOST_SPLIT = 1 << 20
FILTER_BITS = 27
#: Bytes whose suffixes are sorted at once.
BLOCK = 1 << 17
PLACE = np.uint64((1 << 20) - 1)


def surroundings(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor hash, hash of the surrounding text, first and last start, for each run of stretches with one anchor."""
    if len(data) < LENGTH:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    parts = PartHashes(data)
    hashes = parts.rolling(ANCHOR)
    # The smallest hash among the strings of each stretch, by doubling windows; its low bits hold the place.
    place = np.arange(len(hashes), dtype=np.uint64) & PLACE
    least, width, reach = (hashes & ~PLACE) | place, LENGTH - ANCHOR + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[:len(least) - (width - reach)], least[width - reach:])
    starts = np.arange(len(least), dtype=np.uint64)
    best = (starts + ((least - starts) & PLACE)).astype(np.int64)
    first = np.flatnonzero(np.diff(best, prepend=-1))
    last = np.append(first[1:], len(best)) - 1
    return hashes[best[first]], parts.of(first, last + LENGTH), first, last


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), np.uint8)


def _batch_anchors(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """The anchors of a batch (id, text), those of equal surroundings in order: ids, rows and ``surroundings``.

    The last array tells which are the first of their surroundings.
    """
    found = [surroundings(_bytes(t)) for t in batch.column(1).to_pylist()]
    rows = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
    anchor, around, first, last = (np.concatenate([np.zeros(0, np.int64), *(f[i].view(np.int64) for f in found)]) for i in range(4))
    ids = batch.column(0).to_numpy(zero_copy_only=False)[rows].astype(np.int64)
    order = np.lexsort((first, ids, around))
    ids, rows, anchor, around, first, last = (x[order] for x in (ids, rows, anchor, around, first, last))
    new = np.ones(len(ids), bool)
    new[1:] = around[1:] != around[:-1]
    return ids, rows, anchor, around, first, last, new


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(anchor, around, id, first, last) of the first of equal surroundings in each batch.

    The others are repeats already.  They come as joined runs with a null
    ``around``, and with their id as anchor, so that no task gets all of them.
    """
    for batch in batches:
        ids, _, *found, new = _batch_anchors(batch)
        anchor, around, first, last = (x[new] for x in found)
        again, starts, ends = ids[~new], found[2][~new], found[3][~new]
        order = np.lexsort((starts, again))
        again, starts, ends = again[order], starts[order], ends[order]
        opens = np.ones(len(again), bool)
        opens[1:] = (again[1:] != again[:-1]) | (starts[1:] > ends[:-1] + LENGTH)
        closes = np.append(opens[1:], True)[:len(again)]
        joined = again[opens]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([anchor, joined])),
             pa.concat_arrays([pa.array(around), pa.nulls(len(joined), pa.int64())]),
             *(pa.array(np.concatenate(x)) for x in ((ids[new], joined), (first, starts[opens]), (last, ends[closes])))],
            names=["anchor", "around", "id", "first", "last"])


def repeated_spans(texts: DataFrame) -> DataFrame:
    """(id, start, end): bytes of each text within stretches that occur earlier.

    ``texts`` has (id, text) with unique ids.  It is read twice; the second time, its rows may
    come in other batches.
    """
    bound_batches(texts.sparkSession)
    anchors = texts.mapInArrow(_anchors, "anchor long, around long, id long, first long, last long")
    # Batches give each surroundings once, so a passage in very many texts stays a small group.
    held = anchors.withColumn("held", F.count("*").over(Window.partitionBy("anchor"))).where("held > 1 or around is null")
    stored = materialize(held.drop("held"), "anchors")
    repeated = stored.where("around is not null")
    least = repeated.groupBy("anchor", "around").agg(F.min(F.struct("id", "first")).alias("least"))
    copies = repeated.join(least, ["anchor", "around"]).where(F.struct("id", "first") != F.col("least"))
    edges = materialize(least.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), "edge-anchors")
    spans = materialize(_edge_repeats(texts, edges), "edge-repeats")
    whole = copies.select("id", "first", "last").union(stored.where("around is null").select("id", "first", "last"))
    return whole.select("id", F.col("first").alias("start"), (F.col("last") + LENGTH).alias("end")).union(spans)


def _edge_repeats(texts: DataFrame, edges: DataFrame) -> DataFrame:
    """The repeats around anchors whose surroundings differ.

    Of equal surroundings only the first in the corpus is needed.  It is also
    the first of its batch, whatever the batches are.
    """
    context = texts.sparkSession.sparkContext
    bit = F.col("anchor").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    words = edges.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toPandas()
    table = np.zeros(1 << (FILTER_BITS - 6), np.uint64)  # a filter of a fixed size
    table[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    many = edges.where(F.col("n") >= MANY).orderBy(F.desc("n"), "anchor").limit(MOST_SPLIT).select("anchor").toPandas()
    shared = context.broadcast((table, np.sort(many["anchor"].to_numpy(np.int64))))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, many = shared.value
        for batch in batches:
            ids, rows, anchor, _, first, last, new = _batch_anchors(batch)
            bits = anchor & ((1 << FILTER_BITS) - 1)
            wanted = np.flatnonzero(new & ((table[bits >> 6] >> (bits & 63).astype(np.uint64)) & np.uint64(1) == 1))
            split = np.isin(anchor, many)
            texts = {r: _bytes(batch.column(1)[int(r)].as_py()).tobytes() for r in np.unique(rows[wanted])}
            out = []
            for i in wanted.tolist():
                text = texts[rows[i]]
                if not split[i]:
                    out.append((int(anchor[i]), int(ids[i]), int(first[i]), text[first[i]:last[i] + LENGTH]))
                    continue
                for start in range(int(first[i]), int(last[i]) + 1):
                    piece = text[start:start + LENGTH]
                    key = int.from_bytes(hashlib.blake2b(piece, digest_size=8).digest(), "big", signed=True)
                    out.append((key, int(ids[i]), start, piece))
            for at in range(0, len(out), 100000):
                keys, own, starts, pieces = zip(*out[at:at + 100000])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), pa.array(own, pa.int64()), pa.array(starts, pa.int64()), pa.array(pieces, pa.binary())],
                    names=["key", "id", "start", "piece"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= BLOCK and row[0] != last:
                    yield _repeats_among(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
                last = row[0]
        if held:
            yield _repeats_among(held)

    pieces = texts.mapInArrow(cut, "key long, id long, start long, piece binary")
    return pieces.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "id long, start long, end long")


def _repeats_among(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
    """Spans (id, start, end) of the stretches in ``rows`` (key, id, start, piece) that an earlier one equals."""
    text = b"".join(r[3] for r in rows)
    sizes = np.array([len(r[3]) for r in rows])
    offsets = np.cumsum(sizes) - sizes
    order, group = ranked_suffixes(text, LENGTH)
    owner = np.searchsorted(offsets, order, "right") - 1
    whole = order + LENGTH <= offsets[owner] + sizes[owner]
    order, owner, group = order[whole], owner[whole], group[whole]
    ids = np.array([r[1] for r in rows])[owner]
    starts = np.array([r[2] for r in rows])[owner] + order - offsets[owner]
    by = np.lexsort((starts, ids, group))
    again = np.diff(group[by], prepend=0) == 0
    ids, starts = ids[by][again], starts[by][again]
    by = np.lexsort((starts, ids))
    ids, starts = ids[by], starts[by]
    # Stretches that start one after the other make one span.
    new = np.concatenate([[True], (np.diff(ids) != 0) | (np.diff(starts) > 1)])[:len(ids)]
    last = np.append(np.flatnonzero(new)[1:], len(ids)) - 1 if len(ids) else np.zeros(0, int)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[new], pa.int64()), pa.array(starts[new], pa.int64()), pa.array(starts[last] + LENGTH, pa.int64())],
        names=["id", "start", "end"])


def kept_parts(data: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """``data`` without the bytes in ``spans``, and the number of separate runs removed."""
    kept, at, runs = [], 0, 0
    for start, end in sorted(spans):
        if start > at or not runs:
            kept.append(data[at:start])
            runs += 1
        at = max(at, end)
    return b"".join([*kept, data[at:]]), runs


def _with_spans(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, text, spans) per row."""
    texts = with_row_numbers(
        docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text")), "id")
    spans = (repeated_spans(texts.where("doc_id is not null").select("id", "text")).groupBy("id")
             .agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    return texts.join(spans, "id", "left").select("doc_id", "text", "spans")


def repeat_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its bytes, the bytes and runs removed, and a digest of what is left.

    A byte is removed if it lies in a stretch of 100 bytes that also starts
    earlier: in a document with a smaller id, or before in the same one.  Rows
    with the same id are documents of their own, one after the other, so of
    equal rows one keeps its text.  Null texts count as empty, and a document
    without an id keeps all its bytes.
    """

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                data = (text or "").encode()
                left, runs = kept_parts(data, [(s["start"], s["end"]) for s in spans or ()])
                rows.append((len(data), len(data) - len(left), runs, hashlib.sha256(left).hexdigest()))
            sizes, removed, runs, digests = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in (sizes, removed, runs)), pa.array(digests, pa.string())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return _with_spans(docs, id_col, text_col).mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
