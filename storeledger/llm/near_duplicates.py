"""Find documents whose sets of word shingles overlap, exactly and without comparing all pairs.

Two sets that are similar enough must share some shingles among the first few
of each, in one order of all shingles with the commonest last.  Those prefixes
are the index.  Longer prefixes ask for more shared shingles, which rules out
documents that have one passage in common.  Common shingles would put too many documents under one key, so short
documents, which may consist of little else, index common shingles in twos.

Each key has a centre, one of its sets, and every set is compared with the
centres of its keys.  In a group of copies that finds nearly all links.  A pair
that is left, of sets in different groups under one key, is judged by how the
two differ from their centre: similar sets must differ from it in partly the
same shingles.  Those differences are few, and prefixes of them are indexed in
turn, so that near copies on both sides of the limit needn't meet in pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeledger.llm.batches import bound_batches
from storeledger.llm.components import connected_components
from storeledger.llm.hashing import PartHashes, mixed
from storeledger.llm.rows import with_row_numbers
from storeledger.session import materialize, temporary_table

SHINGLE = 5
#: Two sets are linked if 100 * common >= PERCENT * all.
PERCENT = 80
#: The same limit for what two sets don't share: NEAR * that <= the sum of their sizes.
NEAR = 9
#: A shingle is common if this many documents hold it; the commonest MOST_COMMON are told apart.
COMMON = 40
MOST_COMMON = 1 << 20
#: Sets up to this size index common shingles in twos.
SHORT = 64
#: log2 of the bits of the filter that picks the texts to compare in full.
FILTER_BITS = 26
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text; of all its words if they are fewer than five."""
    data = LOWER[np.frombuffer((text or "").encode(), np.uint8)]
    blank = np.concatenate([[True], (data == 32) | ((data >= 9) & (data <= 13)), [True]])
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    if not len(edges):
        return np.zeros(0, np.uint64)
    words = PartHashes(data).of(edges[::2], edges[1::2])
    size = min(SHINGLE, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        total = mixed(total * np.uint64(0x9E3779B97F4A7C15) + words[i:len(words) - size + 1 + i])
    return np.unique(total)


def least_shared(n):
    """How many keys of its prefix a set of ``n`` shingles shares with a similar one that is no smaller."""
    return F.when(n > SHORT, F.floor(n / 25)).otherwise(1) if isinstance(n, Column) else n // 25 if n > SHORT else 1


def index_keys(shingles: np.ndarray, common: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a set for rare shingles and for common ones.

    ``common`` has the common shingles sorted, ``ranks`` how common each is.
    """
    n = len(shingles)
    if not n:
        return shingles, shingles
    place = np.minimum(np.searchsorted(common, shingles), max(len(common) - 1, 0))
    known = common[place] == shingles if len(common) else np.zeros(n, bool)
    rare, often = shingles[~known], shingles[known][np.argsort(ranks[place[known]], kind="stable")]
    prefix = n - -(-PERCENT * n // 100) + least_shared(n)
    keys = []
    if n <= SHORT:
        # One more: then two similar sets share a rare key or two common shingles.
        last = often[:max(0, prefix + 1 - len(rare))]
        a, b = np.triu_indices(len(last), 1)
        low, high = np.minimum(last[a], last[b]), np.maximum(last[a], last[b])
        keys.append(mixed(low * np.uint64(3) + mixed(high)))
    if 100 * n >= PERCENT * SHORT:
        keys.append(mixed(often[:max(0, prefix - len(rare))]))
    return rare[:prefix + (n <= SHORT)], np.concatenate(keys)


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, doc_id, text), where id is another number in each row and null where doc_id is."""
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    return with_row_numbers(texts, "id").select(F.expr("if(doc_id is null, null, id)").alias("id"), "doc_id", "text")


def common_shingles(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The commonest shingles, sorted, and their ranks from the least common on.

    Counts leave out what a batch of documents holds once, so they may fall
    short by the number of batches.  They only order the shingles: any order
    gives the same links.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = {s.tobytes(): s for s in map(shingle_set, batch.column(0).to_pylist())}
            found, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets.values()]), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[counts > 1].view(np.int64)), pa.array(counts[counts > 1])], names=["shingle", "n"])

    top = (texts.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
           .where(F.col("n") >= COMMON).orderBy(F.desc("n"), "shingle").limit(MOST_COMMON).toPandas())
    shingles = top["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], (len(shingles) - np.arange(len(shingles)))[order]


def indexed_sets(texts: DataFrame) -> DataFrame:
    """(id, doc_id, n, set_a, set_b, rare, common): size and digest of each set, and its keys.

    Of equal sets in one batch only the first with an id keeps its keys.
    """
    model = texts.sparkSession.sparkContext.broadcast(common_shingles(texts))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = pa.list_(pa.int64())
        for batch in batches:
            rows, seen = [], set()
            for own, text in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                shingles = shingle_set(text)
                digest = (int(np.bitwise_xor.reduce(mixed(shingles)).view(np.int64)) if len(shingles) else 0,
                          int(mixed(shingles + np.uint64(1)).sum(dtype=np.uint64).view(np.int64)))
                keys = (None, None)
                if own is not None and digest not in seen:
                    seen.add(digest)
                    keys = [k.view(np.int64) for k in index_keys(shingles, *model.value)]
                rows.append((len(shingles), *digest, *keys))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], *(pa.array(c, pa.int64()) for c in columns[:3]),
                 *(pa.array(c, lists) for c in columns[3:])],
                names=["id", "doc_id", "n", "set_a", "set_b", "rare", "common"])

    return texts.mapInArrow(
        index, "id long, doc_id long, n long, set_a long, set_b long, rare array<long>, common array<long>")


def shared_keys(sets: DataFrame, stored: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """(key, id, n, centre, centre_n): the keys that several sets have, with one set of each key as its centre.

    Centres are the least by a hash of their ids, so that keys held by much the same
    sets mostly have the same one.  Few sets share a rare key, so those are counted
    in a window.  A common key may be in very many; they are aggregated first and joined back.
    """
    rare = sets.select(F.explode("rare").alias("key"), "id", "n")
    often = sets.select(F.explode("common").alias("key"), "id", "n")
    met = rare.withColumn("held", F.count("*").over(Window.partitionBy("key"))).where("held > 1").drop("held")
    several = often.groupBy("key").agg(F.count("*").alias("held")).where("held > 1").select("key")
    found = stored(met.union(often.join(several, "key").select("key", "id", "n")), "held-keys")
    # A set with fewer shared keys than any similar pair has can't be in one.
    enough = found.groupBy("id", "n").agg(F.count("*").alias("keys")).where(_enough_keys()).select("id")
    shared = found.join(enough, "id").select("key", "id", "n")
    centres = shared.groupBy("key").agg(F.min(F.struct(F.xxhash64("id"), "id", "n")).alias("first"))
    return stored(shared.join(centres, "key").select(
        "key", "id", "n", F.col("first.id").alias("centre"), F.col("first.n").alias("centre_n")), "shared-keys")


def _enough_keys() -> Column:
    """Whether a set of ``n`` shingles shares as many ``keys`` as any that has a similar one."""
    return F.col("keys") >= least_shared(F.floor(F.col("n") * PERCENT / 100))


def whole_sets(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """(id, shingles): the whole shingle sets of the documents in ``ids``, and of some others.

    The texts are picked by a filter of a fixed size, so they needn't be
    shuffled.  It lets a few others pass but misses none.
    """
    bit = F.xxhash64("id").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    words = ids.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toPandas()
    table = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    table[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    shared = texts.sparkSession.sparkContext.broadcast(table)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column(2).to_numpy()
            inside = (shared.value[bits >> 6] >> (bits & 63).astype(np.uint64)) & np.uint64(1) == 1
            wanted = batch.filter(pa.array(inside))
            yield pa.RecordBatch.from_arrays(
                [wanted.column(0), pa.array([shingle_set(t).tobytes() for t in wanted.column(1).to_pylist()], pa.binary())],
                names=["id", "shingles"])

    return texts.where("id is not null").select("id", "text", bit.alias("bit")).mapInArrow(build, "id long, shingles binary")


def differences(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs`` with common, total and apart of the sets of each id and centre.

    common and total are the sizes of intersection and union.  ``apart`` lists
    what only one of the two has, first what the centre lacks, then what the
    other lacks, each in rising order: one order for all sets compared with that centre.
    """
    columns = ["id", "centre", "component"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, apart = [], [np.zeros(0, np.uint64)]
            for own, centre in zip(batch.column(3), batch.column(4)):
                own, centre = (np.frombuffer(v.as_buffer(), np.uint64) for v in (own, centre))
                place = np.minimum(np.searchsorted(centre, own), len(centre) - 1)
                both = centre[place] == own
                only = np.ones(len(centre), bool)
                only[place[both]] = False
                apart.append(np.concatenate([own[~both], centre[only]]))
                common = int(both.sum())
                sizes.append((len(own), common, len(own) + len(centre) - common))
            lists = pa.ListArray.from_arrays(np.cumsum([len(a) for a in apart], dtype=np.int32),
                                             np.concatenate(apart).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], *(pa.array(c, pa.int64()) for c in list(zip(*sizes)) or [()] * 3), lists],
                names=[*columns, "n", "common", "total", "apart"])

    # Both joins read the same columns under the same names, so the sets are shuffled once.
    met = (pairs.alias("pair").join(sets.alias("own"), F.col("pair.id") == F.col("own.id"))
           .join(sets.alias("other"), F.col("pair.centre") == F.col("other.id")))
    return met.select(*(f"pair.{c}" for c in columns), "own.shingles", F.col("other.shingles").alias("others")).mapInArrow(
        compare, "id long, centre long, component long, n long, common long, total long, apart array<long>")


def linked(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """(a, b): the ``pairs`` (id, centre) whose sets are similar."""
    compared = differences(sets, pairs.withColumn("component", F.lit(None).cast("long")))
    return compared.where(F.col("common") * 100 >= F.col("total") * PERCENT).select(
        F.col("id").alias("a"), F.col("centre").alias("b"))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) per document.

    Documents are linked when their shingle sets have a Jaccard similarity of
    at least 0.8; component_id is the smallest id that links lead to.  Null
    and blank texts have no shingles and no links.  Rows with the same id are
    documents of their own; rows without an id are alone and keep a null.
    """
    bound_batches(docs.sparkSession)
    texts = _texts(docs, id_col, text_col)
    with ExitStack() as tables:
        def stored(frame: DataFrame, name: str) -> DataFrame:
            return tables.enter_context(temporary_table(frame, name))

        with temporary_table(indexed_sets(texts), "indexed-sets") as indexed:
            sets = stored(indexed.drop("rare", "common"), "sets")
            # Of equal sets one stands for all.
            classes = stored(indexed.where("n > 0 and id is not null").groupBy("n", "set_a", "set_b").agg(
                F.count("*").alias("copies"), F.min(F.when(F.col("rare").isNotNull(), F.col("id"))).alias("first")), "classes")
            shared = shared_keys(indexed.join(classes.select(F.col("first").alias("id")), "id"), stored)
        equal = (sets.join(classes.where("copies > 1"), ["n", "set_a", "set_b"]).where("id <> first")
                 .select(F.col("id").alias("a"), F.col("first").alias("b")))
        shingles = stored(whole_sets(texts, shared.select("id")), "shingle-sets")
        alike = PERCENT * F.greatest("n", "centre_n") <= 100 * F.least("n", "centre_n")
        near = shared.where(F.col("id") != F.col("centre")).where(alike).select("id", "centre").distinct()
        links = stored(equal.union(linked(shingles, near)), "links")
        groups = connected_components(links)
        members = differences(shingles, split_members(shared, groups))
        left = stored(pairs_between_groups(stored(first_differences(members), "first-differences")), "pairs")
        # The likeliest partner of each set joins most groups; then few pairs are still between groups.
        ends = left.union(left.select("centre", "id", "met"))
        for pairs in (ends.groupBy("id").agg(F.max_by("centre", F.struct("met", "centre")).alias("centre")), left):
            more = stored(linked(shingles, _apart(pairs, groups)), "more-links")
            if more.head(1):
                links = links.union(more)
                groups = connected_components(links)
        # Row numbers rise with the ids, so the least row of a group has its least id.
        named = groups.join(sets.select(F.col("id").alias("component"), F.col("doc_id").alias("component_id")), "component")
        return materialize(sets.join(named.select("id", "component_id"), "id", "left").select(
            "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")), "groups")


def split_members(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """(id, centre, component): sets that have a key in common with one of another group that isn't its centre."""
    placed = (shared.where("id <> centre").join(groups, "id", "left")
              .withColumn("component", F.coalesce("component", "id")))
    return (placed.join(_with_several_groups(placed, ["key"]), "key").groupBy("id", "n", "component")
            .agg(F.count("*").alias("keys"), F.collect_set("centre").alias("centres")).where(_enough_keys())
            .select("id", F.explode("centres").alias("centre"), "component"))


def first_differences(members: DataFrame) -> DataFrame:
    """(id, centre, component, n, d, part, place): the differences in which a linked set must share some.

    Linked sets of sizes n and m differ by at most (n + m) / 9, and m is at most 5 n / 4.
    """
    first = F.slice("apart", F.lit(1), (F.floor(F.col("n") / 4) + _shared_parts("n")).cast("int"))
    return (members.select("id", "centre", "component", "n", F.size("apart").cast("long").alias("d"),
                           F.posexplode(first).alias("place", "part")).withColumn("place", F.col("place") + 1))


def _shared_parts(size: str | Column) -> Column:
    """How many common differences are asked for, by the size of the smaller set."""
    return F.floor((F.col(size) if isinstance(size, str) else size) / 25) + 1


def pairs_between_groups(parts: DataFrame) -> DataFrame:
    """(id, centre, met): pairs of sets of different groups that may be linked, by their differences from a third.

    ``met`` is the share of the common differences needed that was found.

    Let x and y be what two sets of sizes n and m don't share with their
    centre.  The sets are linked if 18 * |x & y| >= 9 * (|x| + |y|) - n - m.
    Call that number of common differences t.  Then the first k of them, for any k up to t, are
    among the first |x| - t + k of x and the first |y| - t + k of y.
    """
    parts = parts.join(_with_several_groups(parts, ["centre", "part"]), ["centre", "part"])
    x, y = parts.where(F.col("place") <= F.floor(F.col("n") / 8) + _shared_parts("n")).alias("x"), parts.alias("y")
    t = F.ceil((NEAR * (F.col("x.d") + F.col("y.d")) - F.col("x.n") - F.col("y.n")) / (2 * NEAR))
    k = F.least(t, _shared_parts(F.least("x.n", "y.n")))
    return (x.join(y, (F.col("x.centre") == F.col("y.centre")) & (F.col("x.part") == F.col("y.part"))
                   & (F.col("x.component") != F.col("y.component"))
                   & (F.struct("x.d", "x.id") < F.struct("y.d", "y.id"))
                   & (F.col("x.place") <= F.col("x.d") - t + k) & (F.col("y.place") <= F.col("y.d") - t + k))
            .groupBy(F.col("x.centre").alias("third"), F.col("x.id").alias("id"), F.col("y.id").alias("centre"))
            .agg(F.count("*").alias("met"), F.min(k).alias("k"), F.min(t).alias("t")).where("met >= k")
            .groupBy("id", "centre").agg(F.max(F.col("met") / F.col("t")).alias("met")))


def _apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The ``pairs`` (id, centre) whose ends are in different groups."""
    for end in ("id", "centre"):
        pairs = pairs.join(groups.select(F.col("id").alias(end), F.col("component").alias(f"{end}_group")), end, "left")
    return pairs.where(F.coalesce("id_group", "id") != F.coalesce("centre_group", "centre")).select("id", "centre")


def _with_several_groups(rows: DataFrame, by: list[str]) -> DataFrame:
    """The values of ``by`` whose rows belong to more than one group."""
    return rows.groupBy(*by).agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y").select(*by)
