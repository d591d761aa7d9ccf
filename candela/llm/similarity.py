"""Jaccard similarity join of documents by word shingles, as components.

A grouped prefix join. If two sets are similar enough, the first fifth of both,
in any fixed order, has a shingle in common; rare shingles go first, so that few
others do. Sets with identical prefixes and sizes form one group. Groups that
share a prefix shingle meet, and pairs whose sizes or prefixes rule a
similarity out are dropped. Only then are the groups that are left expanded into
their sets, and these compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.llm.components import connected_components
from candela.llm.filters import bit_filter, passes
from candela.llm.hashing import mix, shingle_sets, text_chunks
from candela.llm.staging import stage, text_session

SHINGLE_WORDS = 5
LEAST_PERCENT = 80

#: Frequent shingles that are put last. They only order the prefixes: with
#: more or fewer of them the result is the same.
MOST_FREQUENT = 1 << 20

#: Sets that are compared with each other at once, per side.
BLOCK_SETS = 512

#: Bytes of texts whose shingles a task forms at once; it takes 80 times as much.
CHUNK_BYTES = 1 << 17

#: Shingles that a task counts, or compares between sets, at once.
HELD_SHINGLES = 1 << 20

#: Bytes that are kept of each 64-bit shingle hash. Two sets of 20,000
#: shingles get a common one by chance once in 700,000 comparisons.
KEPT_BYTES = 6

#: Leading bytes of them that are enough to bound how much two prefixes share.
PREFIX_BYTES = 3


def _packed(hashes: np.ndarray) -> bytes:
    """The leading bytes of 64-bit hashes."""
    return hashes.view(np.uint8).reshape(-1, 8)[:, 8 - KEPT_BYTES:].tobytes()


def _unpacked(data: bytes, width: int = KEPT_BYTES) -> np.ndarray:
    """Packed hashes as numbers of KEPT_BYTES bytes; if only their leading
    width bytes were kept, the others are 0."""
    kept = np.frombuffer(data, np.uint8).reshape(-1, width)
    wide = np.zeros((len(kept), 8), np.uint8)
    wide[:, KEPT_BYTES - width:KEPT_BYTES] = kept
    return wide.view(np.uint64).ravel()


def _set_key(shingles: np.ndarray, n: int) -> int:
    """A hash of shingles in any order and a number."""
    total = (shingles * (shingles >> np.uint64(31) | np.uint64(1))).sum(dtype=np.uint64)
    return int(mix(np.array([total + np.uint64(n)], np.uint64)).view(np.int64)[0])


def shingle_table(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_key (a hash of the whole set) and shingles
    (packed hashes, ascending) of every text."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(1), CHUNK_BYTES):
                sets = shingle_sets(data, offsets, SHINGLE_WORDS)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(sets)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([_set_key(s, len(s)) for s in sets], pa.int64()),
                        pa.array([_packed(s) for s in sets], pa.binary()),
                    ],
                    names=["doc_id", "n_shingles", "set_key", "shingles"],
                )

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        shingle, "doc_id bigint, n_shingles bigint, set_key bigint, shingles binary"
    )


def _size_class(n: Column) -> Column:
    """Similar sets are in the same class or in neighbouring ones: their sizes
    differ by a quarter at most, and classes are a little wider than that."""
    return F.floor(F.log(1.26, n)).cast("int")


def _prefix_length(n: int) -> int:
    return n - (n * LEAST_PERCENT + 99) // 100 + 1


def _frequent_shingles(sets: DataFrame) -> np.ndarray:
    """Shingles that stand in several texts of a task, the most frequent
    first to be counted, ascending."""

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Prefixes with a margin, HELD_SHINGLES or a few more at a time."""
        held, n = [], 0
        for data in (d.as_py() for b in batches for d in b.column(0)):
            length = _prefix_length(len(data) // KEPT_BYTES) * 5 // 4
            held.append(_unpacked(data[:length * KEPT_BYTES]))
            n += length
            if n >= HELD_SHINGLES:
                yield np.concatenate(held)
                held, n = [], 0
        if held:
            yield np.concatenate(held)

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lot in heads(batches):
            shingles, counts = np.unique(lot, return_counts=True)
            often = counts > 1
            yield pa.RecordBatch.from_arrays([pa.array(shingles[often].view(np.int64)), pa.array(counts[often])], names=["shingle", "n"])

    counted = sets.select("shingles").mapInArrow(repeated, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counted.where("n > 4").orderBy(F.desc("n"), "shingle").limit(MOST_FREQUENT)
    return np.sort(top.select("shingle").toArrow()["shingle"].to_numpy().view(np.uint64))


def _ordered_prefix(shingles: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, int]:
    """A set's prefix, and the place of its end in the order of all shingles.
    Frequent ones (last) follow all others."""
    length = _prefix_length(len(shingles))
    late = np.zeros(len(shingles), bool)
    if len(last):
        late = last[np.minimum(np.searchsorted(last, shingles), len(last) - 1)] == shingles
    prefix = np.concatenate([shingles[~late], shingles[late]])[:length]
    return prefix, int(prefix[-1]) + (int(length > len(shingles) - late.sum()) << 8 * KEPT_BYTES)


def _prefix_groups(sets: DataFrame, frequent) -> DataFrame:
    """set_key, group_key (the same for identical prefixes and sizes), n, end and
    packed prefix of the sets, once for each task."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            rows = []
            for set_key, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                if set_key in seen:
                    continue
                seen.add(set_key)
                shingles = _unpacked(data.as_buffer())
                prefix, end = _ordered_prefix(shingles, frequent.value)
                rows.append((set_key, _set_key(prefix, len(shingles)), len(shingles), end, _packed(np.sort(prefix) << np.uint64(64 - 8 * KEPT_BYTES))))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)

    schema = pa.schema([("set_key", pa.int64()), ("group_key", pa.int64()), ("n", pa.int64()), ("end", pa.int64()), ("data", pa.binary())])
    return sets.select("set_key", "shingles").mapInArrow(cut, "set_key bigint, group_key bigint, n bigint, end bigint, data binary")


def _postings(groups: DataFrame, wanted=None) -> DataFrame:
    """shingle and group_key for each shingle of the groups' prefixes; wanted: a
    broadcast filter that the shingles must pass."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_unpacked(d.as_buffer()) for d in batch.column(1)]
            if not parts:
                continue
            shingles = np.concatenate(parts)
            keys = np.repeat(batch.column(0).to_numpy(), [len(p) for p in parts])
            if wanted is not None:
                kept = passes(wanted.value, shingles)
                shingles, keys = shingles[kept], keys[kept]
            yield pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64)), pa.array(keys)], names=["shingle", "group_key"])

    return groups.select("group_key", "data").mapInArrow(spread, "shingle bigint, group_key bigint")


def _chosen_rows(rows: DataFrame, chosen, width: int) -> DataFrame:
    """The rows (key, n, end and data) whose keys pass a broadcast filter, with
    the leading width bytes of each packed hash in data."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(passes(chosen.value, batch.column(0).to_numpy().view(np.uint64))))
            if width < KEPT_BYTES:
                cut = [np.frombuffer(d.as_buffer(), np.uint8).reshape(-1, KEPT_BYTES)[:, KEPT_BYTES - width:].tobytes() for d in batch.column(3)]
                batch = batch.set_column(3, "data", pa.array(cut, pa.binary()))
            yield batch

    return rows.mapInArrow(kept, "key bigint, n bigint, end bigint, data binary")


def _count_common(sets: list[np.ndarray], common: np.ndarray, width: int = 2048) -> None:
    """Add the number of shingles that each two sets share to common."""
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, shingle, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    column = np.cumsum(shared) - 1
    inside = shared[shingle]
    owners, shingle = owners[inside], column[shingle[inside]]
    order = np.argsort(shingle, kind="stable")
    owners, shingle = owners[order], shingle[order]
    for first in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(shingle, [first, first + width])
        holds = np.zeros((len(sets), width), np.float32)
        holds[owners[a:b], shingle[a:b] - first] = 1
        common += holds @ holds.T


def _common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Number of shingles that each two sets share."""
    common = np.zeros((len(sets), len(sets)), np.float32)
    # Sets of long texts are compared by one range of hashes after the other.
    ranges = 1 + sum(map(len, sets)) // HELD_SHINGLES
    edges = np.array([(i << 8 * KEPT_BYTES) // ranges for i in range(ranges)], np.uint64)
    cuts = np.array([[*np.searchsorted(s, edges), len(s)] for s in sets])
    for low, high in zip(cuts.T[:-1], cuts.T[1:]):
        _count_common([s[a:b] for s, a, b in zip(sets, low, high)], common)
    return common.astype(np.int64)


def similar_sets(table: pa.Table) -> np.ndarray:
    """Which of the whole sets in data are similar."""
    common, n = _common_shingles([_unpacked(d.as_buffer()) for d in table["data"]]), table["n"].to_numpy()
    return 100 * common >= LEAST_PERCENT * (n[:, None] + n[None, :] - common)


def maybe_similar_groups(table: pa.Table) -> np.ndarray:
    """Which groups may hold similar sets, by their sizes and prefixes. Common
    shingles up to the end of the earlier prefix are in both; after it, that set
    has only so many left."""
    prefixes = [_unpacked(d.as_buffer(), PREFIX_BYTES) for d in table["data"]]
    n, end, length = table["n"].to_numpy(), table["end"].to_numpy(), np.array([len(p) for p in prefixes])
    prefixes = [np.unique(p) for p in prefixes]
    # Shingles of a prefix that begin alike count once, so more may be common.
    alike = length - np.array([len(p) for p in prefixes])
    common, left = _common_shingles(prefixes), n - length
    common += np.where(common > 0, np.minimum(alike[:, None], alike[None, :]), 0)
    most = common + np.where(end[:, None] <= end[None, :], left[:, None], left[None, :])
    most = np.minimum(np.maximum(most, most.T), np.minimum(n[:, None], n[None, :]))
    return (common > 0) & (100 * most >= LEAST_PERCENT * (n[:, None] + n[None, :] - most))


def _forest(keys: list[int], linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what is linked, directly or through others: at most
    one less than there are keys."""
    links, left = [], np.ones(len(keys), bool)
    for start in range(len(keys)):
        reached, left[start] = [start] if left[start] else [], False
        while reached:
            node = reached.pop()
            new = np.flatnonzero(linked[node] & left)
            left[new] = False
            links += [(keys[node], keys[i]) for i in new.tolist()]
            reached += new.tolist()
    return links


def _links_within(members: DataFrame, payload, test) -> DataFrame:
    """Links (a, b) that connect the keys of each unit which the test links,
    directly or through others. members: unit and key; payload: a function from
    a broadcast filter of keys to their key, n, end and data.

    Units are compared in blocks of bounded size. The blocks of a large one all
    get its least key as well, so one pass connects near copies, however many.
    Keys that stay unconnected with it are compared with all blocks after that.
    """
    spark = members.sparkSession

    def compare(table: pa.Table) -> pa.Table:
        units, links = table["block"].to_numpy(), []
        order = np.argsort(units, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(units[order])) + 1):
            if len(rows) > 1:
                some = table.take(pa.array(rows))
                links += _forest(some["key"].to_pylist(), test(some))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    def compared(blocks: DataFrame) -> DataFrame:
        """Small blocks are dealt over tasks together."""
        blocks = stage(blocks.distinct(), "blocks")
        chosen = spark.sparkContext.broadcast(bit_filter(blocks, "key"))
        data = payload(chosen).groupBy("key").agg(F.first(F.struct("n", "end", "data")).alias("row")).select("key", "row.*")
        lots = F.pmod("block", F.lit(1 + blocks.count() // BLOCK_SETS)).alias("lot")
        rows = blocks.join(data, "key").select("block", "key", "n", "end", "data", lots)
        links = stage(rows.groupBy("lot").applyInArrow(compare, "a bigint, b bigint"), "links")
        chosen.unpersist()
        return links

    units = members.groupBy("unit").agg(F.count("*").alias("size"), F.min("key").alias("least")).where("size > 1")
    parts = F.ceil(F.col("size") / BLOCK_SETS).cast("int")
    dealt = members.join(units.withColumn("parts", parts), "unit").withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts")).cast("int"))
    dealt = stage(dealt, "units")
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    part = F.explode(F.when(F.col("key") == F.col("least"), every).otherwise(F.array("part"))).alias("part")
    links = compared(dealt.select("unit", "key", part).select(F.xxhash64("unit", "part").alias("block"), "key"))
    large = dealt.where("parts > 1")
    if large.isEmpty():
        return links
    reached = connected_components(links)
    own = large.join(reached.select(F.col("node").alias("key"), F.col("component").alias("own")), "key", "left")
    least = own.where("key = least").select("unit", F.coalesce("own", "key").alias("main"))
    loose = own.join(least, "unit").where("coalesce(own, key) <> main").select("unit", "key", "parts")
    lots = loose.groupBy("unit").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("lots"))
    lot = F.pmod(F.xxhash64("key", F.lit("lot")), F.col("lots")).cast("int").alias("lot")
    loose = loose.join(lots, "unit").select("unit", "key", F.explode(every).alias("part"), lot)
    others = large.join(lots, "unit").select("unit", "key", "part", F.explode(F.sequence(F.lit(0), F.col("lots") - 1)).alias("lot"))
    blocks = loose.unionByName(others).select(F.xxhash64("unit", "part", "lot").alias("block"), "key")
    return links.unionByName(compared(blocks))


def similar_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of docs.

    Words are runs without ASCII white space, with A-Z in lower case. A text's
    set has its distinct shingles of five words, or its whole word sequence if
    it has fewer. Two documents link if their sets' Jaccard similarity is 0.8 or
    more; component_id is the smallest doc_id that links reach, the document's
    own included. Texts without words link with nothing, rows without a doc_id
    give none to their component. Other columns are ignored.
    """
    spark = text_session(docs)
    table = stage(shingle_table(docs), "shingles")
    sets = table.where("n_shingles > 0")
    frequent = spark.sparkContext.broadcast(_frequent_shingles(sets))
    groups = stage(_prefix_groups(sets, frequent), "prefix-groups")
    # All groups with a common prefix shingle meet in the unit of the least.
    met = _postings(groups).groupBy("shingle").agg(F.min("group_key").alias("unit"), F.max("group_key").alias("other"))
    met = stage(met.where("unit <> other").select("shingle", "unit"), "met")
    wanted = spark.sparkContext.broadcast(bit_filter(met, "shingle"))
    meeting = _postings(groups, wanted).join(met, "shingle").select("unit", F.col("group_key").alias("key")).distinct()
    # Within a unit, only groups of like size meet. A level has two neighbouring
    # size classes; one that has only the smaller is the level below again.
    sizes = groups.select(F.col("group_key").alias("key"), _size_class(F.col("n")).alias("size")).distinct()
    meeting = stage(meeting.join(sizes, "key").withColumn("level", F.explode(F.array(F.col("size"), F.col("size") + 1))), "meeting")
    wanted.unpersist()
    levels = meeting.groupBy("unit", "level").agg(F.count("*").alias("members"), F.max("size").alias("largest"))
    levels = levels.where("members > 1 and largest = level").select("unit", "level")
    meeting = meeting.join(levels, ["unit", "level"]).select(F.xxhash64("unit", "level").alias("unit"), "key")

    def prefixes(chosen) -> DataFrame:
        return _chosen_rows(groups.select(F.col("group_key").alias("key"), "n", "end", "data"), chosen, PREFIX_BYTES)

    def whole_sets(chosen) -> DataFrame:
        rows = sets.select(F.col("set_key").alias("key"), F.col("n_shingles").alias("n"), F.lit(0).cast("bigint").alias("end"), F.col("shingles").alias("data"))
        return _chosen_rows(rows, chosen, KEPT_BYTES)

    near = connected_components(_links_within(meeting, prefixes, maybe_similar_groups))
    members = groups.select("group_key", F.col("set_key").alias("key")).distinct().join(near.withColumnRenamed("node", "group_key"), "group_key", "left")
    links = _links_within(members.select(F.coalesce("component", "group_key").alias("unit"), "key"), whole_sets, similar_sets)
    components = connected_components(links).withColumnRenamed("node", "set_key")
    frequent.unpersist()

    rows = table.select("doc_id", "n_shingles", "set_key").join(components, "set_key", "left")
    rows = rows.withColumn("component", F.coalesce("component", "set_key"))
    named = rows.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return rows.join(named, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def keep_one_of_similar(docs: DataFrame) -> DataFrame:
    """One document of each component, that with the smallest doc_id, with all
    columns of docs. Rows without a doc_id stay."""
    copies = similar_documents(docs).where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
