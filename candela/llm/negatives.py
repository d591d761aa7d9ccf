"""Hard negatives for contrastive training: rows of another label that score
nearly as high with an anchor as its own positives do.

Every positive asks for the best negatives in a window of scores below its own.
The windows of an anchor overlap, but their upper limits cut the scores into
disjoint slots. Each block of rows keeps the best few of every slot, blocks are
merged slot by slot, and a window's answer is the head of the slots from its
own downwards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.llm.staging import stage

#: Vector components in a block of rows, and scores that are held at once.
BLOCK_COMPONENTS = 1 << 19
HELD_SCORES = 1 << 21


def _matrix(vectors: pa.ChunkedArray, scale: int, width: int) -> np.ndarray:
    """floor(scale * x) of every component, a row per vector; missing ones are 0."""
    lists = vectors.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), width))
    matrix[np.arange(width) < lengths[:, None]] = np.floor(scale * lists.flatten().to_numpy().astype(np.float64))
    return matrix


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole-numbered rows, without rounding."""
    if a.shape[1] * np.abs(a).max(initial=0) * np.abs(b).max(initial=0) < 1 << 53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def _first(k: int, groups: np.ndarray, *order: np.ndarray) -> np.ndarray:
    """Indices of the first k of each group in the given order."""
    by = np.lexsort((*order[::-1], groups))
    starts = np.flatnonzero(np.diff(groups[by], prepend=-1))
    place = np.arange(len(by)) - np.repeat(starts, np.diff(starts, append=len(by)))
    return by[place < k]


def _best_in_blocks(anchors: DataFrame, rows: DataFrame, pick, schema: str, scale: int) -> DataFrame:
    """Score every anchor with every row, a block of both at a time, and keep
    what pick chooses. The number of blocks grows with the tables, their size
    does not: a block of rows is sent once for each block of anchors."""
    width = max(1, rows.agg(F.max(F.size("vector"))).first()[0] or 0)
    block_rows = max(1, BLOCK_COMPONENTS // width)
    n_anchor_blocks, n_row_blocks = (-(-df.count() // block_rows) or 1 for df in (anchors, rows))

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int").alias(own)
        # Columns named anew: both sides may come from one table.
        return df.select(*[F.col(c).alias(c) for c in df.columns], block, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other)).groupBy("a_block", "r_block")

    def compare(some_anchors: pa.Table, some_rows: pa.Table) -> pa.Table:
        found = []
        if len(some_anchors) and len(some_rows):
            theirs = _matrix(some_rows["vector"], scale, width)
            step = max(1, HELD_SCORES // len(some_rows))
            for start in range(0, len(some_anchors), step):
                few = some_anchors.slice(start, step)
                found.append(pick(few, some_rows, _scores(_matrix(few["vector"], scale, width), theirs)))
        return pa.concat_tables(found) if found else empty

    empty = pa.schema([(name, getattr(pa, kind)()) for name, kind in (c.split() for c in schema.replace("bigint", "int64").split(", "))]).empty_table()
    left = dealt(anchors, "a_block", n_anchor_blocks, "r_block", n_row_blocks)
    return left.cogroup(dealt(rows, "r_block", n_row_blocks, "a_block", n_anchor_blocks)).applyInArrow(compare, schema)


def _merged(found: DataFrame, k: int, *groups: str) -> DataFrame:
    """The k best of each group, with their rank from 1."""
    best = Window.partitionBy(*groups).orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: int = 256,
) -> DataFrame:
    """anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score, for vectors with vec_id, label and vector.

    Scores are inner products of components rounded down to whole multiples of
    1 / scale, as whole numbers; they must fit in 64 bits. Higher ones come first,
    equal ones by vec_id. An anchor's positives are its first n_positives other
    rows of the same label. Each gets the first n_negatives rows of other labels
    whose score is between the two percentages of its own; fewer, if there are
    not as many.

    Rows with a null vec_id, label or vector, or with a component that is null
    or not finite, take no part. Of rows that share a vec_id, that with the least
    label and vector counts. Components that a shorter vector lacks count as 0.
    Other columns are ignored.
    """
    least, most = percent
    unfit = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    fit = vectors.where("vec_id is not null and label is not null and vector is not null").where(~unfit)
    rows = fit.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min(F.struct(F.col("label").cast("string").alias("label"), "vector")).alias("row"), F.max(is_anchor).alias("is_anchor")
    )
    rows = stage(rows.select("vec_id", "row.label", "row.vector", "is_anchor"), "vectors")
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")

    def pairs(anchors_here: pa.Table, rows_here: pa.Table, same: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        names = {v: i for i, v in enumerate(pa.concat_arrays([t["label"].combine_chunks() for t in (anchors_here, rows_here)]).unique().to_pylist())}
        label, other = (np.array([names[v] for v in t["label"].to_pylist()]) for t in (anchors_here, rows_here))
        return anchors_here["vec_id"].to_numpy(), rows_here["vec_id"].to_numpy(), (label[:, None] == other[None, :]) == same

    def pick_positives(some: pa.Table, others: pa.Table, scores: np.ndarray) -> pa.Table:
        ids, other_ids, fits = pairs(some, others, same=True)
        i, j = np.nonzero(fits & (ids[:, None] != other_ids[None, :]))
        best = _first(n_positives, i, -scores[i, j], other_ids[j])
        i, j = i[best], j[best]
        return pa.table({"anchor_id": ids[i], "other_id": other_ids[j], "score": scores[i, j]})

    def pick_negatives(some: pa.Table, others: pa.Table, scores: np.ndarray) -> pa.Table:
        ids, other_ids, fits = pairs(some, others, same=False)
        limits = np.full((len(ids), n_positives), np.iinfo(np.int64).min)
        asked = some["positive_scores"].to_pylist()
        for row, positives in zip(limits, asked):
            row[:len(positives)] = [most * p // 100 for p in positives]
        lowest = np.array([-(-least * min(positives) // 100) for positives in asked])
        i, j = np.nonzero(fits & (scores <= limits[:, :1]) & (scores >= lowest[:, None]))
        slot = (scores[i, j][:, None] <= limits[i]).sum(1)
        best = _first(n_negatives, i * (n_positives + 1) + slot, -scores[i, j], other_ids[j])
        i, j, slot = i[best], j[best], slot[best]
        return pa.table({"anchor_id": ids[i], "slot": slot.astype(np.int64), "other_id": other_ids[j], "score": scores[i, j]})

    positives = _best_in_blocks(anchors, rows, pick_positives, "anchor_id bigint, other_id bigint, score bigint", scale)
    positives = stage(_merged(positives, n_positives, "anchor_id"), "positives")
    limits = positives.groupBy("anchor_id").agg(F.array_sort(F.collect_list("score")).alias("scores"))
    limits = limits.select(F.col("anchor_id").alias("vec_id"), F.reverse("scores").alias("positive_scores"))
    slots = _best_in_blocks(
        anchors.join(limits, "vec_id"), rows, pick_negatives, "anchor_id bigint, slot bigint, other_id bigint, score bigint", scale
    )
    # At most n_negatives of each of n_positives slots.
    found = _merged(slots, n_negatives, "anchor_id", "slot").groupBy("anchor_id").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("order"), F.col("other_id").alias("negative_id"), "slot"))).alias("found")
    )
    # Slot s lies under the upper limits of the first s positives.
    own = positives.join(found, "anchor_id").select(
        "anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"),
        F.posexplode(F.slice(F.filter("found", lambda f: f["slot"] >= F.col("rank")), 1, n_negatives)).alias("place", "negative"),
    )
    out = own.select(
        "anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), "negative.negative_id", "positive_score",
        (-F.col("negative.order")).alias("negative_score"),
    )
    return out.where(F.lit(least) * F.col("positive_score") <= 100 * F.col("negative_score"))
