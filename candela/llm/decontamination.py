"""Find benchmark items inside documents.

A short item in a long document has a small Jaccard similarity, which MinHash
cannot see. So items are partitioned by size, and each size class is compared
with stretches of text of two to four times the size: there an item that is
contained has a similarity that a few dozen minima find almost surely. Items of
so few shingles that all must be there are looked up by one of them. Every find
is then verified by the exact share of the item's shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.hashing import mix, sequence_hashes, shingle_sets, text_chunks, word_hashes
from candela.llm.staging import text_session

SHINGLE_WORDS = 5
LEAST_CONTAINMENT = 0.8

#: Items of up to so many distinct shingles are contained only as a whole.
FEW_SHINGLES = 4

#: Minima compared for each stretch. An item with 80 % of its shingles in a
#: stretch has a similarity of 0.19 at least (0.36 for the largest of its size
#: class), so 64 minima miss it once in a million times or less.
MINIMA = 64

#: Bytes of item texts that are searched for at once, and so broadcast.
BLOCK_BYTES = 8 << 20

_MULTIPLIERS = mix(np.arange(1, MINIMA + 1, dtype=np.uint64)) | np.uint64(1)
_NONE = np.uint64(2**64 - 1)


class ItemIndex:
    """Shingle sets and minima of a block of benchmark items."""

    def __init__(self, ids: list[int], texts: list[str | None]) -> None:
        column = pa.array(texts, pa.large_string())
        chunks = list(text_chunks(column))
        self.ids = ids
        self.sets = [s for _, data, offsets in chunks for s in shingle_sets(data, offsets, SHINGLE_WORDS)]
        n_words = np.concatenate([np.diff(word_hashes(data, offsets)[1]) for _, data, offsets in chunks] or [np.zeros(0, int)])
        #: Items of fewer words than a shingle, by their number of words.
        self.short = {n: np.flatnonzero(n_words == n) for n in range(1, SHINGLE_WORDS) if (n_words == n).any()}
        few = np.array([0 < len(s) <= FEW_SHINGLES for s in self.sets], bool) & (n_words >= SHINGLE_WORDS)
        least = np.array([self.sets[i].min() for i in np.flatnonzero(few)], np.uint64)
        order = np.argsort(least)
        #: Items of few shingles: the sorted least ones and their items.
        self.few = least[order], np.flatnonzero(few)[order]
        #: By size class: for each multiplier the sorted minima and their items.
        self.minima: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        # By length, not by distinct shingles: an item may repeat itself.
        classes = np.array([max(3, int(n - SHINGLE_WORDS).bit_length()) for n in n_words])
        for size in np.unique(classes[(n_words >= SHINGLE_WORDS) & ~few]).tolist():
            items = np.flatnonzero((classes == size) & (n_words >= SHINGLE_WORDS) & ~few)
            self.minima[size] = []
            for m in _MULTIPLIERS:
                least = np.array([(self.sets[i] * m).min() for i in items])
                order = np.argsort(least)
                self.minima[size].append((least[order], items[order]))

    def candidates(self, shingles: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """First and last shingle of a stretch, and an item that may be there."""
        if not len(shingles):
            return
        if len(self.few[0]):
            low, high = (np.searchsorted(self.few[0], shingles, side) for side in ("left", "right"))
            for at in np.flatnonzero(high > low).tolist():
                items = self.few[1][low[at]:high[at]]
                yield np.full(len(items), at), np.full(len(items), at + 1), items
        for k, m in enumerate(_MULTIPLIERS):
            least, size = shingles * m, 0
            for wanted in sorted(self.minima):
                step = 1 << (wanted - size)
                if rest := -len(least) % step:
                    least = np.append(least, np.full(rest, _NONE))
                least, size = least.reshape(-1, step).min(axis=1), wanted
                pairs = np.minimum(least, np.append(least[1:], _NONE))
                minima, items = self.minima[wanted][k]
                low, high = np.searchsorted(minima, pairs, "left"), np.searchsorted(minima, pairs, "right")
                found = np.flatnonzero(high > low)
                times = (high - low)[found]
                at = np.repeat(found, times) << wanted
                nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                yield at, at + (2 << wanted), items[np.repeat(low[found], times) + nth]

    def search(self, data: np.ndarray, offsets: np.ndarray) -> dict[tuple[int, int], float]:
        """Containment by (text, item) for the texts of a chunk."""
        words, at = word_hashes(data, offsets)
        found: dict[tuple[int, int], float] = {}
        for n, items in self.short.items():
            grams = sequence_hashes(words, n)
            for item in items.tolist():
                for place in np.flatnonzero(grams == self.sets[item][0]).tolist():
                    text = int(np.searchsorted(at, place, "right")) - 1
                    if place + n <= at[text + 1]:
                        found[text, item] = 1.0
        shingles = sequence_hashes(words, SHINGLE_WORDS)
        pairs = set()
        for first, last, items in self.candidates(shingles):
            texts = np.searchsorted(at, first, "right") - 1, np.searchsorted(at, np.minimum(last, len(words)), "left")
            pairs.update((t, i) for a, b, i in zip(texts[0].tolist(), texts[1].tolist(), items.tolist()) for t in range(a, b))
        for text, item in pairs:
            own = shingles[at[text]:max(at[text], at[text + 1] - SHINGLE_WORDS + 1)]
            share = np.isin(self.sets[item], own).mean()
            if share >= LEAST_CONTAINMENT:
                found[text, item] = float(share)
        return found


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id and containment for every document that holds 80 % or
    more of an item's distinct shingles of five words.

    docs has doc_id and text, benchmark item_id and text. Case and white space
    do not count. An item of fewer words is found where its words stand in a
    row; null or empty texts hold nothing and are found nowhere. Repeated rows
    give repeated results. The benchmark is searched for in blocks of bounded
    size, each in one pass over the documents without a shuffle.
    """
    spark = text_session(docs)
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), F.lower("text").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast(ItemIndex([r.item_id for r in rows], [r.text for r in rows]))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column(0)
                for first, data, offsets in text_chunks(batch.column(1)):
                    pairs = sorted(index.value.search(data, offsets).items())
                    yield pa.RecordBatch.from_arrays(
                        [
                            ids.take(pa.array([first + text for (text, _), _ in pairs], pa.int64())),
                            pa.array([index.value.ids[item] for (_, item), _ in pairs], pa.int64()),
                            pa.array([share for _, share in pairs], pa.float64()),
                        ],
                        names=["doc_id", "item_id", "containment"],
                    )

        part = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.lower("text").alias("text")).mapInArrow(
            search, "doc_id bigint, item_id bigint, containment double"
        )
        found = part if found is None else found.unionAll(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.

    Rows are judged by their own text, also those without a doc_id or with one
    that other texts have too."""
    key = F.xxhash64("doc_id", "text")
    found = find_benchmark_items(docs.select(key.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("key")).distinct()
    rows = docs.select(key.alias("key"), F.struct(*docs.columns).alias("row"))
    return rows.join(found, "key", "left_anti").select("row.*")
