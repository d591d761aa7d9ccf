"""Spelling variants: which words of a corpus are one edit away from a much
more frequent word.

One inserted, deleted or replaced letter changes the vector of a word's letter
counts by two at most, in L1 distance. So k-d trees over these vectors find the
candidates: words are compared within their length and with the next longer
one, boxes out of reach are skipped, and the order of the letters decides.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.staging import stage, text_session

#: A to Z and the letters from U+00C0 to U+00FF, in UTF-8.
WORD_BYTES = rb"(?:[A-Za-z]|\xC3[\x80-\xBF])+"

#: Distinct words that a task counts before it passes the counts on.
HELD_WORDS = 1 << 19

#: Code points of the words that make up one box of the distributed tree, and
#: words in a box of the trees that its tasks build.
BOX_CODE_POINTS = 400_000
LEAF_WORDS = 16

#: Words that place the cuts of the distributed tree, per box, and altogether.
#: Fewer of them make its boxes less even; every word is compared all the same.
CUT_WORDS = 64
MOST_CUT_WORDS = 500_000

#: Pairs of words whose letter counts are compared at once.
PAIRS_AT_ONCE = 1 << 22


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """word and n: how often each word stands in the texts. Words are runs of
    Latin letters, with A-Z in lower case; null texts have none."""
    import re

    pattern = re.compile(WORD_BYTES)

    def rows(counts: Counter) -> pa.RecordBatch:
        words = pa.array(list(counts), pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for value in batch.column(0).cast(pa.large_binary()):
                counts.update(pattern.findall((value.as_py() or b"").lower()))
                if len(counts) >= HELD_WORDS:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    text_session(docs)
    return docs.select(F.col(text).cast("string")).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def letter_codes(points: np.ndarray) -> np.ndarray:
    """Letter counts of words of one length, given as rows of code points.

    A count is 0, 1 or 'more', written as 00, 01 or 11, for 26 letters and six
    classes of others: 64 bits, whose Hamming distance is the L1 distance of
    the counts so cut off. It is never larger than that of the full counts."""
    dimension = np.where((points >= 97) & (points <= 122), points - 97, 26 + points % 6).astype(np.uint64)
    once, twice = np.zeros(len(points), np.uint64), np.zeros(len(points), np.uint64)
    for column in dimension.T:
        bit = np.uint64(1) << (np.uint64(2) * column)
        twice |= once & bit
        once |= bit
    return once | (twice << np.uint64(1))


@dataclass
class LetterTree:
    """A k-d tree whose nodes ask for one bit of the letter codes: whether a
    word has a certain letter once, or more often. Leaves are numbered."""

    bits: list[int] = field(default_factory=list)
    below: list[tuple[int, int]] = field(default_factory=list)
    n_leaves: int = 0

    def grow(self, codes: np.ndarray, leaf_words: int) -> int:
        """Add a subtree for the codes and return its node."""
        node = len(self.bits)
        self.bits.append(-1)
        self.below.append((self.n_leaves, 0))
        if len(codes) > leaf_words:
            set_bits = np.unpackbits(codes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
            bit = int(np.abs(2 * set_bits - len(codes)).argmin())
            if 0 < set_bits[bit] < len(codes):
                high = (codes >> np.uint64(bit) & np.uint64(1)).astype(bool)
                self.bits[node] = bit
                self.below[node] = (self.grow(codes[~high], leaf_words), self.grow(codes[high], leaf_words))
                return node
        self.n_leaves += 1
        return node

    def reach(self, codes: np.ndarray, more: int, fewer: int) -> Iterator[tuple[int, np.ndarray]]:
        """Leaves with the indices of the codes that may have a neighbour in
        them: one with at most that many more letters, and fewer, than theirs."""
        everyone = np.arange(len(codes))
        stack = [(0, everyone, np.full(len(codes), more, np.int8), np.full(len(codes), fewer, np.int8))]
        while stack:
            node, who, more_left, fewer_left = stack.pop()
            if not len(who):
                continue
            if self.bits[node] < 0:
                yield self.below[node][0], who
                continue
            high = (codes[who] >> np.uint64(self.bits[node]) & np.uint64(1)).astype(np.int8)
            low_side, high_side = self.below[node]
            fewer_then, more_then = fewer_left - high, more_left - (1 - high)
            to_low, to_high = fewer_then >= 0, more_then >= 0
            stack.append((low_side, who[to_low], more_left[to_low], fewer_then[to_low]))
            stack.append((high_side, who[to_high], more_then[to_high], fewer_left[to_high]))


def _points(words: pa.Array, length: int) -> np.ndarray:
    """Code points of words of one length, a row per word."""
    return np.array(words.to_pylist(), f"<U{length}").view(np.uint32).reshape(-1, length)


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows of code points differ by one replacement or, if those of b
    are longer by one, by one insertion."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    same = a == b[:, :-1]
    head = np.where(same.all(1), a.shape[1], same.argmin(1))
    same = a[:, ::-1] == b[:, :0:-1]
    tail = np.where(same.all(1), a.shape[1], same.argmin(1))
    return head + tail >= a.shape[1]


def near_words(members: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of all pairs (member, other) that are one edit apart. Both are
    rows of code points; the others have the members' length or one more."""
    none = np.zeros(0, np.int64)
    if not len(members) or not len(others):
        return none, none
    codes, other_codes = letter_codes(members), letter_codes(others)
    tree = LetterTree()
    tree.grow(codes, LEAF_WORDS)
    home = dict(tree.reach(codes, 0, 0))
    equal_length = members.shape[1] == others.shape[1]
    found = []
    for leaf, reaching in tree.reach(other_codes, int(equal_length), 1):
        inside = home[leaf]
        step = max(1, PAIRS_AT_ONCE // len(inside))
        for start in range(0, len(reaching), step):
            some = reaching[start:start + step]
            apart = np.bitwise_count(codes[inside][:, None] ^ other_codes[some][None, :])
            i, j = np.nonzero(apart <= (2 if equal_length else 1))
            i, j = inside[i], some[j]
            right = one_edit_apart(members[i], others[j])
            found.append((i[right], j[right]))
    return tuple(np.concatenate(side) for side in zip(*found)) if found else (none, none)


def _best(words: pa.Array, n: np.ndarray, of: np.ndarray, near: np.ndarray) -> pa.Table:
    """Per word: its near words' number, and the most frequent of them."""
    rank = np.empty(len(words), np.int64)
    rank[pc.array_sort_indices(words).to_numpy()] = np.arange(len(words))
    order = np.lexsort((rank[near], -n[near], of))
    of, near = of[order], near[order]
    _, first, count = np.unique(of, return_index=True, return_counts=True)
    return pa.table({"word": words.take(pa.array(of[first])), "n_near": pa.array(count, pa.int64()),
                     "near_n": n[near[first]], "near": words.take(pa.array(near[first]))})


def _compare_box(box: pa.Table) -> pa.Table:
    """The near words of one box: its members are those of the box's length
    that lie in it, the others those that reach into it."""
    box = box.combine_chunks()
    length, role = box["length"][0].as_py(), box["role"].to_numpy()
    words, n = box["word"].combine_chunks(), box["n"].to_numpy()
    members = np.flatnonzero(role == 0)
    points = _points(words.take(pa.array(members)), length)
    of, near = [], []
    for other_role, other_length in ((1, length), (2, length + 1)):
        others = np.flatnonzero(role == other_role)
        i, j = near_words(points, _points(words.take(pa.array(others)), other_length))
        of.append(members[i])
        near.append(others[j])
        if other_length > length:  # Words of equal length meet from both sides.
            of.append(others[j])
            near.append(members[i])
    return _best(words, n, np.concatenate(of), np.concatenate(near))


def _trees(words: DataFrame) -> dict[int, LetterTree]:
    """A tree for every length that has more words than a box takes. Its cuts
    are placed by a sample of the words, chosen by their hashes."""
    sizes = {r.length: r.n for r in words.groupBy("length").agg(F.count("*").alias("n")).collect()}
    boxes = {length: n * length / BOX_CODE_POINTS for length, n in sizes.items()}
    boxes = {length: b for length, b in boxes.items() if b > 1}
    if not boxes:
        return {}
    per_box = min(CUT_WORDS, MOST_CUT_WORDS / sum(boxes.values()))
    share = F.lit(0.0)
    for length, b in boxes.items():
        share = F.when(F.col("length") == length, per_box * b / sizes[length]).otherwise(share)
    chosen = words.where(F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < share * (1 << 30)).select("length", "word").toArrow()
    trees = {}
    for length in boxes:
        sample = chosen.filter(pc.equal(chosen["length"], length))["word"].combine_chunks()
        trees[length] = LetterTree()
        trees[length].grow(letter_codes(_points(sample, length)), math.ceil(per_box))
    return trees


def _send_to_boxes(words: DataFrame, trees: dict[int, LetterTree]) -> DataFrame:
    """Every word as a member (role 0) of the box that it lies in, and in the
    boxes within its reach: of its own length (1) and of the next shorter (2)."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            for length in np.unique(lengths).tolist():
                rows = batch.take(pa.array(np.flatnonzero(lengths == length)))
                codes = letter_codes(_points(rows.column("word"), length))
                for role, box_length, more, fewer in ((0, length, 0, 0), (1, length, 1, 1), (2, length - 1, 0, 1)):
                    tree = trees.get(box_length)
                    for leaf, who in tree.reach(codes, more, fewer) if tree else [(0, np.arange(len(codes)))]:
                        sent = rows.take(pa.array(who))
                        constant = [pa.array(np.full(len(who), v, np.int32)) for v in (box_length, leaf, role)]
                        yield pa.RecordBatch.from_arrays([*constant, sent.column("word"), sent.column("n")], names=["length", "box", "role", "word", "n"])

    return words.select("length", "word", "n").mapInArrow(send, "length int, box int, role int, word string, n bigint")


def spelling_variants(docs: DataFrame, text: str = "text", least_length: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """word, form, root, n, n_near and form_n of every word of the texts that
    has least_length letters and stands in them least_count times or more.

    n_near counts the other such words that one inserted, deleted or replaced
    letter makes of it. form is the most frequent of these (of equally frequent
    ones, the first in code-point order) if it is at least times as frequent as
    the word; else it is null, and so is form_n, its frequency. root is where
    the forms lead, from one to the next: the word itself if it has none.

    Null and empty texts have no words, repeated rows count each time, and
    columns other than the text are ignored. times is 2 or more.
    """
    if times < 2:
        raise ValueError("a form must be at least twice as frequent as its word")
    words = count_words(docs, text).where(F.col("n") >= least_count).withColumn("length", F.char_length("word"))
    words = stage(words.where(F.col("length") >= least_length), "words")
    boxes = _send_to_boxes(words, _trees(words)).groupBy("length", "box")
    near = boxes.applyInArrow(_compare_box, "word string, n_near bigint, near_n bigint, near string")
    near = near.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    )
    has_form = -F.col("best.n") >= times * F.col("n")
    known = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(has_form, F.col("best.word")).alias("form"), F.when(has_form, -F.col("best.n")).alias("form_n"),
    )
    known = stage(known, "near-words")
    # Each form is at least twice as frequent as the one before, so there are
    # at most 63 steps to a root, and every pass doubles the steps taken.
    steps = known.where("form is not null").select("word", F.col("form").alias("root"))
    longest = math.log2(max(2, known.agg(F.max("n")).first()[0] or 0))
    for _ in range(math.ceil(math.log2(longest + 1))):
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stage(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return known.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
