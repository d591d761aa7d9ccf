"""Remove passages that documents repeat, wherever they begin.

Every 100-byte string that starts at two places is a repeat. Instead of whole
suffixes only their first 100 bytes are told apart, by radix passes from the
most significant digit on; places that are equal to the last digit are the
repeated strings. Neighbouring places have most of their bytes in common, so a
run of them goes through a pass as one row:

1. The first digit of a place is one 32-byte string inside its 100 bytes, that
   with the least hash. The places that share one are a run.
2. Runs with equal digits are compared by the whole stretch they cover. Copies
   are equal here, and all places of a later copy are repeats.
3. Where stretches differ, which is where repeated passages begin and end, runs
   are cut into shorter ones, whose digit is all that their places share. This
   goes on down to single places, whose digit is the 100 bytes.

After each pass only places go on whose digit has several stretches. The texts
are read again rather than kept, with a filter of fixed size for those digits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.llm.filters import bit_filter, passes
from candela.llm.hashing import Substrings, mix, text_chunks
from candela.llm.staging import stage, text_session

REPEAT_BYTES = 100
DIGIT_BYTES = 32
_DIGITS = REPEAT_BYTES - DIGIT_BYTES + 1
_CHUNK_BYTES = 1 << 18

#: Places that a task compares with each other before it passes them on.
HELD_PLACES = 1 << 18

#: Lengths of runs in the passes after the second.
RUN_LENGTHS = (8, 1)

PLACES = "digit bigint, rest bigint, doc_id bigint, place bigint, n bigint, repeated boolean"
_COLUMNS = ("digit", "rest", "doc_id", "place", "n", "repeated")

#: A place is 24 bits of its text's hash, for texts that share a doc_id, and
#: 32 bits of position.
_POSITION = (1 << 32) - 1


class Runs:
    """The runs of places in a chunk of texts that share their first digit."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.hashes = Substrings(data)
        none = np.zeros(0, np.int64)
        #: First digit, first place, number of places and text of each run,
        #: and where the first digit stands.
        self.digit, self.start, self.n, self.text, self.anchor = none.astype(np.uint64), none, none, none, none
        if len(data) < REPEAT_BYTES:
            return
        digits = mix(self.hashes.all_of_length(DIGIT_BYTES))
        # The position in the low half breaks ties in favour of the first.
        low = np.uint64(0xFFFFFFFF)
        least = (digits & ~low) | np.arange(len(digits), dtype=np.uint64)
        width = 1
        while width * 2 <= _DIGITS:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[:len(least) - (_DIGITS - width)], least[_DIGITS - width:])
        change = np.zeros(len(data) + 1, np.int8)
        long = np.diff(offsets) >= REPEAT_BYTES
        change[offsets[:-1][long]] += 1
        change[offsets[1:][long] - REPEAT_BYTES + 1] -= 1
        places = np.flatnonzero(np.cumsum(change[:len(least)], dtype=np.int8))
        if not len(places):
            return
        chosen = (least[places] & low).astype(np.int64)
        first = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
        self.start = places[first]
        self.n = np.diff(np.append(first, len(places)))
        self.digit = digits[chosen[first]]
        self.text = np.searchsorted(offsets, self.start, "right") - 1
        self.anchor = chosen[first]

    def keep(self, which: np.ndarray) -> None:
        for name in ("digit", "start", "n", "text", "anchor"):
            setattr(self, name, getattr(self, name)[which])

    def stretches(self) -> np.ndarray:
        """Hash of all that a run's places cover, and of where it begins."""
        h = self.hashes.hashes(self.start, self.start + self.n + REPEAT_BYTES - 1)
        return mix(mix(h) + ((self.anchor - self.start).astype(np.uint64) << np.uint64(20)) + self.n.astype(np.uint64))

    def cut(self, length: int) -> None:
        """Cut runs at multiples of length before their first digit, so that
        equal places fall into like runs, and take what all places between
        two such cuts share as the new digit."""
        far, near = self.anchor - self.start, self.anchor - self.start - self.n + 1
        count = far // length - near // length + 1
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        far, near, anchor = (np.repeat(x, count) for x in (far, near, self.anchor))
        low = (far // length - nth) * length
        far, near = np.minimum(far, low + length - 1), np.maximum(near, low)
        shared = self.hashes.hashes(anchor - low, anchor - low - length + 1 + REPEAT_BYTES)
        self.digit = mix(mix(shared) + low.astype(np.uint64) * np.uint64(2 * REPEAT_BYTES) + np.uint64(length))
        self.start, self.n, self.text, self.anchor = anchor - far, far - near + 1, np.repeat(self.text, count), anchor


def _later(table: dict[str, np.ndarray]) -> np.ndarray:
    """Order places by digits, document and position; True for those
    with an equal at an earlier one of these places."""
    if not len(table["digit"]):
        return np.zeros(0, bool)
    order = np.lexsort([table[c] for c in ("place", "doc_id", "rest", "digit")])
    for c in table:
        table[c] = table[c][order]
    same = (table["digit"][1:] == table["digit"][:-1]) & (table["rest"][1:] == table["rest"][:-1])
    group = np.cumsum(np.append(True, ~same)) - 1
    first = np.flatnonzero(np.append(True, ~same))[group]
    return np.any([table[c] != table[c][first] for c in ("doc_id", "place")], axis=0)


def _settled(parts: Iterator[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Places by column, HELD_PLACES or a few more at a time, each marked if
    it repeats an earlier one of the same lot."""
    held, n = [], 0
    for part in parts:
        held.append(part)
        n += len(part[0])
        if n >= HELD_PLACES:
            yield _lot(held)
            held, n = [], 0
    if held:
        yield _lot(held)


def _lot(parts: list[list[np.ndarray]]) -> pa.RecordBatch:
    table = dict(zip(_COLUMNS, map(np.concatenate, zip(*parts))))
    later = _later(table)
    # What repeats is settled: only its extent goes on, in few long runs.
    doc_id, place, n = (table[c][later] for c in ("doc_id", "place", "n"))
    order = np.lexsort([place, doc_id])
    doc_id, place, n = doc_id[order], place[order], n[order]
    if len(place):
        first = np.flatnonzero(np.append(True, (doc_id[1:] != doc_id[:-1]) | (place[1:] != (place + n)[:-1])))
        doc_id, place, n = doc_id[first], place[first], np.add.reduceat(n, first)
    own = mix(mix(doc_id.view(np.uint64)) + place.view(np.uint64))  # so that they don't meet in a group
    columns = [np.concatenate([table[c][~later], extra]) for c, extra in zip(_COLUMNS, (own, own, doc_id, place, n))]
    repeated = np.arange(len(columns[0])) >= (~later).sum()
    return pa.RecordBatch.from_arrays([*(pa.array(c.view(np.int64)) for c in columns), pa.array(repeated)], names=list(_COLUMNS))


def _identity() -> list[Column]:
    """doc_id and text_key of a row; those without a doc_id come last."""
    key = F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 40)
    return [F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1)).alias("doc_id"), key.alias("text_key")]


def _first_pass(texts: DataFrame) -> DataFrame:
    """First digits that stand at several places."""

    def digits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [Runs(data, offsets).digit for _, data, offsets in text_chunks(batch.column(0), _CHUNK_BYTES)]
            unique, counts = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
            twice = np.concatenate([unique, unique[counts > 1]])
            yield pa.RecordBatch.from_arrays([pa.array(twice.view(np.int64))], names=["digit"])

    return texts.select("text").mapInArrow(digits, "digit bigint").groupBy("digit").count().where("count > 1")


def _next_pass(texts: DataFrame, wanted: list) -> DataFrame:
    """Runs by digit and stretch after len(wanted) passes: first_id and
    first_place of the first, and repeats, all others.

    Tasks have settled their own lots, so even a very common stretch comes
    into its group once for each lot only."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
        for batch in batches:
            ids, keys = (batch.column(i).to_numpy() for i in (0, 1))
            for at, data, offsets in text_chunks(batch.column(2), _CHUNK_BYTES):
                found = Runs(data, offsets)
                found.keep(passes(wanted[0].value, found.digit))
                for length, (digits, firsts) in zip(RUN_LENGTHS, (w.value for w in wanted[1:])):
                    found.keep(passes(digits, found.digit))
                    place = (keys[at + found.text] << 32) + found.start - offsets[found.text]
                    found.keep(passes(firsts, found.stretches() ^ (ids[at + found.text] ^ place).view(np.uint64)))
                    found.cut(length)
                place = (keys[at + found.text] << 32) + found.start - offsets[found.text]
                yield [found.digit, found.stretches(), ids[at + found.text], place, found.n]

    places = texts.mapInArrow(lambda batches: _settled(runs(batches)), PLACES)
    equal = places.groupBy("digit", "rest", "repeated").agg(F.sort_array(F.collect_set(F.struct("doc_id", "place", "n"))).alias("places"))
    first = F.when(~F.col("repeated"), F.col("places")[0])
    return equal.select(
        F.when(~F.col("repeated"), F.col("digit")).alias("digit"),
        "rest",
        first.doc_id.alias("first_id"),
        first.place.alias("first_place"),
        F.when(F.col("repeated"), F.col("places")).when(F.size("places") > 1, F.slice("places", 2, F.size("places"))).alias("repeats"),
    )


def _still_open(runs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Filters for the digits that have several stretches, and for the first
    run of each stretch: the others are repeats already."""
    found = runs.where("digit is not null")
    several = found.groupBy("digit").agg(F.min("rest").alias("a"), F.max("rest").alias("b")).where("a <> b")
    firsts = found.select(F.col("rest").bitwiseXOR(F.col("first_id").bitwiseXOR(F.col("first_place"))).alias("first"))
    return bit_filter(several, "digit"), bit_filter(firsts, "first")


def _cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """Bytes that are left of each text, and the number and runs of those
    removed."""
    rows = []
    for text, found in zip(texts, ranges):
        data = text.as_py().encode()
        found = found.as_py() or []
        gone = np.zeros(len(data) + 1, np.int32)
        starts = np.array([r["start"] for r in found], np.int64)
        np.add.at(gone, starts, 1)
        np.add.at(gone, starts + np.array([r["n"] for r in found], np.int64) + REPEAT_BYTES - 1, -1)
        gone = np.cumsum(gone)[:-1] > 0
        left = np.frombuffer(data, np.uint8)[~gone].tobytes()
        rows.append({
            "kept": left, "n_bytes": len(data), "n_removed": int(gone.sum()),
            "n_spans": int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()),
        })
    return pa.array(rows, pa.struct([("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Add kept (binary), n_bytes, n_removed and n_spans to each row of docs.

    Texts are UTF-8 bytes, null as empty. A byte goes if a 100-byte string over
    it also starts earlier: in a smaller doc_id, or before it in the same text.
    Strings are judged on the input, so overlaps count, and never cross texts.
    kept has the bytes left, n_spans counts the runs removed. Rows that repeat
    both doc_id and text count as one; other texts under one doc_id are ordered
    by hash, rows without a doc_id come last. Columns of docs with the added
    names are replaced.
    """
    spark = text_session(docs)
    texts = docs.select(*_identity(), F.coalesce("text", F.lit("")).alias("text"))
    wanted, found = [spark.sparkContext.broadcast(bit_filter(_first_pass(texts), "digit"))], []
    for length in (None, *RUN_LENGTHS):
        found.append(stage(_next_pass(texts, list(wanted)), "repeated-runs"))
        if length != RUN_LENGTHS[-1]:
            wanted.append(spark.sparkContext.broadcast(_still_open(found[-1])))
    for filters in wanted:  # what they were for is written
        filters.unpersist()
    repeats = reduce(DataFrame.unionAll, (f.select(F.explode("repeats").alias("r")) for f in found))
    ranges = repeats.groupBy("r.doc_id", F.shiftright("r.place", 32).alias("text_key")).agg(
        F.collect_list(F.struct(F.col("r.place").bitwiseAND(F.lit(_POSITION)).alias("start"), "r.n")).alias("ranges")
    )
    row = docs.select(F.struct(*docs.columns).alias("row"), *_identity())
    cut = F.arrow_udf(_cut, "struct<kept: binary, n_bytes: bigint, n_removed: bigint, n_spans: bigint>")
    own = [F.col(f"row.{c}") for c in docs.columns if c not in ("kept", "n_bytes", "n_removed", "n_spans")]
    return row.join(ranges, ["doc_id", "text_key"], "left").select("row", cut(F.coalesce("row.text", F.lit("")), "ranges").alias("cut")).select(*own, "cut.*")


def _readable(kept: pa.Array) -> pa.Array:
    return pa.array([k.as_py().decode(errors="ignore") for k in kept], pa.string())


def drop_repeats(docs: DataFrame) -> DataFrame:
    """docs with the repeated passages taken out of text. A character that a
    passage's edge cuts through goes too; documents that are repeats from end
    to end are dropped."""
    cut = remove_repeats(docs).where("n_removed = 0 or n_removed < n_bytes")
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.arrow_udf(_readable, "string")("kept"))
    return cut.withColumn("text", text).select(*docs.columns)
