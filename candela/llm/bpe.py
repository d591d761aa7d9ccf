"""Byte-level BPE with a tiktoken rank file: text to token ids and back.

Ids travel as binary columns of little-endian unsigned 32-bit integers, a
quarter of the size of Spark arrays of longs and ready for numpy.frombuffer.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Splits a text before merging: contractions, words, numbers, punctuation
#: with one leading space each, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Long texts are encoded in pieces of about this many characters.
PIECE_CHARS = 1 << 17

# No match of the split pattern spans a visible character followed by white
# space, and none looks further ahead than there: cuts there change no token.
_SAFE_CUT = re.compile(r"(?<=[!-~])(?=[ \n])")


@lru_cache(maxsize=4)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content; built once in each process."""
    pairs = (line.split() for line in ranks.splitlines() if line.strip())
    return tiktoken.Encoding(
        "ranks",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
        special_tokens={},
    )


def text_pieces(text: str, size: int = PIECE_CHARS) -> list[str]:
    """Cut a long text at safe places, each at or after a multiple of size."""
    pieces, at = [], 0
    while len(text) - at > size and (cut := _SAFE_CUT.search(text, at + size)):
        pieces.append(text[at:cut.start()])
        at = cut.start()
    return [*pieces, text[at:]]


def encode_text(bpe: tiktoken.Encoding, text: str | None) -> bytes:
    """Ids of a whole text, as the library gives them for it in one piece."""
    return b"".join(np.asarray(bpe.encode_ordinary(piece), "<u4").tobytes() for piece in text_pieces(text or ""))


class Tokenizer:
    """Encode and decode columns by one rank file.

    The file is read once, on Spark's driver, and its content (about 1 MB)
    broadcast, so executors need no copy of it.
    """

    def __init__(self, spark: SparkSession, rank_file: str) -> None:
        with open(rank_file, "rb") as f:
            self.ranks = spark.sparkContext.broadcast(f.read())

    def encode(self, text: Column) -> Column:
        """Ids of each whole text; special-token strings are ordinary text. A
        null or empty text has no ids."""
        ranks = self.ranks

        @F.arrow_udf("binary")
        def encode_batch(texts: pa.Array) -> pa.Array:
            bpe = encoding(ranks.value)
            return pa.array([encode_text(bpe, t.as_py()) for t in texts], pa.binary())

        return encode_batch(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that the ids stand for; empty for null. They need not be
        valid UTF-8 when a text was cut between ids."""
        ranks = self.ranks

        @F.arrow_udf("binary")
        def decode_batch(rows: pa.Array) -> pa.Array:
            bpe = encoding(ranks.value)
            return pa.array([bpe.decode_bytes(np.frombuffer(r.as_py() or b"", "<u4").tolist()) for r in rows], pa.binary())

        return decode_batch(ids)
