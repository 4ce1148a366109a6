"""Byte-level BPE encoding and decoding with a local rank file.

Long texts are cut where every token split would cut them anyway, so a text
of any length is encoded piece by piece with the same ids as in one go.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECE_CHARS = 1 << 16
#: A plain space after a letter or digit always starts a new match.
_SAFE_CUT = regex.compile(r"(?<=[\p{L}\p{N}])(?= )")
#: The same pattern with white space as Unicode has it, for the ``regex`` module.
_SPLIT = regex.compile(SPLIT_PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))


class ByteBpe:
    """An encoder over the ranks in ``rank_data``, the bytes of a rank file
    with one base64 token and its rank on each line."""

    def __init__(self, rank_data: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_data.splitlines())}
        self._texts = tiktoken.Encoding("texts", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._matches = tiktoken.Encoding("matches", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> Iterator[list[int]]:
        """The ids of ``text`` in order, in lists of bounded length unless a
        single match of the split pattern is longer."""
        at = 0
        while at < len(text):
            if len(text) - at <= PIECE_CHARS:
                cut = len(text)
            else:
                found = _SAFE_CUT.search(text, at + PIECE_CHARS // 2, at + PIECE_CHARS)
                cut = found.start() if found else None
            if cut is not None:
                yield self._texts.encode_ordinary(text[at:cut])
                at = cut
                continue
            # No safe cut nearby: take single matches until one ends past this piece.
            end = at + PIECE_CHARS
            for match in _SPLIT.finditer(text, at):
                yield self._matches.encode_ordinary(match.group())
                at = match.end()
                if at >= end:
                    break

    def decode(self, ids: list[int]) -> bytes:
        """The raw bytes behind ``ids``; they need not be whole characters."""
        return self._texts.decode_bytes(ids)


def _spark_batches(docs: DataFrame, columns: list, rank_path: str, make, schema: str) -> DataFrame:
    with open(rank_path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(ranks.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                yield make(bpe, batch.slice(at, 256))

    return docs.select(*columns).mapInArrow(run, schema)


def encode_documents(docs: DataFrame, rank_path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of ``text`` in a new array column ``ids``.

    A null text encodes as an empty one.  A column already named ``ids`` is
    replaced.  All other columns and all rows stay, repeated ones too.
    """
    kept = [c for c in docs.columns if c != ids]
    schema = docs.select(*kept).schema.add(ids, ArrayType(IntegerType()))

    def make(bpe: ByteBpe, batch: pa.RecordBatch) -> pa.RecordBatch:
        none = np.zeros(0, np.int32)
        encoded = [
            np.concatenate([none, *(np.asarray(part, np.int32) for part in bpe.encode(t or ""))])
            for t in batch.column(kept.index(text)).to_pylist()
        ]
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(encoded, pa.list_(pa.int32()))], [*kept, ids])

    return _spark_batches(docs, kept, rank_path, make, schema)


def token_digests(docs: DataFrame, rank_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, decode its ids again, and return per row the key,
    the number of ids and the SHA-256 of the ids (little-endian unsigned
    32-bit) and of the decoded bytes.

    Nulls count as empty texts.  Ids are hashed as they come, so a very long
    text never has all its ids in memory.
    """

    def make(bpe: ByteBpe, batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, id_hashes, byte_hashes = [], [], []
        for value in batch.column(1).to_pylist():
            n, of_ids, of_bytes = 0, hashlib.sha256(), hashlib.sha256()
            for part in bpe.encode(value or ""):
                n += len(part)
                of_ids.update(np.asarray(part, "<u4").tobytes())
                of_bytes.update(bpe.decode(part))
            counts.append(n)
            id_hashes.append(of_ids.hexdigest())
            byte_hashes.append(of_bytes.hexdigest())
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()), pa.array(id_hashes), pa.array(byte_hashes)],
            [key, "n_tokens", "ids_sha256", "decoded_sha256"],
        )

    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return _spark_batches(docs, [key, text], rank_path, make, schema)
