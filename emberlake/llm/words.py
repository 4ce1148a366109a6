"""Words of Arrow text columns as 64-bit hashes, computed with numpy.

Texts are read as UTF-8 bytes.  A word is a longest run of bytes that the
chosen :class:`Alphabet` does not call separators; only ASCII bytes can be
separators, so no character is ever cut.  Equal words have equal hashes in
every process, which makes the hashes usable as join keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_CHUNK = 1 << 20
_powers: dict[str, np.ndarray] = {}


@dataclass(frozen=True)
class Alphabet:
    """``fold`` maps each byte before hashing; ``gap`` marks separators."""

    fold: np.ndarray
    gap: np.ndarray


def _alphabet(separators: list[int], lower: bool) -> Alphabet:
    fold = np.arange(256, dtype=np.uint8)
    if lower:
        fold[65:91] += 32
    gap = np.zeros(256, dtype=bool)
    gap[separators] = True
    return Alphabet(fold, gap[fold])


_SPACES = [9, 10, 11, 12, 13, 32]
PLAIN = _alphabet(_SPACES, lower=False)
LOWER = _alphabet(_SPACES, lower=True)
ALNUM = _alphabet([b for b in range(128) if not (48 <= b <= 57 or 97 <= b <= 122)], lower=True)


#: Words within pieces of a sentence: punctuation and line ends separate too.
PIECES = _alphabet([*_SPACES, *b".,;:!?"], lower=True)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


@dataclass
class Words:
    """All words of a column in order: hash, byte range, and where each text's words begin."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """The text number of every word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def places(self) -> np.ndarray:
        """The position of every word in its own text."""
        return np.arange(len(self.hashes)) - np.repeat(self.offsets[:-1], self.counts())


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and each text's bounds; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8)[bounds[0] : bounds[-1]] if body else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


def words_of(texts: pa.Array | pa.ChunkedArray, alphabet: Alphabet = PLAIN) -> Words:
    """Split and hash every word.  Works through the bytes in pieces of about
    one megabyte, so its memory does not follow the length of a text."""
    data, bounds = text_bytes(texts)
    starts, ends, hashes = [], [], []
    at = 0
    while at < len(data):
        to = min(at + _CHUNK, len(data))
        while to < len(data):  # end the piece at a separator or at the end of a text
            gaps = np.flatnonzero(alphabet.gap[data[at:to]])
            last = bounds[np.searchsorted(bounds, to, "right") - 1]
            cut = max(at + int(gaps[-1]) + 1 if len(gaps) else at, int(last))
            if cut > at:
                to = cut
                break
            to = min(to + (to - at), len(data))
        piece = data[at:to]
        inside = ~alphabet.gap[piece]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        firsts = bounds[np.searchsorted(bounds, at) : np.searchsorted(bounds, to)] - at
        begins[firsts] = inside[firsts]
        s = np.flatnonzero(begins)
        if len(s):
            stops = ~inside
            stops[firsts] = True
            stops = np.append(np.flatnonzero(stops), len(piece))
            e = stops[np.searchsorted(stops, s, "right")]
            up, down = _power_tables(len(piece))
            terms = (alphabet.fold[piece].astype(np.uint64) + np.uint64(1)) * up[: len(piece)]
            terms[~inside] = 0
            h = np.add.reduceat(terms, s) * down[s]
            starts.append(s + at)
            ends.append(e + at)
            hashes.append(mix(h + (e - s).astype(np.uint64)))
        at = to
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    starts, ends = join(starts, np.int64), join(ends, np.int64)
    return Words(data, starts, ends, join(hashes, np.uint64), np.searchsorted(starts, bounds))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each ``width`` consecutive values; shorter than the input by width - 1."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    out, have, power = None, 0, hashes  # ``power`` covers ``size`` values from each place
    size = 1
    while True:
        if width & size:
            n = len(hashes) - width + 1
            part = power[have : have + n] * np.uint64(pow(_BASE, have, 1 << 64))
            out = part if out is None else out + part
            have += size
            if have == width:
                return mix(out)
        power = power[:-size] + power[size:] * np.uint64(pow(_BASE, size, 1 << 64))
        size *= 2


def whole_windows(words: Words, width: int) -> np.ndarray:
    """The places in ``words`` where a window of ``width`` words stays within one text."""
    n = max(0, len(words.hashes) - width + 1)
    left = np.repeat(words.offsets[1:], words.counts())[:n] - np.arange(n)
    return np.flatnonzero(left >= width)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, as many as its length says."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def small_slices(batch: pa.RecordBatch, column: int, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each slice has about ``most_bytes`` of text at most, or one row."""
    _, bounds = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most_bytes, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to
