"""Which tokens of two tokenizers cover the same bytes, and how firmly.

Both tokenizers cut a text's bytes into tokens.  Where tokens of both end at
the same byte, everything before is settled; the tokens between two such
places form a group.  Every token points to the last token of the other
tokenizer that it overlaps, and doubling these pointers leads each token to the
end of its group in a few vectorised steps.  Pairs of ids that share a group
are linked; the number of documents that hold a link tells how usual it is.

Texts repeat their words, and neither tokenizer joins characters across the
space before a word.  So a slice of texts is cut there, and each distinct word
is tokenized and aligned once.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, functions as F

from emberlake.llm.byte_bpe import SPLIT_PATTERN
from emberlake.llm.storage import stored
from emberlake.llm.words import small_slices, spread, text_bytes

SLICE_BYTES = 12 << 20
#: How many words are tokenized at once.
ENCODED_WORDS = 1 << 15
#: How much text is looked at at once; all of a slice's texts share their distinct words.
PART_BYTES = 2 << 20
#: How many words' groups are written out at once.
DIGEST_WORDS = 1 << 20
COLUMNS = ["n_a", "n_b", "n_groups", "n_links"]


def _table(entries: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ids in a row, and where each id's begin."""
    return np.frombuffer(b"".join(entries), np.uint8), np.cumsum([0, *map(len, entries)])


class TokenizerPair:
    """A byte-level BPE tokenizer (A) and a SentencePiece model (B) that puts a space before a text."""

    def __init__(self, rank_data: bytes, pieces: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_data.splitlines())}
        self._a = tiktoken.Encoding("texts", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        entries = {rank: token for token, rank in ranks.items()}
        self.a_bytes = _table([entries.get(k, b"") for k in range(max(entries) + 1)])
        piece = lambda k: bytes([int(self._b.id_to_piece(k)[1:-1], 16)]) if self._b.is_byte(k) else self._b.id_to_piece(k).replace("▁", " ").encode()
        self.b_bytes = _table([piece(k) for k in range(len(self._b))])

    def encode(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids that A and then B give to words that start with a space, which
        B adds itself: all ids in a row, and their number per word."""
        found = [], []
        for at in range(0, len(words), ENCODED_WORDS):
            part = words[at : at + ENCODED_WORDS].cast(pa.string()).to_pylist()
            found[0].append(_flat([self._a.encode_ordinary(w) for w in part]))
            found[1].append(_flat(self._b.encode([w[1:] for w in part], num_threads=1)))
        for parts in found:
            yield tuple(np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*parts) if parts else ([], [])))


def word_cuts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where to cut the texts in ``data``: at their starts, and at each space
    behind an ASCII character or Latin, Greek, Cyrillic or Hebrew letter that
    is no white space.  A space at the end of a text stays where it is."""
    before, earlier = np.append(np.uint8(0), data[:-1]), np.append(np.zeros(2, np.uint8), data[:-2])[: len(data)]
    solid = ((before > 32) & (before < 127)) | ((before > 127) & (earlier >= 0xC3) & (earlier < 0xE0))
    cut = (data == 32) & solid
    cut[bounds[1:] - 1] = False
    cut[bounds[:-1]] = True
    return np.flatnonzero(cut)


def group_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every token of A and of B the B token that ends its group, by pointer jumping."""
    n = len(a_ends)
    to_b, to_a = np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)
    last = a_ends[to_a] == b_ends if n else np.zeros(0, bool)
    step = np.append(n + to_b, np.where(last, n + np.arange(len(b_ends)), to_a))
    while True:
        further = step[step]
        if np.array_equal(further, step):
            return step[:n] - n, step[n:] - n
        step = further


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    counts = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int64, int(counts.sum())), counts


def _same_bytes(ids: np.ndarray, counts: np.ndarray, table: tuple, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's length, and which words their tokens' bytes give back."""
    lengths = np.diff(table[1])[ids]
    made = np.bincount(np.repeat(np.arange(len(counts)), counts), weights=lengths, minlength=len(counts)).astype(np.int64)
    right = made == sizes
    use = np.repeat(right, counts)
    found = table[0][spread(table[1][ids[use]], lengths[use])]
    owner = np.repeat(np.flatnonzero(right), sizes[right])
    wrong = found != data[np.repeat(right, sizes)]
    right[owner[wrong]] = False
    return lengths, right


def _distinct(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each id of a group once, and how often it stands there."""
    found, times = np.unique(group << 32 | ids, return_counts=True)
    return found >> 32, found & 0xFFFFFFFF, times


class AlignedWords:
    """Tokens, groups and links of distinct words, each found once."""

    def __init__(self, pair: TokenizerPair, words: pa.Array):
        data, bounds = text_bytes(words)
        sizes = np.diff(bounds)
        (a, n_a), (b, n_b) = pair.encode(words)
        a_lengths, right = _same_bytes(a, n_a, pair.a_bytes, data, sizes)
        b_lengths, also = _same_bytes(b, n_b, pair.b_bytes, data, sizes)
        self.right = right & also
        keep_a, keep_b = np.repeat(self.right, n_a), np.repeat(self.right, n_b)
        a, b, a_lengths, b_lengths = a[keep_a], b[keep_b], a_lengths[keep_a], b_lengths[keep_b]
        self.n_a, self.n_b = n_a * self.right, n_b * self.right
        a_word, b_word = np.repeat(np.arange(len(n_a)), self.n_a), np.repeat(np.arange(len(n_b)), self.n_b)

        a_end, b_end = group_ends(np.cumsum(a_lengths), np.cumsum(b_lengths))
        ends = np.unique(b_end)
        a_group, b_group = np.searchsorted(ends, a_end), np.searchsorted(ends, b_end)
        self.n_groups = np.bincount(b_word[ends], minlength=len(n_a))
        self.lines = self._written(a, b, a_group, b_group, np.bincount(a_word, minlength=len(n_a)) + np.bincount(b_word, minlength=len(n_a)))

        # Distinct ids of a group first, so that one long group of few ids stays small.
        a_group, a, times_a = _distinct(a_group, a)
        b_group, b, times_b = _distinct(b_group, b)
        in_group = np.bincount(b_group, minlength=len(ends))
        partners = in_group[a_group]
        other = spread((np.cumsum(in_group) - in_group)[a_group], partners)
        self.times = np.repeat(times_a, partners) * times_b[other]
        self.pairs, self.pair = np.unique(np.repeat(a, partners) << 32 | b[other], return_inverse=True)
        pair_word = np.repeat(b_word[ends][a_group], partners)
        self.n_pairs = np.bincount(pair_word, minlength=len(n_a))
        self.n_links = np.bincount(pair_word, weights=self.times, minlength=len(n_a)).astype(np.int64)

    @staticmethod
    def _written(a, b, a_group, b_group, tokens) -> pa.Array:
        """Each word's groups as text, ``a1,a2|b1;`` for each group."""
        last = lambda group: np.append(group[1:] != group[:-1], True)[: len(group)]
        # A token stands behind all B tokens of earlier groups, a B token behind all A tokens up to its own group.
        a_place = np.arange(len(a)) + np.searchsorted(b_group, a_group)
        b_place = np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")
        ids, marks = np.zeros(len(a) + len(b), np.int32), np.zeros(len(a) + len(b), np.int8)
        ids[a_place], ids[b_place] = a, b
        marks[a_place], marks[b_place] = last(a_group), 2 * last(b_group)
        parts = pc.binary_join_element_wise(pa.array(ids).cast(pa.string()), pa.array([",", "|", ";"]).take(pa.array(marks)), "")
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(tokens)), pa.int32()), parts), "")


def _of_words(per_word: np.ndarray, word: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of a value of words over the words of each text."""
    sums = np.append(0, np.cumsum(per_word[word]))
    return sums[bounds[1:]] - sums[bounds[:-1]]


class CutTexts:
    """Some texts of a slice, each behind a space and cut into words; empty ones are left out."""

    def __init__(self, texts: pa.Array):
        data, bounds = text_bytes(texts)
        self.rows = np.flatnonzero(np.diff(bounds))
        data = np.insert(data, bounds[self.rows], 32)
        bounds = np.append(0, np.cumsum(np.diff(bounds)[self.rows] + 1))
        cuts = word_cuts(data, bounds) if len(data) else np.zeros(0, np.int64)
        offsets = pa.array(np.append(cuts, len(data)), pa.int64())
        self.words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts), [None, offsets.buffers()[1], pa.py_buffer(data)])
        self.at = np.searchsorted(cuts, bounds)

    def align(self, found: AlignedWords, word: np.ndarray, counts: dict, digests: np.ndarray, lines: np.ndarray) -> tuple:
        """Fill in the texts' counts and digests; returns their links as (text, link, times)."""
        wrong = _of_words(~found.right, word, self.at) > 0  # texts that a tokenizer does not give back have no tokens
        at = np.append(0, np.cumsum(np.diff(self.at) * ~wrong))
        word = word[np.repeat(~wrong, np.diff(self.at))]
        for c in COLUMNS:
            counts[c][self.rows] = _of_words(getattr(found, c), word, at)
        for row, first, last in zip(self.rows, at, at[1:]):
            if last > first:
                digest = hashlib.sha256()
                for k in range(first, last - 1, DIGEST_WORDS):
                    digest.update(b"".join(lines[word[k : min(k + DIGEST_WORDS, last - 1)]].tolist()))
                digest.update(lines[word[last - 1]][:-1])  # no mark behind the last group
                digests[row] = digest.hexdigest()

        # Each word of a text once, then its links.
        n_words, n_links = max(len(found.n_pairs), 1), max(len(found.pairs), 1)
        held, often = np.unique(np.repeat(self.rows, np.diff(at)) * n_words + word, return_counts=True)
        row, own = np.divmod(held, n_words)
        n = found.n_pairs[own]
        link = spread((np.cumsum(found.n_pairs) - found.n_pairs)[own], n)
        cell = np.repeat(row, n) * n_links + found.pair[link]
        order = np.argsort(cell)
        cell, times = cell[order], (np.repeat(often, n) * found.times[link])[order]
        firsts = np.flatnonzero(np.append(True, cell[1:] != cell[:-1])[: len(cell)])
        row, link = np.divmod(cell[firsts], n_links)
        return row.astype(np.int32), link.astype(np.int32), np.add.reduceat(times, firsts) if len(firsts) else times


def align_slice(pair: TokenizerPair, batch: pa.RecordBatch) -> pa.RecordBatch:
    """The counts and digest of each text in a slice of (key, text), and which of the
    slice's distinct links it has.  The first row also lists these links, with the
    number of texts that hold each."""
    parts = [CutTexts(part.column(1)) for part in small_slices(batch, 1, PART_BYTES)]
    words = pa.concat_arrays([pa.array([], pa.large_binary()), *(p.words for p in parts)]).dictionary_encode()
    found = AlignedWords(pair, words.dictionary)
    word = np.split(words.indices.to_numpy(), np.cumsum([len(p.words) for p in parts]))
    lines = np.array([*found.lines.cast(pa.binary()).to_pylist(), None], object)[:-1]
    counts = {c: np.zeros(batch.num_rows, np.int64) for c in COLUMNS}
    digests, links, before = np.full(batch.num_rows, "", object), [], 0
    for part, own, rows in zip(parts, word, small_slices(batch, 1, PART_BYTES)):
        here = slice(before, before + rows.num_rows)
        row, link, times = part.align(found, own, {c: v[here] for c, v in counts.items()}, digests[here], lines)
        links.append((row + np.int32(before), link, times))
        before = here.stop
    rows, link, times = map(np.concatenate, zip(*links))
    at = np.searchsorted(rows, np.arange(batch.num_rows + 1))
    binary = lambda x: pa.BinaryArray.from_buffers(
        pa.binary(), batch.num_rows, [None, pa.array(at * x.itemsize, pa.int32()).buffers()[1], pa.py_buffer(x.tobytes())])
    once = lambda x: pa.array([x, *[None] * (batch.num_rows - 1)], pa.list_(pa.int64()))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(batch.num_rows, uuid.uuid4().int >> 65)), batch.column(0), *(pa.array(v) for v in counts.values()),
         pa.array(digests.tolist(), pa.string()), once(found.pairs), once(np.bincount(link, minlength=len(found.pairs))), binary(link), binary(times)],
        ["slice", "key", *COLUMNS, "groups_sha256", "pairs", "held", "links", "times"],
    )


def align_tokens(docs: DataFrame, rank_path: str, piece_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Align two tokenizations of every text of ``docs``.

    Both tokenizers see the text behind one space.  Returns per row the key,
    ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (pairs of an A and
    a B token in one group), ``n_best`` (links whose id pair is held by as many
    rows of ``docs`` as any pair of its A id), ``count_sum`` (these numbers of
    rows, over all links) and ``groups_sha256`` (a digest of ``a1,a2|b1;a3|b2``,
    the ids of each group).  Null and empty texts, and texts that a tokenizer
    changes, have no tokens: zeros and an empty digest.  Repeated rows count
    each; other columns are left out.
    """
    context = docs.sparkSession.sparkContext
    files = []
    for path in (rank_path, piece_path):
        with open(path, "rb") as f:
            files.append(f.read())
    files = context.broadcast(files)
    key_type = docs.schema[key].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenizerPair(*files.value)
        for batch in (part for whole in batches for part in small_slices(whole, 1, SLICE_BYTES)):
            yield align_slice(pair, batch)

    counts = ", ".join(f"{c} long" for c in COLUMNS)
    texts = stored(docs.select(key, text).mapInArrow(
        align, f"slice long, key {key_type}, {counts}, groups_sha256 string, pairs array<long>, held array<long>, links binary, times binary"
    ), "aligned-texts")

    asked = texts.filter("pairs is not null").select("slice", F.posexplode(F.arrays_zip("pairs", "held")).alias("place", "of")).select("slice", "place", "of.*")
    usual = asked.groupBy("pairs").agg(F.sum("held").alias("n")).withColumn("a", F.shiftright("pairs", 32))
    usual = stored(usual, "link-counts")
    most = usual.groupBy("a").agg(F.max("n").alias("most"))
    usual = usual.join(most, "a").select("pairs", "n", (F.col("n") == F.col("most")).alias("best"))
    answers = asked.select("slice", "place", "pairs").join(usual, "pairs").select(F.col("slice").alias("of"), "place", "n", "best")

    def finish(own: pa.Table, usual: pa.Table) -> pa.Table:
        """Weigh each text's links by what the whole corpus says about them."""
        usual = usual.sort_by("place")
        read = lambda column, kind: np.frombuffer(b"".join(own[column].to_pylist()), kind)
        links, times = read("links", np.int32), read("times", np.int64)
        at = np.append(0, np.cumsum(pc.binary_length(own["links"]).to_numpy() // 4))

        def summed(weight: np.ndarray) -> pa.Array:
            sums = np.append(0, np.cumsum(times * weight[links]))
            return pa.array(sums[at[1:]] - sums[at[:-1]], pa.int64())

        return pa.table(
            [own["key"], *(own[c] for c in COLUMNS), summed(usual["best"].to_numpy()), summed(usual["n"].to_numpy()), own["groups_sha256"]],
            [key, *COLUMNS, "n_best", "count_sum", "groups_sha256"],
        )

    return texts.drop("pairs", "held").groupBy("slice").cogroup(answers.groupBy("of")).applyInArrow(
        finish, f"`{key}` {key_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    )
