"""Licence detection with a positional index of rare template words.

Each licence template is indexed by its rarest words (highest inverse
document frequency in the scanned texts) and their positions.  Where a
template's key phrase stands in a document and several of these words stand
around it at about the same distances as in the template, that place is a
candidate.  It counts if enough of the template's words follow each other
there in order, whatever stands between them: comment marks, added or missing
words.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from emberlake.llm.words import ALNUM, Words, small_slices, words_of

#: Phrases that name a licence by themselves, and its label.
NAMED = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Label, key phrase and wording of the notices by which files state a licence.
TEMPLATES = [
    ("mit", "permission is hereby granted",
     "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("mit", "the mit license", "Released under the MIT License."),
    ("apache", "apache license", "Licensed under the Apache License, Version 2.0"),
    ("apache", "in compliance with the license",
     "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "general public license",
     "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "gnu general public license",
     "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
     "the Free Software Foundation"),
    ("bsd", "redistribution and use in source and binary forms",
     "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
     "the following conditions are met"),
    ("mpl", "mozilla public license",
     "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by-nc", "cc by nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-sa", "cc by sa", "Licensed under CC BY-SA 4.0."),
    ("cc-by", "cc by 4 0", "Licensed under CC BY 4.0."),
]

RARE_WORDS = 6
LEAST_SHARE = 0.6
#: Words may be out of place by this share of a template's length.
SHIFT = 1 / 3


def _hashes(text: str) -> np.ndarray:
    return words_of(pa.array([text]), ALNUM).hashes


def phrase_places(words: Words, phrase: np.ndarray) -> np.ndarray:
    """Where ``phrase`` begins in the run of all words, without crossing texts."""
    n = len(words.hashes) - len(phrase) + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    at = np.flatnonzero(words.hashes[:n] == phrase[0])
    for k, value in enumerate(phrase[1:], 1):
        at = at[words.hashes[at + k] == value]
    last = words.offsets[np.searchsorted(words.offsets, at, "right")]
    return at[at + len(phrase) <= last]


def words_in_order(part: list[int], found: list[int]) -> int:
    """The length of the longest common subsequence; bit ``i`` of ``open`` falls where it grows at ``part[i]``."""
    places = defaultdict(int)
    for i, h in enumerate(part):
        places[h] |= 1 << i
    whole = open = (1 << len(part)) - 1
    for h in found:
        if h in places:
            hit = open & places[h]
            open = ((open + hit) | (open - hit)) & whole
    return len(part) - open.bit_count()


def document_frequencies(docs: DataFrame, text: str = "text") -> tuple[dict[int, int], int]:
    """In how many rows each template word occurs, and the number of rows.
    The result has one entry for each distinct template word at most."""
    vocabulary = np.unique(np.concatenate([_hashes(t) for _, _, t in TEMPLATES]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = np.zeros(len(vocabulary), np.int64), 0
        for batch in (part for whole in batches for part in small_slices(whole, 0)):
            words = words_of(batch.column(0), ALNUM)
            at = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
            hit = np.flatnonzero(vocabulary[at] == words.hashes)
            pairs = np.unique(words.rows()[hit] * len(vocabulary) + at[hit])
            found += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
            rows += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(vocabulary))), pa.array(np.append(rows, found))], ["word", "n"])

    sums = docs.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    by_word = {r["word"]: r["n"] for r in sums}
    return {int(h): by_word.get(k, 0) for k, h in enumerate(vocabulary)}, by_word.get(-1, 0)


@dataclass
class LicenceIndex:
    """Postings ``word hash -> [(template, position)]`` over each template's rarest words."""

    postings: dict[int, list[tuple[int, int]]]
    templates: list[tuple[str, np.ndarray, np.ndarray, int]]

    @classmethod
    def build(cls, frequency: dict[int, int], n_rows: int) -> LicenceIndex:
        postings, templates = defaultdict(list), []
        idf = {h: math.log((n_rows + 1) / (n + 1)) for h, n in frequency.items()}
        for k, (label, key, wording) in enumerate(TEMPLATES):
            body = _hashes(wording)
            rare = set(sorted(set(body.tolist()), key=lambda h: (-idf[h], h))[:RARE_WORDS])
            for place, h in enumerate(body.tolist()):
                if h in rare:
                    postings[h].append((k, place))
            templates.append((label, _hashes(key), body, len(rare)))
        return cls(dict(postings), templates)

    def find(self, words: Words) -> Iterator[tuple[int, str, float]]:
        """Text number, label and share of the template's words in order, for each accepted place."""
        rare = np.sort(np.fromiter(self.postings, np.uint64, len(self.postings)))
        if not len(words.hashes):
            return
        at = np.minimum(np.searchsorted(rare, words.hashes), len(rare) - 1)
        hits = np.flatnonzero(rare[at] == words.hashes)
        votes = [[] for _ in self.templates]
        for h in rare[np.unique(at[hits])].tolist():
            places = hits[words.hashes[hits] == np.uint64(h)]
            for k, place in self.postings[h]:
                votes[k].append(places - place)
        for k, (label, key, body, n_rare) in enumerate(self.templates):
            if not votes[k]:
                continue
            begins, keys = np.sort(np.concatenate(votes[k])), phrase_places(words, key)
            before = next(i for i in range(len(body)) if np.array_equal(body[i : i + len(key)], key))
            after, shift = before + len(key), math.ceil(SHIFT * len(body))
            near = np.searchsorted(begins, keys - before + shift, "right") - np.searchsorted(begins, keys - before - shift)
            for at in keys[near >= max(2, math.ceil(LEAST_SHARE * n_rare))].tolist():
                row = int(np.searchsorted(words.offsets, at, "right")) - 1
                first = max(at - before - shift, int(words.offsets[row]))
                last = min(at - before + len(body) + shift, int(words.offsets[row + 1]))
                same = len(key) + words_in_order(body[:before].tolist(), words.hashes[first:at].tolist())
                same += words_in_order(body[after:].tolist(), words.hashes[at + len(key) : last].tolist())
                if same >= LEAST_SHARE * len(body):
                    yield row, label, same / len(body)


def scan_licences(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: the key, its number of words, where the phrases
    of ``NAMED`` stand (count, first and last), their labels, all labels, and
    a score.

    Words are runs of letters and digits, A-Z in lower case.  The score is the
    share of a template's words found in order, at its best template; naming a
    licence outright scores 1, and no label 0.  Null texts count as empty.
    """
    frequency, n_rows = document_frequencies(docs, text)
    index = LicenceIndex.build(frequency, n_rows)
    phrases = [(_hashes(phrase), label) for phrase, label in NAMED.items()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in small_slices(whole, 1)):
            words = words_of(batch.column(1), ALNUM)
            n = batch.num_rows
            places, base, labels = [[] for _ in range(n)], [set() for _ in range(n)], [set() for _ in range(n)]
            scores = [0.0] * n
            for phrase, label in phrases:
                found = phrase_places(words, phrase)
                rows = np.searchsorted(words.offsets, found, "right") - 1
                for row, place in zip(rows.tolist(), (found - words.offsets[rows]).tolist()):
                    places[row].append(place)
                    base[row].add(label)
                    scores[row] = 1.0
            for row, label, share in index.find(words):
                labels[row].add(label)
                scores[row] = max(scores[row], share)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(words.counts(), pa.int64()),
                    pa.array([len(p) for p in places], pa.int64()),
                    pa.array([min(p, default=None) for p in places], pa.int64()),
                    pa.array([max(p, default=None) for p in places], pa.int64()),
                    pa.array([",".join(sorted(b)) for b in base]),
                    pa.array([",".join(sorted(a | b)) for a, b in zip(labels, base)]),
                    pa.array(scores, pa.float64()),
                ],
                [key, "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
            )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        scan,
        f"`{key}` {kind}, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double",
    )
