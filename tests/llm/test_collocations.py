"""Phrases against counting all of them in plain Python."""

import random
import re
from collections import Counter, defaultdict

from emberlake.llm import collocations as C
from emberlake.llm.collocations import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, score string"


def plain_phrases(rows, least, most):
    counts, sizes, found = defaultdict(Counter), Counter(), []
    for _, text, lang, _ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * a >= 80 * count[p[i:j]]}
        ranked = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((2000000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        found += [(lang, n, p.decode(), -a, l, r, sizes[lang], -score)
                  for n, (score, a, p, l, r) in enumerate(sorted(ranked)[:most], 1)]
    return found


def test_phrases_match_plain_counts(spark, monkeypatch):
    monkeypatch.setattr("emberlake.llm.collocations.SLICE_BYTES", 4000)  # phrases spread over many slices
    rng = random.Random(3)
    vocabulary = ["a", "b", "É", "é", "Über", "c-d", "x", " y", "of", "The", "the"]
    fixed = ["in spite of the", "New York", "a b a b a"]
    rows = [(1, None, "en", None), (2, "", None, None), (3, " \t\n.,", "fr", None), (4, "the " * 3000, "en", None)]
    for k in range(400):
        words = [rng.choice(fixed) if rng.random() < 0.1 else rng.choice(vocabulary) for _ in range(40)]
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", " ! "]) for w in words)
        rows.append((k % 50, text, ["en", "en", "und", None, "", "fr"][k % 6], None))
    found = collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), least=30, most=60)
    # An empty language is one of its own.
    want = plain_phrases([(k, t, "\0" if lang == "" else lang, s) for k, t, lang, s in rows], 30, 60)
    assert sorted(map(tuple, found.collect())) == sorted((x[0].replace("\0", ""), *x[1:]) for x in want)
    assert len(want) > 60


def test_shards_grow_in_number_with_the_corpus(spark, monkeypatch):
    made, store = {}, C.stored
    monkeypatch.setattr(C, "SLICE_BYTES", 100)
    monkeypatch.setattr(C, "stored", lambda df, name, **kw: made.setdefault(name, store(df, name, **kw)))
    rows = [(k, f"w{k} w{k + 1} w{k + 2} " * 10, "en", None) for k in range(60)]
    C.frequent_phrases(spark.createDataFrame(rows, SCHEMA), 5, 1, "text", "lang")
    assert len(made["phrase-slices"].inputFiles()) == 60  # one slice is read at a time
    assert made["phrase-replies"].agg({"shard": "max"}).first()[0] >= 8


def test_no_texts(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations(spark.createDataFrame([(1, None, None, None)], SCHEMA)).count() == 0
