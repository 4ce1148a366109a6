"""Token groups and links against a plain walk over both token lists."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import tokenizers

from emberlake.llm.token_alignment import TokenizerPair, align_tokens

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
SCHEMA = "doc_id long, text string, n_a string"


@pytest.fixture(scope="module")
def pair():
    return TokenizerPair(*(open(path, "rb").read() for path in PATHS))


@pytest.fixture(scope="module")
def byte_level():
    """The same byte-level vocabulary in another library."""
    found = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return found


def plain_groups(pair, byte_level, text):
    """The ids of both tokenizers between places where tokens of both end."""
    if not text:
        return []
    pieces = lambda ids, table: [table[0][table[1][i] : table[1][i + 1]].tobytes() for i in ids]
    a = byte_level.encode(" " + text, add_special_tokens=False).ids
    b = pair._b.encode(text)
    a_bytes, b_bytes = pieces(a, pair.a_bytes), pieces(b, pair.b_bytes)
    if {b"".join(a_bytes), b"".join(b_bytes)} != {(" " + text).encode()}:
        return []
    groups, own, other, at, to, j = [], [], [], 0, 0, 0
    for i, token in zip(a, a_bytes):
        own.append(i)
        at += len(token)
        while j < len(b) and to + len(b_bytes[j]) <= at:
            to += len(b_bytes[j])
            other.append(b[j])
            j += 1
        if to == at:
            groups.append((own, other))
            own, other = [], []
    return groups


def test_alignment_matches_a_plain_walk(spark, pair, byte_level):
    rng = random.Random(1)
    # Made-up texts of parts on which the tokenizers differ; some hold strings of special tokens.
    parts = ["a", "the", "ing", "onouhahe", " ", " ", "  ", "\n", "\t", "é", "ß", "中", "文", "😀", "▁", "<|endoftext|>", "<s>",
             "<0x41>", "'s", "123", "…", " ", "　", "\x00", "́", "-", "д", "א", "٣", "\r\n", "#$", "\x85", " "]
    texts = [None, "", " ", "a", "a ", "x" * 5000, "same text", "same text"]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(300)]
    texts.append(" ".join(t for t in texts[8:] if "▁" not in t) * 3)
    groups = [plain_groups(pair, byte_level, t) for t in texts]
    holds = Counter(link for g in groups for link in {(a, b) for own, other in g for a in own for b in other})
    most = defaultdict(int)
    for (a, _), n in holds.items():
        most[a] = max(most[a], n)

    docs = spark.createDataFrame([(k, t, "own") for k, t in enumerate(texts)], SCHEMA).repartition(3)
    found = {r["doc_id"]: r for r in align_tokens(docs, *PATHS).collect()}
    assert len(found) == len(texts)
    for k, g in enumerate(groups):
        links = [(a, b) for own, other in g for a in own for b in other]
        written = ";".join(",".join(map(str, own)) + "|" + ",".join(map(str, other)) for own, other in g)
        assert found[k].asDict() == {
            "doc_id": k, "n_a": sum(len(own) for own, _ in g), "n_b": sum(len(other) for _, other in g), "n_groups": len(g),
            "n_links": len(links), "n_best": sum(holds[x] == most[x[0]] for x in links), "count_sum": sum(holds[x] for x in links),
            "groups_sha256": hashlib.sha256(written.encode()).hexdigest() if g else "",
        }


def test_no_texts(spark):
    assert align_tokens(spark.createDataFrame([], SCHEMA), *PATHS).count() == 0
    nothing = align_tokens(spark.createDataFrame([(1, None, None), (1, "", None)], SCHEMA), *PATHS).collect()
    assert [(r["doc_id"], r["n_a"], r["count_sum"], r["groups_sha256"]) for r in nothing] == [(1, 0, 0, "")] * 2
