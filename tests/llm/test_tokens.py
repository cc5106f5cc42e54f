"""Token ids and alignments, compared with the tokenizer libraries and plain loops."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from doclabel.llm import token_alignment
from doclabel.llm.merging import Encoder
from doclabel.llm.token_counts import vocabulary_path

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

ODD_TEXTS = [None, "", " ", "Plain words, it's 12.5 o'clock!", "Ünïcode — “quoted” ß ÀÉ×÷", "tab\tnew\nline  two spaces",
             "<|endoftext|> stays text", "▁ marks", "語 한 あ 😀 é", "\x01\x1f\x7f  ", "x" * 5000]


def test_ids_equal_the_library_for_all_ascii_and_other_characters():
    from tokenizers import Tokenizer

    path = vocabulary_path()
    random.seed(3)
    common = ["the", "it's", "we're", "''s", "'Re", "<|endoftext|>", "<|", "naïve", "ÀÉ", "12", "--", "'", "İ", "é", "ẞ"]
    letters = [chr(c) for c in [*range(128), *range(0xA0, 0x180), *range(0x2000, 0x2030)]]
    texts = [x or "" for x in ODD_TEXTS] + [
        "".join(random.choice(common if random.random() < 0.5 else letters) + " " * (random.random() < 0.3) for _ in range(9))
        for _ in range(5000)
    ]
    expected = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    encoder = Encoder(path)
    data = [t.encode() for t in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.ids(data)] == expected
    assert encoder.counts(data) == list(map(len, expected))


def test_what_an_encoder_remembers_is_bounded(monkeypatch):
    monkeypatch.setattr("doclabel.llm.merging.REMEMBERED_BYTES", 20_000)
    encoder = Encoder(vocabulary_path())
    for k in range(20):
        encoder.ids([" ".join(f"w{k}x{i}" for i in range(200)).encode()])
        assert len(encoder._hashes) < 1500
    assert encoder.ids([b"the end"]) == Encoder(vocabulary_path()).ids([b"the end"])


def _ranges(tokens, ids):
    at, out = 0, []
    for i in ids:
        size = len(tokens.entries.bytes[i])
        out.append((at, at + size, int(i)))
        at += size
    return out


@pytest.mark.parametrize("frequent_pairs", [0, 40, 1 << 21])
def test_alignment_equals_a_plain_loop(spark, frequent_pairs):
    texts = ODD_TEXTS + ["The quick brown fox", "The quick brown fox", "Brown foxes quickly outrun 1234 hounds"]
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in (token_alignment.BYTE_VOCABULARY, token_alignment.PIECE_MODEL)]
    sides = token_alignment.tokenizers_of(*paths)
    linked, expected = [], {}
    for text in texts:
        a, b = (_ranges(t, t.encode([text or ""])[0]) for t in sides)
        whole = f" {text}".encode()
        if not text or any(b"".join(t.entries.bytes[i] for _, _, i in r) != whole for t, r in zip(sides, (a, b))):
            a = b = []
        linked.append((a, b, [(i, j) for s, e, i in a for x, y, j in b if s < y and x < e]))
    counts = Counter(pair for _, _, links in linked for pair in set(links))
    highest = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    for k, (a, b, links) in enumerate(linked):
        groups, start = [], 0
        for end in sorted({e for _, e, _ in a} & {e for _, e, _ in b}):
            groups.append("|".join(",".join(str(i) for s, e, i in side if start <= s and e <= end) for side in (a, b)))
            start = end
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        best = sum(counts[p] == highest[p[0]] for p in links)
        expected[k] = (len(a), len(b), len(groups), len(links), best, sum(counts[p] for p in links), digest)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS row", "2 AS pairs")
    found = token_alignment.aligned_tokens(docs, *paths, frequent_pairs=frequent_pairs).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == expected
    groups = {r["doc_id"]: r["groups"] for r in token_alignment.token_groups(docs, *paths).collect()}
    assert {k: hashlib.sha256(g.encode()).hexdigest() if g else "" for k, g in groups.items()} == {
        k: v[-1] for k, v in expected.items()
    }
    assert token_alignment.aligned_tokens(docs.where("false"), *paths).count() == 0
