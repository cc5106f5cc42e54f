"""Shared passages and spelling variants, compared with plain loops on small texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from doclabel.llm.shared_passages import remove_shared_passages, shared_factors
from doclabel.llm.spelling_variants import spelling_variants, word_runs


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def _made_up_texts() -> list[tuple[int, str | None]]:
    random.seed(5)
    fresh = lambda n: [random.choice("abcdefghij") + str(random.randrange(10**6)) for _ in range(n)]
    passages = [fresh(n) for n in (49, 50, 51, 75, 200)]
    rows: list[tuple[int, str | None]] = [(1, None), (2, ""), (3, " \n"), (4, "one two"), (5, "one two"), (6, "same " * 300)]
    for i in range(10, 60):
        parts = [fresh(random.randrange(4)) + random.choice(passages)[random.choice([0, 0, 3, 20]) :] for _ in range(3)]
        rows.append((i, " ".join(sum(parts, [])).replace(" ", "\n", 2)))
    rows += [(60, rows[20][1]), (61, rows[20][1].replace("\n", "  ")), (62, "same " * 70), (63, " ".join(fresh(30_000) + passages[3]))]
    return rows


def test_removed_words_equal_a_plain_loop(spark):
    rows = _made_up_texts()
    first, expected = {}, {}
    for i, text in rows:
        words, gone = _words(text), set()
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k : k + 50]), i) < i:
                gone.update(range(k, k + 50))
        expected[i] = [w for k, w in enumerate(words) if k not in gone]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5).selectExpr("*", "1 AS version", "'x' AS factors")
    found = remove_shared_passages(docs)
    assert found.columns == ["doc_id", "text", "version", "factors", "removed_words"]
    found = {r["doc_id"]: r for r in found.collect()}
    assert {i: _words(r["text"]) for i, r in found.items()} == expected
    texts = dict(rows)
    assert all(r["removed_words"] == len(_words(texts[i])) - len(expected[i]) for i, r in found.items())
    assert all(r["text"] == texts[i] for i, r in found.items() if not r["removed_words"])


def test_factors_name_the_words_they_copy(spark):
    texts = dict(_made_up_texts())
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = shared_factors(docs).collect()
    assert len(rows) > 30
    for row in rows:
        for f in row["factors"]:
            source, start = _words(texts[f["source_id"]]), f["source_start"]
            copied = _words(texts[row["doc_id"]])[f["start"] : f["start"] + f["length"]]
            assert f["source_id"] < row["doc_id"] and f["length"] >= 50 and copied == source[start : start + f["length"]]


def test_rows_without_an_id_or_of_one_id_stay_whole(spark):
    passage = " ".join(map(str, range(80)))
    docs = spark.createDataFrame([(None, passage), (1, passage), (1, passage), (1, passage + " end")], "doc_id long, text string")
    assert remove_shared_passages(docs).where("removed_words > 0").count() == 0
    assert remove_shared_passages(docs.where("false")).count() == 0


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def test_variants_equal_all_pairs(spark):
    random.seed(11)
    counts = Counter({"aaaaaaa": 9, "aaaaaa": 50, "aaaaaaaa": 9, "short": 99, "übermut": 5, "ubermut": 5, "z" * 4000: 6, "z" * 3999: 31})
    for _ in range(60):
        word = "".join(random.choice("abcé") for _ in range(random.randrange(6, 11)))
        counts[word] += random.choice([4, 5, 30, 200])
        for _ in range(4):
            k = random.randrange(len(word))
            counts[random.choice([word[:k] + word[k + 1 :], word[:k] + "b" + word[k:], word[:k] + "a" + word[k + 1 :]])] += 5
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if _one_edit(v, w)] for w in words}
    form = {}
    for w in words:
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 5 * words[w] else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    expected = {w: (n, len(near[w]), form[w], words.get(form[w]), root(w)) for w, n in words.items()}
    rows = spark.createDataFrame([(w, n) for w, n in counts.items()], "word string, n int")
    occurrences = rows.selectExpr("word", "explode(sequence(1, n)) AS n").union(spark.createDataFrame([(None, 1)] * 9, "word string, n int"))
    found = {r["word"]: r for r in spelling_variants(occurrences).collect()}
    assert {w: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for w, r in found.items()} == expected
    assert spelling_variants(occurrences.where("false")).count() == 0


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Hé-LLO ÀB×c 12x_y"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in word_runs(docs).collect()] == [(1, "hé"), (1, "llo"), (1, "Àb×c"), (1, "x"), (1, "y")]
