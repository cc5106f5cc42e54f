"""Operators on documents against plain-Python statements, with rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from doclabel.llm import (
    decontamination,
    language_model,
    near_duplicates,
    packing,
    personal_data,
    quality,
    repeated_lines,
    token_counts,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, version string, runs int"


def _words(seed: int, n: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choice("abcdeiourstn") for _ in range(r.randint(2, 7))) for _ in range(n)]


def _prose(seed: int, n: int) -> str:
    words = _words(seed, n)
    return " ".join(" ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n, 9))


PASSAGE = _prose(1000, 63)
# Made-up personal data: the card number only passes the Luhn check.
PRIVATE = "Mail a.b@x-y.example.org, +1 (555) 010-9999 or 10.0.0.255; 999.1.1.1; 4111 1111-1111 1111 x@y"


@pytest.fixture(scope="module")
def rows():
    base = _prose(1, 120)
    edited = base.split(" ")
    edited[60] = "changed"
    out = [
        (1, base), (2, base), (3, " ".join(edited)), (4, None), (5, ""), (6, " \n\t "), (7, "one two"), (8, "ONE  two"),
        (9, _prose(2, 30) + " " + PASSAGE + "\n" + _prose(3, 40)), (10, _prose(4, 25) + "\n" + PASSAGE),
        (11, "word " * 9000), (12, PRIVATE), (12, PRIVATE), (13, "é" * 3000 + " 12,5 <|endoftext|>"), (None, "no id here at all"),
    ]
    return [(i, t, None, "s", None, "own", 3) for i, t in out + [(k, _prose(k, 20 + k)) for k in range(20, 40)]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _shingles(text: str | None) -> set:
    w = (text or "").encode().lower().split()
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}


def test_near_duplicate_groups_match_all_pairs(docs, rows, none):
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    sets = {r[0]: _shingles(r[1]) for r in rows if r[0] is not None}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    for i, s in sets.items():
        assert (found[i].n_shingles, found[i].component_id, found[i].kept) == (len(s), group[i], group[i] == i)
    assert found[None].component_id is None and found[None].kept
    assert near_duplicates.near_duplicate_groups(none).count() == 0


def test_registers_agree_as_often_as_sets_overlap():
    r = np.random.default_rng(5)
    for n in (6, 40, 3000):
        agree = []
        for _ in range(30):
            x = r.integers(0, 2**63, 5 * n).astype(np.uint64)
            both = np.concatenate([np.sort(x[: 4 * n]), np.sort(x[n:])])
            a, b = near_duplicates.registers(both, np.array([0, 4 * n, 8 * n]))
            agree.append((a == b).mean())
        assert abs(np.mean(agree) - 0.6) < 0.04


def test_equal_texts_have_equal_sketches_wherever_they_stand():
    texts = [_prose(k, 90).encode() for k in range(20)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(40)), pa.array(texts + texts[::-1])], names=["doc_id", "text"])
    sketches = [{k: v for k, v in row.items() if k != "doc_id"} for row in near_duplicates._sketch(batch).to_pylist()]
    assert sketches[:20] == sketches[:19:-1]


def test_token_counts_equal_the_library(docs, rows, none):
    from tokenizers import Tokenizer

    path = token_counts.vocabulary_path()
    library = Tokenizer.from_file(path)
    expected = Counter(
        (i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t, *_ in rows
    )
    found = token_counts.count_tokens(docs, path).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in found) == expected
    assert all(r.over_limit == (r.n_tokens > 2048) for r in found)
    assert token_counts.count_tokens(none, path).count() == 0


def test_packing_is_an_exact_round_trip(docs, rows, none):
    from tokenizers import Tokenizer

    path = token_counts.vocabulary_path()
    library = Tokenizer.from_file(path)
    expected = Counter()
    for i, t, *_ in rows:
        ids = library.encode(t or "", add_special_tokens=False).ids + [1]
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = np.array(ids[start : start + 4096], dtype="<u4").tobytes()
            expected[i, piece, start, len(part) // 4, zlib.crc32(part)] += 1
    found = packing.pack(docs, path).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == expected
    ends: dict[int, int] = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 4096
    assert packing.pack(none, path).count() == 0


def test_packing_plan_is_near_the_least_number_of_sequences():
    r = np.random.default_rng(2)
    lengths = np.minimum(r.lognormal(6.5, 1.1, 20_000).astype(int) + 1, 4096)
    histogram = dict(Counter(lengths.tolist()))
    runs = packing.plan(histogram)
    used = Counter()
    for times, chosen in runs:
        assert sum(chosen) <= 4096
        for n in chosen:
            used[n] += times
    assert used == Counter(histogram)
    assert sum(t for t, _ in runs) <= 1.02 * math.ceil(lengths.sum() / 4096)


def test_repeated_passages_go_and_the_rest_stays(docs, rows, none):
    found = repeated_lines.remove_repeated_lines(docs)
    assert set(found.columns) == {*docs.columns, "removed_lines"}
    texts = {r.doc_id: r for r in found.collect()}
    given = {i: t for i, t, *_ in rows}
    assert texts[2].text == "" and texts[1].text == given[1] and texts[2].runs == 3
    assert PASSAGE in texts[9].text
    assert texts[10].text.strip() == given[10].split("\n")[0]
    for i in (4, 5, 6, 7, 12, None, *range(20, 40)):
        assert (texts[i].text, texts[i].removed_lines) == (given[i], 0)
    assert repeated_lines.remove_repeated_lines(none).count() == 0


def test_long_passages_go_up_to_where_they_differ(spark):
    long, other = _prose(70, 360), _prose(71, 270)
    sentences = long.split(". ")
    sentences[20] = "Here is another sentence"
    own = [_prose(80 + k, 27) for k in range(4)]
    texts = [long + " " + other, own[0] + " " + long, own[1] + " " + ". ".join(sentences) + " " + other, own[2] + " " + other + " " + own[3]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: " ".join(r.text.split()) for r in repeated_lines.remove_repeated_lines(docs).collect()}
    assert found == {0: texts[0], 1: own[0], 2: own[1] + " Here is another sentence.", 3: own[2] + " " + own[3]}


def test_repeated_passages_go_wherever_they_begin_and_end(spark):
    # Words made up for the test: long sentences, none at all, and one word over and over.
    run = [_words(90 + k, 55) for k in range(3)]
    run[0][20] += "."
    own = [_words(100 + k, 30) for k in range(12)]
    texts = [
        own[0] + run[0] + own[1], own[2] + run[0] + own[3] + run[1], own[4] + run[1][:49] + own[5], own[6] + run[1][3:53] + own[7],
        own[8] + run[2][10:40] + own[9], run[2] + own[10], own[11] + run[2], ["again"] * 200,
    ]
    seen, expected = set(), {}
    for i, words in enumerate(texts):
        gone = set()
        for p in range(len(words) - 49):
            passage = tuple(words[p : p + 50])
            if passage in seen:
                gone |= set(range(p, p + 50))
            seen.add(passage)
        expected[i] = " ".join(w for p, w in enumerate(words) if p not in gone)
    expected[7] = " ".join(["again"] * 50)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.text.strip() for r in repeated_lines.remove_repeated_lines(docs).collect()}
    assert found == expected and found[1] == " ".join(own[2] + own[3] + run[1]) and found[6] == " ".join(own[11])


def test_personal_data_matches_plain_expressions(docs, rows, none):
    kinds = ["email", "ip", "card", "phone"]
    patterns = [
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
    ]

    def valid(kind: int, text: str) -> bool:
        d = re.sub("[^0-9]", "", text)
        luhn = sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
        return [True, all(int(p) <= 255 for p in text.split(".") if p.isdigit()), 14 <= len(d) <= 19 and luhn, 10 <= len(d) <= 15][kind]

    for r in personal_data.find_personal_data(docs).collect():
        text = dict((i, t) for i, t, *_ in rows)[r.doc_id] or ""
        spans = sorted(
            (m.start(), k, m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text) if valid(k, m.group())
        )
        listed = ",".join(f"{kinds[k]}:{a}:{b}" for a, k, b in spans)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[1] == k for s in spans) for k in range(4)]
    assert personal_data.find_personal_data(none).count() == 0


def test_personal_data_of_a_very_long_text_keeps_its_places(spark):
    # Made-up numbers; é takes two bytes but one place.
    text = " é ".join(f"ring +1 555 010 {i:05d}, host 10.0.{i % 300}.{i % 7} or number{i:06d}" for i in range(3000))
    phones = [f"phone:{m.start()}:{m.end()}" for m in re.finditer(r"\+[0-9 ]+[0-9]", text)]
    hosts = [f"ip:{m.start()}:{m.end()}" for m in re.finditer(r"[0-9]+\.[0-9]+\.([0-9]+)\.[0-9]+", text) if int(m[1]) < 256]
    found = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    spans = found.spans.split(",")
    assert set(phones + hosts) <= set(spans) and [found.n_phone, found.n_ip] == [len(phones), len(hosts)]


def test_contexts_reveal_identifiers_without_a_known_format(spark):
    # Made-up addresses; the last one has no dot and so no known format.
    texts = [f"please write to{' ' * (k % 2 + 1)}user{k}@host{k}.example now" for k in range(30)]
    texts = [t.replace("  ", " ") for t in texts] + ["please write to user99@localhost now"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    assert found[30].spans == "email:16:32" and found[30].n_email == 0 and found[30].n_discovered == 1


def test_contexts_reach_over_other_identifiers(spark):
    # Made-up numbers; those without a + have no known format.
    texts = [f"{w} Fax: +1-555-010-{1000 + k} {v}" for k, (w, v) in enumerate(zip(_words(60, 30), _words(61, 30)))]
    texts += ["Phone: 555-123-4567 Fax: 555-765-4321", "Fax: 555-765-4322"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs).collect()}
    assert found[30] == "phone:25:37" and found[31] == "phone:5:17"


def test_benchmark_items_are_found_also_with_other_numbers(spark, none):
    item = "How far does the train of Anna travel in 3 hours at 80 km per hour if it starts 3 minutes late?"
    other = item.replace("3", "7").replace("80", "95").replace("Anna", "Bea")
    mixed = item.replace("3 hours", "7 hours").replace("80", "95")
    docs = [(1, _prose(7, 40) + " " + item), (2, other + " " + _prose(8, 40)), (3, _prose(9, 80)), (4, None), (5, ""), (6, mixed)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (None, item)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, items).collect()}
    assert found == {(1, 1), (2, 1), (6, 1)}
    assert decontamination.benchmark_leaks(none, items).count() == 0
    assert decontamination.benchmark_leaks(docs, items.where("false")).count() == 0


def test_benchmark_items_are_found_with_values_changed_unevenly(spark):
    item = "A box holds 3 red balls and 5 blue balls while another box holds 3 green balls and 8 white balls in all"
    texts = [
        item.replace("3 green", "9 green"),  # one occurrence edited
        item.replace("3", "4").replace("5", "4"),  # two values became one
        item.replace("3 red", "6 red").replace("3 green", "7 green"),  # the windows of one of them do not count
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = {r.doc_id: (r.matched, r.windows) for r in decontamination.benchmark_leaks(docs, items).collect()}
    assert found[0][0] >= 0.75 * found[0][1] and found[1][0] == found[1][1]
    assert 2 not in found or found[2][0] < found[2][1]


def test_language_model_beats_word_counts_on_held_out_text(spark, sf_small, docs, none):
    scores = language_model.document_scores(spark, sf_small).toPandas()
    apart = scores[scores["held_out"]]
    assert len(apart) > 50 and (apart["score"].sum() - apart["base_score"].sum()) / apart["n_tokens"].sum() > 0.1
    everything = language_model.F.lit(True)
    assert language_model.score_texts(docs, everything, ~everything).where("n_known != n_tokens").count() == 0
    assert language_model.score_texts(none, everything, ~everything).count() == 0


def test_language_model_probabilities_add_up():
    pairs = np.random.default_rng(1).integers(0, 5, (language_model.CLASSES, language_model.CLASSES)).astype(float)
    assert np.allclose(np.exp(language_model.train(pairs)).sum(axis=1), 1)


def test_quality_on_held_out_labels(spark, sf_small, docs, none):
    found = quality.document_quality(spark, sf_small)
    labels = spark.read.parquet(f"{sf_small}/labels.parquet").where("quality is not null")
    judged = found.where("held_out").join(labels, "doc_id").toPandas()
    assert (judged["predicted"] == judged["quality"]).mean() > 0.95
    scores = quality.score_quality(docs, labels.where("false")).collect()
    assert len(scores) == docs.count() and all(0 <= r.score <= 1 for r in scores)
    assert quality.score_quality(none, labels).count() == 0


def test_short_benchmark_items_are_found_literally(spark):
    items = spark.createDataFrame([(1, "What is 12 + 30?"), (2, "Yes"), (3, ""), (4, None), (5, "Add 1 2 3 4 5 6 7")], "item_id long, text string")
    docs = [(1, "So: what is 12 + 30? Nobody knows."), (2, "What is 13 + 30?"), (3, "Yes, what is 12"), (4, "We add 1, 2, 3, 4, 5, 6, 7."), (5, None)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    found = decontamination.benchmark_leaks(docs, items).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(1, 1), (4, 5)]
