"""Personal data in texts: fixed formats, and identifiers found through their contexts.

E-mail addresses, IP addresses, card and phone numbers are found by their format.
Their occurrences are the seeds of a bootstrap: the one or two words before a seed,
and the word after it, each form a lexical pattern, every identifier-like token at
the same words is an instance of that pattern, and scores pass back and forth between
patterns and instances.
Patterns that end with high confidence and enough different instances mark the
tokens that the formats missed.

All steps are built-in DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doclabel.llm.stages import staged
from doclabel.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
ROUNDS = 3
CONFIDENCE = 0.9
LEAST_INSTANCES = 5
# Matches of a long text are placed in blocks of this many.
BLOCK = 128
# Private-use characters that stand for a dot, or a space or hyphen, between two
# characters it may join.  They keep the expressions below free of nested repeats,
# whose matching would need a stack as deep as the text is long.
_DOT, _JOIN, _NEITHER = "\ue000", "\ue001", "\ue002"
# Stands for an identifier-like token in the context of another one.
_IDENTIFIER = "\ue003"
_LOCAL = r"A-Za-z0-9._%+\-"
FORMATS = {
    "email": rf"(?:\G|(?<![{_LOCAL}{_DOT}]))[{_LOCAL}{_DOT}]+@[A-Za-z0-9-]+{_DOT}[A-Za-z0-9{_DOT}-]+",
    "ip": r"(?:\G|(?<![0-9]))[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
    "card": rf"[0-9][0-9{_JOIN}]+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _digits(x: str) -> str:
    return f"regexp_replace({x}, '[^0-9]', '')"


def _luhn(x: str) -> str:
    """SQL: whether the digits of ``x`` pass the Luhn check."""
    doubled = "2 * int(d) - if(int(d) > 4, 9, 0)"
    return (
        f"aggregate(transform(split(reverse({_digits(x)}), ''), (d, i) -> if(d = '', 0, if(i % 2 = 1, {doubled}, int(d)))), "
        "0, (a, b) -> a + b) % 10 = 0"
    )


_VALID = {
    "email": "true",
    "ip": r"forall(split(m.text, '\\.'), p -> length(ltrim('0', p)) <= 3 and int(right(concat('000', ltrim('0', p)), 3)) <= 255)",
    "card": f"length({_digits('m.text')}) between 14 and 19 and {_luhn('m.text')}",
    "phone": f"length({_digits('m.text')}) between 10 and 15",
}


def _starts(cut: str) -> str:
    """SQL: where each match of ``cut`` (gaps, found) starts, then the end of the text.

    Appending to an array copies it, so the places are first added up within blocks.
    """
    return f"""
        aggregate(
            transform(
                array(zip_with({cut}.gaps, {cut}.found, (g, m) -> struct(length(g) AS gap, coalesce(length(m), 0) AS size))),
                steps -> transform(sequence(0, size(steps) - 1, {BLOCK}), b -> aggregate(
                    slice(steps, b + 1, {BLOCK}),
                    struct(0 AS at, cast(array() AS array<int>) AS starts),
                    (s, x) -> struct(s.at + x.gap + x.size AS at, concat(s.starts, array(s.at + x.gap)) AS starts)))
            )[0],
            struct(0 AS at, cast(array() AS array<array<int>>) AS blocks),
            (s, b) -> struct(s.at + b.at AS at, concat(s.blocks, array(transform(b.starts, p -> p + s.at))) AS blocks),
            s -> flatten(s.blocks))"""


def _cut(text: str, pattern: str) -> str:
    """SQL: an array holding one struct, ``text`` cut into the matches found and the gaps around them."""
    return f"array(struct(split({text}, '{pattern}', -1) AS gaps, regexp_extract_all({text}, '{pattern}', 0) AS found))"


def _spans(kind: str, text: str) -> Column:
    """Valid matches (text, start, end) of ``kind`` in column ``text``, in code points."""
    pattern = FORMATS[kind].replace("\\", "\\\\")
    located = f"""
        transform({_cut(text, pattern)}, cut -> zip_with(
            cut.found, {_starts('cut')}, (m, at) -> struct(m AS text, at AS start, at + length(m) AS end)))[0]"""
    return F.expr(f"filter({located}, m -> m.text IS NOT NULL AND {_VALID[kind]})")


def _listed(spans: str) -> Column:
    """The spans as kind:start:end, by start and then kind."""
    names = "array(" + ", ".join(f"'{k}'" for k in KINDS) + ")"
    return F.expr(
        f"array_join(transform(array_sort({spans}), s -> concat_ws(':', {names}[s.kind], s.start, s.end)), ',')"
    )


def _by_format(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with ``base``: array of (start, kind, end, text) of all formats."""
    clean = F.translate("text", _DOT + _JOIN, _NEITHER * 2)
    dotted = F.when(
        F.col("text").contains("@"), F.regexp_replace(clean, r"(?<=[A-Za-z0-9-])\.(?=[A-Za-z0-9-])", _DOT)
    ).otherwise("")
    joined = F.regexp_replace(clean, "(?<=[0-9])[\\x20-](?=[0-9])", _JOIN)
    has_digits = F.col("text").rlike("[0-9]")
    nothing = F.expr("cast(array() AS array<struct<text: string, start: int, end: int>>)")
    source = {"email": "dotted", "ip": "digits", "card": "joined", "phone": "digits"}
    found = docs.withColumns(
        {"dotted": dotted, "joined": F.when(has_digits, joined).otherwise(""), "digits": F.when(has_digits, clean).otherwise("")}
    ).withColumns({k: F.when(F.col(source[k]) != "", _spans(k, source[k])).otherwise(nothing) for k in KINDS})
    parts = [f"transform({k}, m -> struct(m.start AS start, {i} AS kind, m.end AS end))" for i, k in enumerate(KINDS)]
    return found.select("doc_id", "text", F.expr(f"concat({', '.join(parts)})").alias("base"))


def _candidates(found: DataFrame) -> DataFrame:
    """Identifier-like tokens with their contexts: row, start, end, patterns, token, kind.

    ``kind`` is that of the span found by format that the token overlaps, or null.
    """
    # A token with a digit or an @ and at least six characters.
    token = r"(?<!\\S)(?=\\S{6})[^\\s0-9@]*[0-9@]\\S*"
    # The two words before a token lie in the three gaps before it, or are identifiers between them.
    before = f"""right(concat(
        coalesce(get(c.gaps, i - 2), ''), if(i > 1, '{_IDENTIFIER}', ''), coalesce(get(c.gaps, i - 1), ''),
        if(i > 0, '{_IDENTIFIER}', ''), c.gaps[i]), 80)"""
    after = f"""if(c.gaps[i + 1] rlike '\\\\S', left(c.gaps[i + 1], 80), if(i + 1 < size(c.found), '{_IDENTIFIER}', ''))"""
    tokens = f"""
        transform(transform({_cut('text', token)}, cut -> struct(cut.gaps, cut.found, {_starts('cut')} AS starts)), c -> transform(
            c.found, (m, i) -> struct(
                c.starts[i] AS start, c.starts[i] + length(m) AS end, m AS token, {before} AS before, {after} AS after)))"""
    # Spans are looked up among those near a block of tokens, not among all of the text.
    near = f"""
        transform({tokens}, t -> transform(sequence(0, greatest(size(t) - 1, 0), {BLOCK}), b -> slice(t, b + 1, {BLOCK})))[0]"""
    near = f"""
        transform({near}, block -> struct(block, filter(
            base, s -> s.start < get(block, size(block) - 1).end AND s.end > get(block, 0).start) AS spans))"""
    places = f"""
        flatten(transform({near}, n -> transform(n.block, c -> struct(
            c.start, c.end, c.token, c.before, c.after,
            get(filter(n.spans, s -> s.start < c.end AND s.end > c.start), 0).kind AS kind))))"""
    rows = found.where(F.col("text").rlike("[0-9@]")).select("doc_id", "version", F.explode(F.expr(places)).alias("c"))
    nearest = F.lower(F.regexp_extract("c.before", r"(\S+)\s+$", 1))
    second = F.lower(F.regexp_extract("c.before", r"(\S+)\s+\S+\s+$", 1))
    following = F.lower(F.regexp_extract("c.after", r"^\s*(\S+)", 1))
    patterns = F.array(
        F.when(nearest != "", F.concat(nearest, F.lit(" _"))),
        F.when(second != "", F.concat(second, F.lit(" "), nearest, F.lit(" _"))),
        F.when(following != "", F.concat(F.lit("_ "), following)),
    )
    return rows.select(
        "doc_id", "version", "c.start", "c.end", F.array_compact(patterns).alias("patterns"), "c.token", "c.kind"
    )


def _confident_patterns(candidates: DataFrame) -> DataFrame:
    """(pattern, kind, confidence) of the contexts that nearly always hold one kind of identifier."""
    edges = candidates.select(F.explode("patterns").alias("pattern"), "token", "kind")
    edges = edges.groupBy("pattern", "token").agg(F.max("kind").alias("kind"))
    edges = staged(edges, "contexts")
    # Seeds have score 1; other tokens start at 0 and take the mean of their patterns.
    scored = edges.withColumn("score", F.col("kind").isNotNull().cast("double"))
    for _ in range(ROUNDS):
        patterns = scored.groupBy("pattern").agg(
            F.avg("score").alias("confidence"), F.count("*").alias("instances"), F.max("kind").alias("pattern_kind"),
            F.min("kind").alias("least_kind"),
        ).where(F.col("instances") >= LEAST_INSTANCES)
        passed = edges.join(patterns, "pattern").groupBy("token").agg(F.avg("confidence").alias("passed"))
        scored = staged(
            edges.join(passed, "token", "left").withColumn(
                "score", F.when(F.col("kind").isNotNull(), 1.0).otherwise(F.coalesce("passed", F.lit(0.0)))
            ).drop("passed"),
            "scored-contexts",
        )
    return patterns.where((F.col("confidence") >= CONFIDENCE) & (F.col("pattern_kind") == F.col("least_kind"))).select(
        "pattern", F.col("pattern_kind").alias("kind"), "confidence"
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans, n_discovered.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  The counts and
    the digest cover what the formats find; ``spans`` also lists what the contexts
    add.  Null and empty texts have no spans.  Rows that agree in ``doc_id`` and text
    get the same spans.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    found = _by_format(rows).withColumn("version", F.xxhash64("text"))
    candidates = staged(_candidates(found), "identifier-contexts")
    patterns = staged(_confident_patterns(candidates), "patterns")
    added = (
        candidates.where("kind is null")
        .select("doc_id", "version", "start", "end", F.explode("patterns").alias("pattern"))
        .join(patterns, "pattern")
        .groupBy("doc_id", "version", "start", "end")
        .agg(F.max(F.struct("confidence", "kind")).alias("best"))
        .withColumn("kind", F.col("best.kind"))
        .groupBy("doc_id", "version")
        .agg(F.collect_set(F.struct("start", "kind", "end")).alias("added"))
    )
    spans = found.select("doc_id", "version", "base").join(added, ["doc_id", "version"], "left")
    spans = spans.withColumn("all_spans", F.expr("concat(base, coalesce(added, array()))"))
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = {i})) AS long)").alias(f"n_{k}") for i, k in enumerate(KINDS)]
    return spans.select(
        "doc_id",
        *counts,
        F.sha2(_listed("base"), 256).alias("base_sha256"),
        _listed("all_spans").alias("spans"),
        F.size(F.coalesce("added", F.expr("array()"))).cast("long").alias("n_discovered"),
    )


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document of ``documents``."""
    return find_personal_data(read_table(spark, tables_dir, "documents"))
