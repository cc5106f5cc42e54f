"""Page filter: host and path rules, and gradient-boosted trees for URLs that no rule fits.

A rule names a host, which stands for all its subdomains too, and the beginning of
a path; the longest rule that fits decides.  URLs with a rule's verdict also serve
as labelled examples: trees over lexical features (length, depth, digits, entropy,
parameters, suffix statistics) learn from them and judge the rest.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doclabel.llm.stages import staged
from doclabel.sources.tables import read_table

# (host, beginning of the path, verdict)
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
# The trees are fitted on at most this many labelled URLs, those with the smallest hashes.
TRAINING_URLS = 20_000
TREES = 12
DEPTH = 4
# Probability of a blocked page from which a URL without a rule is blocked.
BLOCKED = 0.7
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = [
    "url_length", "host_length", "labels", "depth", "digit_share", "entropy", "parameters", "secure",
    "suffix_pages", "suffix_blocked",
]


def _fits(host: str, path: str) -> Column:
    within = (F.col("host") == host) | F.col("host").endswith("." + host)
    return within & F.col("path").startswith(path)


def _count(text: Column, characters: str) -> Column:
    """How many characters of ``text`` belong to ``characters``."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _entropy(text: str) -> Column:
    """Bits per character of the column ``text``."""
    share = f"(length({text}) - length(replace({text}, c, ''))) / length({text})"
    return F.expr(f"coalesce(aggregate(array_distinct(split({text}, '')), 0D, (h, c) -> h - if(c = '', 0D, {share} * log2({share}))), 0D)")


def _features(pages: DataFrame) -> DataFrame:
    """Lexical features, and those of the host's last label over all pages."""
    url = F.col("url")
    lexical = pages.withColumns(
        {
            "url_length": F.length(url).cast("double"),
            "host_length": F.length("host").cast("double"),
            "labels": _count(F.col("host"), ".").cast("double"),
            "depth": _count(F.col("path"), "/").cast("double"),
            "digit_share": _count(url, "0123456789") / F.greatest(F.length(url), F.lit(1)),
            "entropy": _entropy("url"),
            "parameters": _count(url, "=").cast("double"),
            "secure": url.startswith("https").cast("double"),
            "suffix": F.substring_index("host", ".", -1),
        }
    )
    blocked = (F.col("rule_verdict") == "block").cast("double")
    suffixes = lexical.groupBy("suffix").agg(
        F.log1p(F.count("*")).alias("suffix_pages"),
        ((F.sum(F.coalesce(blocked, F.lit(0.0))) + 1) / (F.count("rule_verdict") + 2)).alias("suffix_blocked"),
    )
    joined = lexical.join(suffixes, "suffix")
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(joined)


def judge_pages(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """One row per row of ``pages``: page_id, host, path, rule, verdict, block_score.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored.  A null URL,
    or one without "://", has an empty host and path.  Without labelled URLs of both
    verdicts, URLs that no rule fits are allowed.
    """
    url = F.coalesce(F.col("url"), F.lit(""))
    pattern = r"^(?s).*?://([^/?#]*)([^?#]*)"
    pages = pages.select("page_id", url.alias("url")).select(
        "page_id",
        "url",
        F.translate(F.regexp_extract("url", pattern, 1), _UPPER, _LOWER).alias("host"),
        F.regexp_extract("url", pattern, 2).alias("path"),
    )
    ordered = sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))
    pages = pages.select(
        "*",
        F.coalesce(*[F.when(_fits(h, p), F.lit(h + p)) for h, p, _ in ordered]).alias("rule"),
        F.coalesce(*[F.when(_fits(h, p), F.lit(v)) for h, p, v in ordered]).alias("rule_verdict"),
    )
    pages = staged(_features(pages).drop("suffix", *FEATURES), "url-features")
    labelled = pages.where("rule is not null").select(
        "features", (F.col("rule_verdict") == "block").cast("double").alias("label"), F.xxhash64("url").alias("order")
    )
    sample = staged(labelled.orderBy("order").limit(TRAINING_URLS).coalesce(1), "labelled-urls")
    if sample.select("label").distinct().count() == 2:
        trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, maxBins=32, seed=1).fit(sample)
        pages = trees.transform(pages).withColumn("block_score", vector_to_array("probability")[1])
    else:
        pages = pages.withColumn("block_score", F.lit(0.0))
    method = F.when(F.col("block_score") >= BLOCKED, "block").otherwise("allow")
    return pages.select(
        "page_id", "host", "path", "rule", F.coalesce("rule_verdict", method).alias("verdict"), "block_score"
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on every URL of ``pages``."""
    return judge_pages(read_table(spark, tables_dir, "pages").select("page_id", "url"))
