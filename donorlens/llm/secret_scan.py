"""Secret scan: fixed patterns, and Markov models of characters for the rest.

Two first-order models are trained from labelled samples, one of random strings
and one of ordinary identifiers.  A candidate string is reported when its
log-likelihood ratio outweighs how rare secrets are.  All work stays in Spark's
own functions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from math import log
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorlens.llm.columns import let, running_sums
from donorlens.llm.sampling import distinct_sample

VALUE = "[A-Za-z0-9+/_.=-]"
# kind: pattern, group whose length counts, least length
PATTERNS = {
    "assign": (rf"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?({VALUE}+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
MODEL_KIND = "random"
SPANS = "array<struct<start: long, rank: int, kind: string, end: long>>"
SYMBOLS = 128
# Share of a pair's probability that comes from its character classes, for pairs the sample lacks.
COARSE = 0.3
NAME_WORDS = 4
# Names as they occur in code, paths and addresses, beside those built from the documents' words.
COMMON_WEIGHT = 200
COMMON_NAMES = """
getElementById addEventListener toLowerCase NullPointerException IllegalArgumentException
AbstractSingletonProxyFactoryBean HttpServletRequest createStatement executeQuery userAccountSettings
src/main/java/com/example/service src/test/resources/application usr/local/share/applications
include/linux/kernel node_modules/react/index build/output/release docs/getting-started/installation
DEFAULT_BUFFER_SIZE MAX_CONNECTION_TIMEOUT LOG_LEVEL_WARNING customer_order_history total_amount_before_tax
how-to-install-the-latest-version top-ten-places-to-visit-this-summer annual-report-2019-final-version
2021-03-14T09-26-53 version-10-2-1-release-notes image-small-1024x768 chapter-12-section-4
ACGTTGCAAGGCCTATCGACTTAGGAATTCCGCATGACTG
"""
# One candidate in a million is taken to be a secret before its characters are seen.
PRIOR_ODDS = 1e-6
SAMPLE_DOCS = 500
SAMPLE_CHARS = 600


@dataclass(frozen=True)
class CharacterModels:
    """Log-likelihood ratio, random against ordinary, of every pair of neighbouring ASCII characters."""

    ratios: tuple[float, ...]

    def score(self, text: Column) -> Column:
        """Sum of the ratios over a string; other characters count as code zero."""
        table = F.split(F.lit(",".join(f"{r:.4f}" for r in self.ratios)), ",").cast("array<double>")

        return F.aggregate(_pairs(text), F.lit(0.0), lambda acc, pair: acc + table[pair])


def _pairs(text: Column) -> Column:
    """Neighbouring characters of a string, each pair as one number below 128 x 128."""
    return let(F.transform(F.split(text, ""), lambda c: F.ascii(c) % SYMBOLS), lambda codes: F.transform(
        F.slice(codes, 2, F.greatest(F.size(codes) - 1, F.lit(0))), lambda b, i: codes[i] * SYMBOLS + b))


def _character_class(code: int) -> tuple[int, int]:
    """Class and its size: lower case, upper case, digits, all others."""
    c = chr(code)
    return (0, 26) if "a" <= c <= "z" else (1, 26) if "A" <= c <= "Z" else (2, 10) if c.isdigit() else (3, 66)


def labelled_strings(docs: DataFrame, text_col: str = "text", max_docs: int = SAMPLE_DOCS) -> DataFrame:
    """Labelled sample ``value, random`` built from a bounded sample of distinct documents.

    At most ``max_docs`` documents are used, and of each the first ``SAMPLE_CHARS`` characters.

    Random strings are digests of the sampled texts in Base64, its upper case and
    hexadecimal writing.  Ordinary strings are the
    documents' words joined the way identifiers, paths and numbered names are, and
    a list of common ones.
    """
    texts = docs.select(F.lit("").alias("group"), F.substring(text_col, 1, SAMPLE_CHARS).alias("text")).where("text is not null")
    sample = distinct_sample(texts, max_docs, F.col("text")).orderBy("place", "text").limit(max_docs).select(F.col("text").alias("t"))
    words = F.expr(r"filter(split(t, '[^A-Za-z0-9]+'), w -> w != '' and not w rlike '[0-9a-fA-F]{16,}|AKIA')")
    groups = F.expr(f"transform(sequence(0, size(w) div {NAME_WORDS} - 1), i -> slice(w, i * {NAME_WORDS} + 1, {NAME_WORDS}))")
    digest = F.sha2(F.concat("t", F.col("salt").cast("string")), 256)
    base64 = F.regexp_replace(F.base64(F.unhex(digest)), "=+$", "")
    random_strings = sample.withColumn("salt", F.explode(F.sequence(F.lit(1), F.lit(8)))).select(
        F.explode(F.array(base64, F.translate(base64, "+/", "-_"), F.upper(base64), digest)).alias("value"))
    names = sample.select(words.alias("w")).where(F.size("w") >= NAME_WORDS).select(F.explode(groups).alias("w"))
    ordinary = names.select(F.explode(F.array(
        F.array_join("w", "_"), F.array_join("w", "-"), F.lower(F.array_join("w", "/")), F.lower(F.array_join("w", "")),
        F.upper(F.array_join("w", "_")), F.array_join(F.transform("w", F.initcap), ""),
        F.concat(F.lower(F.array_join("w", "-")), F.lit("-"), (F.abs(F.hash("w")) % 3000).cast("string")),
        F.abs(F.xxhash64("w")).cast("string"))).alias("value"))
    common = sample.sparkSession.range(COMMON_WEIGHT).select(F.explode(F.split(F.lit(COMMON_NAMES), r"\s+")).alias("value"))
    ordinary = ordinary.union(common)
    return random_strings.withColumn("random", F.lit(True)).union(ordinary.withColumn("random", F.lit(False)))


def train_character_models(samples: DataFrame) -> CharacterModels:
    """Count character pairs of the labelled strings ``value, random``; at most 2 x 128 x 128 counts are collected.

    Rows with a null value or label are left out.  Unless both kinds occur, every ratio is zero.
    """
    pairs = samples.where("value is not null and random is not null").select(
        "random", F.explode(_pairs(F.col("value"))).alias("pair"))
    counts = {(r.random, r.pair): r["count"] for r in pairs.groupBy("random", "pair").count().collect()}
    if len({label for label, _ in counts}) < 2:
        return CharacterModels((0.0,) * SYMBOLS ** 2)
    classes = [_character_class(c) for c in range(SYMBOLS)]
    logs = {}
    for label in (True, False):
        follows = Counter()
        for (kind, pair), n in counts.items():
            if kind == label:
                follows[classes[pair // SYMBOLS][0], classes[pair % SYMBOLS][0]] += n
        for a in range(SYMBOLS):
            own = sum(counts.get((label, a * SYMBOLS + b), 0) for b in range(SYMBOLS))
            after = sum(follows[classes[a][0], c] + 1 for c in range(4))
            for b in range(SYMBOLS):
                coarse = (follows[classes[a][0], classes[b][0]] + 1) / after / classes[b][1]
                fine = counts.get((label, a * SYMBOLS + b), 0) / own if own else coarse
                logs[label, a, b] = log((1 - COARSE) * fine + COARSE * coarse)

    def ratio(a: int, b: int) -> float:
        """Repeated characters and rows of punctuation, as in drawn lines, never speak for a random string."""
        found = logs[True, a, b] - logs[False, a, b]
        return min(found, 0.0) if a == b or classes[a][0] == classes[b][0] == 3 else found

    return CharacterModels(tuple(ratio(a, b) for a in range(SYMBOLS) for b in range(SYMBOLS)))


def _spans(text: Column, kind: str, rank: int, pattern: str, keep: Callable[[Column], Column],
           group: int = 0) -> Column:
    """Kept matches as an array of ``start, rank, kind, end`` (code points, end exclusive).

    Spark returns matches without positions; the text between them gives these.
    """
    def located(hits: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        steps = F.flatten(F.zip_with(gaps, hits, lambda g, h: F.array(F.length(g), F.coalesce(F.length(h), F.lit(0)))))
        values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else hits
        return let(running_sums(steps), lambda at: F.zip_with(
            F.zip_with(hits, F.sequence(F.lit(0), F.size(hits) - 1), lambda h, i: F.struct(
                at[2 * i].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                at[2 * i + 1].alias("end"))),
            values, lambda s, v: F.struct(s.alias("s"), v.alias("v"))))

    found = let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda hits: F.when(
        F.size(hits) > 0, F.transform(F.filter(located(hits), lambda x: keep(x["v"])), lambda x: x["s"])))
    return F.coalesce(found.cast(SPANS), F.array().cast(SPANS))


def _meets(spans: Column, span: Column) -> Column:
    """Whether ``span`` shares a character with any of ``spans``, which are in order and apart: a binary search."""
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(31))))
    before = F.aggregate(steps, F.lit(0).cast("long"), lambda n, step: F.when(
        F.get(spans, n + step - 1)["start"] < span["end"], n + step).otherwise(n))
    return F.coalesce(F.get(spans, before - 1)["end"] > span["start"], F.lit(False))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _found(text: Column, models: CharacterModels) -> dict[str, Column]:
    """Spans of each kind; the last kind is the character models' own."""
    text = F.coalesce(text, F.lit(""))
    found = {}
    for rank, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        found[kind] = _spans(text, kind, rank, pattern, lambda v, n=least: F.length(v) >= n, group)
    found[MODEL_KIND] = _spans(text, MODEL_KIND, len(PATTERNS), CANDIDATE, lambda v: v.rlike("[A-Za-z]")
                               & (models.score(v) > -log(PRIOR_ODDS)))
    return found


def has_secret(text: Column, models: CharacterModels) -> Column:
    """True for texts in which any secret is found; false for null and empty ones."""
    return F.greatest(*map(F.size, _found(text, models).values())) > 0


def scan_secrets(docs: DataFrame, models: CharacterModels, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find secrets in every whole text.

    Returns ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``, one row per
    input row.  The counts and the digest cover the fixed patterns; ``spans`` lists
    these and the strings that only the character models report (kind ``random``),
    as ``kind:start:end`` in order of start.  A null or empty text has none.
    """
    found = docs.select(F.col(id_col).alias("doc_id"), F.struct(
        *(c.alias(k) for k, c in _found(F.col(text_col), models).items())).alias("found"))
    every = F.concat(*(F.col(f"found.{k}") for k in PATTERNS))
    new = F.filter(f"found.{MODEL_KIND}", lambda s: ~reduce(or_, (_meets(F.col(f"found.{k}"), s) for k in PATTERNS)))
    return found.select(
        "doc_id", *(F.size(f"found.{k}").cast("long").alias(f"n_{k}") for k in PATTERNS),
        F.sha2(_written(every), 256).alias("base_sha256"), _written(F.concat(every, new)).alias("spans"))


def secret_models(docs: DataFrame, text_col: str = "text") -> CharacterModels:
    """Character models trained from the labelled strings of these documents."""
    return train_character_models(labelled_strings(docs, text_col))
