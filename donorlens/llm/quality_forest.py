"""Quality rules, and an isolation forest over the statistics behind them.

Documents that random splits separate early are unusual.  How unusual one may be is
set from labelled rows, such that nearly all good ones stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from donorlens.session import checkpoint_root

WINDOW_WORDS = 5
SPACES, SYMBOLS = " \t\n\x0b\x0c\r", "#*$%&|<>"
MIN_WORDS, MAX_REPEAT_PERCENT = 10, 20
TREES, DEPTH = 100, 10
LEAVES = 2 ** DEPTH
SCORE_DIGITS = 5
KEEP_GOOD = 0.999
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_stops", "n_distinct", "n_bars"]
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)


def rule_counts(text: str | None) -> tuple[int, ...]:
    """The counts of ``COUNTS`` for one whole text; all zero when it is null or empty."""
    text = text or ""
    data = text.encode()
    words = data.split()
    hashes = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    repeated, windows = 0, len(words) - WINDOW_WORDS + 1
    if windows > 1:
        with np.errstate(over="ignore"):
            mixed = sum(hashes[i:i + windows] * m for i, m in enumerate(_MIX))
        _, which, often = np.unique(mixed, return_inverse=True, return_counts=True)
        if len(often) < windows:
            marks, covered = often[which] > 1, np.zeros(len(words), dtype=bool)
            for i in range(WINDOW_WORDS):
                covered[i:i + windows] |= marks
            repeated = int(covered.sum())
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    chars = len(text) - sum(map(text.count, SPACES))
    codes = np.frombuffer(data, dtype=np.uint8)
    upper = int(np.count_nonzero((codes >= ord("A")) & (codes <= ord("Z"))))
    return (len(words), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated, len(lines),
            upper, sum(map(text.count, ".!?")), len(np.unique(hashes)), text.count("|"))


_counts_type = StructType()
for _name in COUNTS:
    _counts_type = _counts_type.add(_name, LongType())


@F.pandas_udf(_counts_type)
def counts(text: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([rule_counts(t) for t in text], columns=COUNTS, dtype="int64")


def features(table: pd.DataFrame) -> np.ndarray:
    """Shares and logarithms of the counts, comparable between short and long texts."""
    words, chars = np.maximum(table.n_words, 1), np.maximum(table.word_chars, 1)
    return np.column_stack([
        np.log1p(table.n_words), chars / words, table.n_symbols / chars, table.n_dup_lines / np.maximum(table.n_lines, 1),
        table.n_repeat_words / words, table.n_upper / chars, table.n_stops / words, table.n_distinct / words ** 0.9,
        table.n_bars / words])


def _average_path(rows: np.ndarray | float) -> np.ndarray:
    """Mean path length of an unsuccessful search among so many rows."""
    n = np.maximum(rows, 2)
    return np.where(np.asarray(rows) < 2, 0.0, 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n)


@dataclass
class IsolationForest:
    """Full trees of random splits, in arrays of shape (trees, nodes); node i has children 2i + 1 and 2i + 2.

    ``path`` holds the path length of each tree's leaves.  The splits depend on the range of the
    features alone, so rows are only counted, each on its own, and any number of them can be learned.
    """

    feature: np.ndarray
    split: np.ndarray
    path: np.ndarray | None = None
    rows: int = 0

    @classmethod
    def draw(cls, box: np.ndarray, seed: int = 11) -> "IsolationForest":
        """Random splits within ``box`` (least and largest value of each feature)."""
        rng = np.random.default_rng(seed)
        low, high = (np.broadcast_to(end, (TREES, 1, box.shape[1])) for end in box)
        features, splits = [], []
        for level in range(DEPTH):
            varied = high > low
            f = np.argmax(rng.random(varied.shape) * varied, axis=2)[..., None]
            least, most = np.take_along_axis(low, f, 2), np.take_along_axis(high, f, 2)
            split = least + rng.random(f.shape) * (most - least)
            cut = np.arange(box.shape[1]) == f
            low = np.stack([low, np.where(cut, split, low)], axis=2).reshape(TREES, -1, box.shape[1])
            high = np.stack([np.where(cut, split, high), high], axis=2).reshape(TREES, -1, box.shape[1])
            features.append(f[..., 0])
            splits.append(split[..., 0])
        return cls(np.concatenate(features, axis=1), np.concatenate(splits, axis=1))

    def leaves(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree, the number of the leaf that every row falls into."""
        every = np.arange(len(x))
        for feature, split in zip(self.feature, self.split):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[every, feature[node]] >= split[node])
            yield node - len(feature)

    def count(self, x: np.ndarray) -> np.ndarray:
        """Rows in every leaf, shape (trees, leaves)."""
        return np.array([np.bincount(leaf, minlength=LEAVES) for leaf in self.leaves(x)])

    def learn(self, count: np.ndarray) -> None:
        """Set the path lengths from the rows in every leaf; a branch with fewer than two ends there."""
        self.rows, self.path = int(count[0].sum()), DEPTH + _average_path(count)
        for level in reversed(range(DEPTH)):
            inside = np.repeat(count.reshape(TREES, 2 ** level, -1).sum(axis=2), LEAVES >> level, axis=1)
            self.path = np.where(inside < 2, level, self.path)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Between 0 and 1, higher for rows that are isolated earlier."""
        total = np.zeros(len(x))
        for path, leaf in zip(self.path, self.leaves(x)):
            total += path[leaf]
        return np.round(2.0 ** (-total / TREES / float(_average_path(self.rows))), SCORE_DIGITS)


def calibrated_threshold(score: np.ndarray, good: np.ndarray, bad: np.ndarray) -> float:
    """Score above which documents go: best separates the labels while ``KEEP_GOOD`` of the good rows stay.

    ``good`` and ``bad`` are the numbers of rows with each ``score``.  Infinite, so that nothing goes,
    when labels of either kind are missing or the score does not separate them.
    """
    if not good.sum() or not bad.sum():
        return float("inf")
    order = np.argsort(score)
    cuts, kept_good, kept_bad = score[order], np.cumsum(good[order]) / good.sum(), np.cumsum(bad[order]) / bad.sum()
    gain = np.where(kept_good >= KEEP_GOOD, kept_good - kept_bad, -1.0)
    best = int(np.argmax(gain))
    if gain[best] <= 0:
        return float("inf")
    return float((cuts[best] + cuts[min(best + 1, len(cuts) - 1)]) / 2)


def feature_ranges(table: DataFrame) -> np.ndarray:
    """Least and largest value of each feature over all rows of counts, shape (2, features)."""
    n = features(pd.DataFrame([[0] * len(COUNTS)], columns=COUNTS)).shape[1]
    names = [f"{end}_{i}" for end in ("low", "high") for i in range(n)]

    def extremes(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                x = features(part)
                yield pd.DataFrame([np.concatenate([x.min(axis=0), x.max(axis=0)])], columns=names)

    found = table.select(*COUNTS).mapInPandas(extremes, ", ".join(f"{name} double" for name in names))
    return np.array(found.agg(*map(F.min, names[:n]), *map(F.max, names[n:])).first(), dtype=float).reshape(2, n)


def leaf_counts(forest: IsolationForest, table: DataFrame) -> np.ndarray:
    """Rows of counts in every leaf of the forest, over the whole table."""
    def tally(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((TREES, LEAVES), dtype=np.int64)
        for part in parts:
            total += forest.count(features(part))
        leaf = np.flatnonzero(total)
        yield pd.DataFrame({"leaf": leaf, "n": total.ravel()[leaf]})

    found = table.select(*COUNTS).mapInPandas(tally, "leaf long, n long").groupBy("leaf").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(TREES * LEAVES)
    total[found.leaf.to_numpy(dtype=np.int64)] = found.n
    return total.reshape(TREES, LEAVES)


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rule counts and verdict of every whole text.

    ``labels`` holds ``doc_id, quality`` (1 good, 0 bad); null labels are left out.
    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, anomaly``, one row per input row.  A null or empty text has no words
    and fails.  The forest learns every document labelled good, or every document when none
    is, and the threshold comes from all labelled ones; only counts per leaf and per score
    are collected.
    """
    checkpoint_root(docs.sparkSession)
    table = docs.select(F.col(id_col).alias("doc_id"), counts(text_col).alias("c")).select("doc_id", "c.*").withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    table = table.checkpoint()
    passed = table.where("not base_failed")
    known = labels.where("quality is not null").select("doc_id", "quality").dropDuplicates(["doc_id"])
    rated = passed.join(known, "doc_id")
    forest, threshold, box = None, float("inf"), feature_ranges(passed)
    if not np.isnan(box).any():
        forest = IsolationForest.draw(box)
        learned = leaf_counts(forest, rated.where("quality > 0"))
        forest.learn(learned if learned.any() else leaf_counts(forest, passed))

    @F.pandas_udf(DoubleType())
    def anomaly(part: pd.DataFrame) -> pd.Series:
        return pd.Series(forest.score(features(part)) if forest else np.zeros(len(part)))

    score = anomaly(F.struct(*COUNTS)).alias("anomaly")
    if forest:
        by_score = rated.select(score, "quality").groupBy("anomaly").agg(
            F.count_if(F.col("quality") > 0).alias("good"), F.count_if(F.col("quality") <= 0).alias("bad")).toPandas()
        threshold = calibrated_threshold(*(by_score[c].to_numpy() for c in ("anomaly", "good", "bad")))
    return table.select("*", score).select(
        "doc_id", *COUNTS[:5], "base_failed", (~F.col("base_failed") & (F.col("anomaly") <= threshold)).alias("kept"), "anomaly")
