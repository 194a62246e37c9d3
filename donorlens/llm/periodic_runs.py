"""Stretches of text that repeat themselves: the same few words, lines or passages over and over.

A run is a stretch of consecutive words that repeats with a period at least three
times and cannot be extended.  Runs are found with string synchronising sets: at
each scale, hashes select positions that depend only on the words right after
them, so equal surroundings select equal positions.  In a run these positions come
back after one period, and two neighbouring positions with equal contexts propose
it.  Stretches that repeat much faster than the scale have no such positions;
smaller scales have found them before, and the smallest periods are compared directly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from donorlens.llm.stretches import Hashes, mixed, window_minima

MIN_WORDS = 24
MIN_REPEATS = 3
DIRECT_PERIODS = MIN_WORDS // MIN_REPEATS  # runs of longer periods have at least MIN_WORDS words anyway
CHUNK_WORDS = 500_000  # words handled at a time; a longer text makes a chunk of its own

_NONE = np.uint64(2**64 - 1)


def _direct_runs(words: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of all stretches with this period that hold it ``MIN_REPEATS`` times."""
    same = np.zeros(max(len(words) - period, 0) + 2, dtype=np.int8)
    same[1:-1] = words[:-period] == words[period:]
    edges = np.flatnonzero(np.diff(same))
    start, end = edges[::2], edges[1::2] + period
    long = end - start >= MIN_REPEATS * period
    return start[long], end[long]


def _common(hashes: Hashes, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many words after (``step`` 1) or before (-1) the positions ``a`` and ``b`` agree, at most ``most``."""
    length = np.zeros(len(a), np.int64)
    for k in reversed(range(int(most.max(initial=0)).bit_length())):
        longer = length + (1 << k)
        ok = np.flatnonzero(longer <= most)
        x, y, n = a[ok], b[ok], longer[ok]
        equal = hashes.of(x, x + n) == hashes.of(y, y + n) if step > 0 else hashes.of(x - n, x) == hashes.of(y - n, y)
        length[ok[equal]] = n[equal]
    return length


def _proposed(hashes: Hashes, n: int, low: int, high: int, fast: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and periods from ``low`` to ``high`` that equal contexts propose.

    ``fast`` marks positions where a stretch as long as the scale repeats within a
    third of it.  The scale and the context are as long as a run of three periods
    allows, which also makes the nearest equal context lie one period away.
    """
    scale = 2 * low - high
    ids = hashes.of_all(scale, n)
    ids[fast[:len(ids)]] = _NONE
    least = window_minima(ids, scale + 1)
    chosen = (least != _NONE) & ((least == ids[:len(least)]) | (least == ids[scale:scale + len(least)]))
    at = np.flatnonzero(chosen[:max(0, n + 1 - high)])
    context = hashes.of(at, at + high)
    order = np.lexsort((at, context))
    at, context = at[order], context[order]
    gap = np.diff(at)
    found = np.flatnonzero((context[1:] == context[:-1]) & (gap >= low) & (gap <= high))
    return at[found], gap[found]


def runs_of_words(texts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """All runs ``(start, length, period)`` of every text, given as word numbers, by start and period."""
    by_length = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    lengths = np.array([len(texts[i]) for i in by_length], dtype=np.int64)
    begins = np.concatenate([[0], np.cumsum(lengths + 1)])
    stream = np.empty(begins[-1], np.int64)
    stream[begins[1:] - 1] = -1 - np.arange(len(texts))  # each text ends in a word that no other place has
    for i, begin, length in zip(by_length, begins, lengths):
        stream[begin:begin + length] = texts[i]
    hashes = Hashes(mixed(stream.astype(np.uint64)))
    shortest: dict[tuple[int, int], int] = {}  # a stretch also repeats with multiples of its period

    def add(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> None:
        for s, e, p in sorted(zip(start.tolist(), end.tolist(), period.tolist()), key=lambda x: x[2]):
            if (s, e) not in shortest and np.array_equal(stream[s:e - p], stream[s + p:e]):
                shortest[s, e] = p

    for period in range(1, DIRECT_PERIODS + 1):
        start, end = _direct_runs(stream, period)
        add(start, end, np.full(len(start), period))
    low = DIRECT_PERIODS + 1
    while lengths.max(initial=0) >= MIN_REPEATS * low:
        high = (16 * low - 3) // 11
        scale = 2 * low - high
        n = int(begins[np.searchsorted(-lengths, -MIN_REPEATS * low, side="right")])  # shorter texts come last
        marks = np.zeros(n + 1, np.int32)
        for (s, e), p in shortest.items():
            if 3 * p <= scale <= e - s and s < n:
                marks[s] += 1
                marks[e - scale + 1] -= 1
        at, period = _proposed(hashes, n, low, high, np.cumsum(marks) > 0)
        after = _common(hashes, at, at + period, n - at - period, 1)
        before = _common(hashes, at, at + period, at, -1)
        found = np.unique(np.stack([at - before, at + period + after, period]), axis=1)
        add(*found[:, found[1] - found[0] >= MIN_REPEATS * found[2]])
        low = high + 1

    result: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for (s, e), p in shortest.items():
        if e - s >= MIN_WORDS:
            k = int(np.searchsorted(begins, s, side="right")) - 1
            result[by_length[k]].append((s - int(begins[k]), e - s, p))
    return [sorted(r, key=lambda x: (x[0], x[2])) for r in result]


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by spaces, each run reduced to its first period."""
    if runs:
        marks = np.zeros(len(words) + 1, np.int32)
        for start, length, period in runs:
            marks[start + period] += 1
            marks[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(marks[:-1]) == 0)]
    return b" ".join(words).decode()


def _chunks(rows: Iterable[tuple[object, str | None]]) -> Iterator[list[tuple[object, list[bytes]]]]:
    held, size = [], 0
    for row_id, text in rows:
        words = (text or "").encode().split()  # bytes split at the six ASCII white spaces only
        held.append((row_id, words))
        size += len(words)
        if size >= CHUNK_WORDS:
            yield held
            held, size = [], 0
    if held:
        yield held


def find_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All periodic runs of every whole text, and the text with each run reduced to one period.

    Returns ``doc_id, runs, collapsed``, one row per input row.  ``runs`` lists
    ``start, length, period`` in words, by start and then period: every stretch of at
    least 24 words that holds its smallest period three times or more and that no
    neighbouring word extends.  ``collapsed`` joins the remaining words by one space;
    a word goes if any run contains it after that run's first period.  A null, empty
    or blank text has no runs and an empty ``collapsed``; repeated rows give equal results.
    """
    run = StructType([StructField(c, LongType()) for c in ("start", "length", "period")])
    schema = StructType([StructField("doc_id", docs.schema[id_col].dataType),
                         StructField("runs", ArrayType(run)), StructField("collapsed", StringType())])
    types = to_arrow_schema(schema)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((i.as_py(), t.as_py()) for b in batches for i, t in zip(b.column(0), b.column(1)))
        for chunk in _chunks(rows):
            numbers: dict[bytes, int] = {}
            texts = [np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64) for _, words in chunk]
            found = runs_of_words(texts)
            yield pa.RecordBatch.from_arrays([
                pa.array([i for i, _ in chunk], types.field(0).type),
                pa.array([[dict(zip(run.names, r)) for r in runs] for runs in found], types.field(1).type),
                pa.array([without_repeats(words, runs) for (_, words), runs in zip(chunk, found)], types.field(2).type),
            ], schema=types)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(search, schema)
