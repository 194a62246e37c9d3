"""Which tokens of two tokenizers cover the same text, and how often they do so in a corpus.

Both tokenizers read the whole text first.  Where a token of each ends and the next of
each starts with a space, the text is cut into windows, mostly single words.  The few
windows that make up most text are aligned once and remembered by their token ids.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from donorlens.llm.packing import text_ids
from donorlens.llm.stretches import ranges
from donorlens.session import checkpoint_root

SPACE_MARK = "▁"
CHUNK_CHARS = 300_000
CACHED_CHARS = 4_000_000  # of words whose ids are kept, about 150 MB a worker
NO_IDS = np.empty(0, np.uint32)
ADJACENT_SPACES = re.compile(r"\s\s")
REMEMBERED_IDS = 1_500_000  # token ids in the keys of remembered windows, about 100 MB a worker
SECOND = 1 << 31  # marks ids of the second tokenizer in a window's key
PAIR_SHIFT = 20  # a pair of ids is one number: the first id in the upper bits
BROADCAST_PAIRS = 2_000_000  # about 100 MB; larger pair tables are joined by a shuffle


class Aligner:
    """Encodes texts with a byte-level BPE (first) and a SentencePiece model (second) and aligns the ids."""

    def __init__(self, byte_tokenizer: str, piece_model: str):
        self.byte_tokenizer = byte_tokenizer
        self.merges = text_ids(byte_tokenizer).merges
        self.model = SentencePieceProcessor(model_file=piece_model)
        first = {self.merges.encode_single_token(t): t for t in self.merges.token_byte_values()}
        self.second = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace(SPACE_MARK, " ").encode()
                       for i, p in enumerate(map(self.model.id_to_piece, range(self.model.get_piece_size())))]
        tokens = [first.get(i, b"") for i in range(max(first) + 1)], self.second
        self.lengths = [np.array([len(t) for t in side]) for side in tokens]
        self.spaced = [np.array([t[:1] == b" " for t in side]) for side in tokens]
        # How ids are written within and at the end of a group, for either side.
        self.written = [f"{i}{mark}" for side, marks in zip(tokens, (",|", ",;")) for i in range(len(side)) for mark in marks]
        # No piece reaches from one word or line into the next, so words can be encoded on their own.
        self.separable = not any(b" " in t.lstrip(b" ") or b"\n" in t and len(t) > 1 for t in self.second)
        self.words: tuple[dict[str, bytes], dict[str, bytes]] = {}, {}
        self.word_chars = 0
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.known_ids = 0
        self.texts: list[str] = []
        self.groups, self.links, self.link_ends = array("q"), array("q"), array("q", [0])

    def spell(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both tokenizers, or none where the second does not spell the text after a space; the first always does."""
        second, spelled = self.model.encode(text), " " + text
        if not text or b"".join(map(self.second.__getitem__, second)) != spelled.encode():
            return NO_IDS, NO_IDS
        try:
            first = self.merges.encode_to_numpy(spelled, disallowed_special=())
        except ValueError:  # its pattern search gives up on runs of over a million white spaces
            tokenizer = Tokenizer.from_file(self.byte_tokenizer)
            tokenizer.encode_special_tokens = True
            first = np.array(tokenizer.encode(spelled, add_special_tokens=False).ids, np.uint32)
        return first, np.array(second, np.uint32)

    def learn(self, words: list[str]) -> bool:
        """Encode new words in one text and keep the ids of each; false if the second tokenizer does not spell them."""
        words = ["a", *words]
        spelled = [w if w[0] == "\n" else " " + w for w in words]
        ids = self.spell("".join(spelled)[1:])
        if not len(ids[0]):
            return False
        ends = np.cumsum([len(w.encode()) for w in spelled])
        for known, side, lengths in zip(self.words, ids, self.lengths):
            cuts = (4 * np.searchsorted(np.cumsum(lengths[side]), ends) + 4).tolist()
            raw = side.tobytes()
            known.update(zip(words, (raw[i:j] for i, j in zip([0, *cuts], cuts))))
        self.word_chars += sum(map(len, words))
        return True

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of both tokenizers for whole texts.

        Where no two white spaces touch, both tokenizers treat every word with the space or
        line feed before it on its own, so the ids of known words are put together.
        """
        if self.word_chars > CACHED_CHARS:
            self.words, self.word_chars = ({}, {}), 0
        split = [t.replace("\n", " \n").split(" ") if t and self.separable and SPACE_MARK not in t and not (
            t[0].isspace() or t[-1].isspace() or ADJACENT_SPACES.search(t)) else None for t in texts]
        new = set().union(*filter(None, split)).difference(self.words[0])
        if new and not self.learn(list(new)):
            split = [None] * len(texts)
        return [tuple(np.frombuffer(b"".join(map(known.__getitem__, words)), np.uint32) for known in self.words)
                if words else self.spell(t or "") for t, words in zip(texts, split)]

    def align(self, first: np.ndarray, second: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray) -> None:
        """Align new windows, given one after the other, and remember their groups and links."""
        end_a, end_b = np.cumsum(self.lengths[0][first]), np.cumsum(self.lengths[1][second])
        ends = np.union1d(end_a, end_b)  # every stretch between two ends is one pair of tokens
        a, b = np.searchsorted(end_a, ends), np.searchsorted(end_b, ends)
        shared = ends[(end_a[a] == ends) & (end_b[b] == ends)]
        window_ends = end_a[np.cumsum(sizes_a) - 1]
        self.link_ends.extend((len(self.links) + np.searchsorted(ends, window_ends) + 1).tolist())
        self.links.frombytes((first[a] << PAIR_SHIFT | second[b]).tobytes())
        self.groups.extend(np.diff(np.searchsorted(shared, window_ends) + 1, prepend=0).tolist())

        group_a, group_b = np.searchsorted(shared, end_a), np.searchsorted(shared, end_b)
        after_a, after_b = np.searchsorted(end_a, shared) + 1, np.searchsorted(end_b, shared) + 1
        codes = np.empty(len(first) + len(second), np.int64)
        codes[np.arange(len(first)) + np.concatenate([[0], after_b])[group_a]] = 2 * first + (shared[group_a] == end_a)
        codes[np.arange(len(second)) + after_a[group_b]] = (
            2 * (len(self.lengths[0]) + second) + (shared[group_b] == end_b))
        written = list(map(self.written.__getitem__, codes.tolist()))
        cuts = np.concatenate([[0], np.cumsum(sizes_a + sizes_b)]).tolist()
        self.texts.extend("".join(written[i:j]) for i, j in zip(cuts, cuts[1:]))
        self.known_ids += len(written)

    def windows(self, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the remembered window and first token of every window of a stream of texts."""
        starts = []
        for ids, lengths, spaced in zip((first, second), self.lengths, self.spaced):
            begin = np.cumsum(lengths[ids]) - lengths[ids]
            marked = np.flatnonzero(spaced[ids])
            starts.append((begin[marked], marked))
        _, at_a, at_b = np.intersect1d(starts[0][0], starts[1][0], assume_unique=True, return_indices=True)
        cut_a = np.append(starts[0][1][at_a], len(first))
        cut_b = np.append(starts[1][1][at_b], len(second))
        sizes_a, sizes_b = np.diff(cut_a), np.diff(cut_b)
        # One stream in which every window's first ids are followed by its second ids.
        both = np.empty(len(first) + len(second), np.uint32)
        both[np.arange(len(first)) + np.repeat(cut_b[:-1], sizes_a)] = first
        both[np.arange(len(second)) + np.repeat(cut_a[1:], sizes_b)] = second + SECOND
        raw, cuts = both.tobytes(), (4 * (cut_a + cut_b)).tolist()
        known, before = self.known, len(self.known)
        numbers = np.array([known.setdefault(raw[i:j], len(known)) for i, j in zip(cuts, cuts[1:])], dtype=np.int64)
        new, at = np.unique(numbers, return_index=True)
        at = at[new >= before]
        if len(at):
            self.align(first[ranges(cut_a[at], sizes_a[at])], second[ranges(cut_b[at], sizes_b[at])], sizes_a[at], sizes_b[at])
        return numbers, cut_a[:-1]

    def chunk(self, texts: list[str | None]) -> dict[str, object]:
        """Columns for some texts: token, group and link counts, digests and the distinct pairs of each text."""
        if self.known_ids > REMEMBERED_IDS:
            self.forget()
        ids = self.encode(texts)
        n_a, n_b = (np.array([len(x[k]) for x in ids], dtype=np.int64) for k in (0, 1))
        first, second = (np.concatenate([x[k] for x in ids]).astype(np.int64) for k in (0, 1))
        numbers, at = self.windows(first, second)
        ends = np.searchsorted(at, np.cumsum(n_a))  # every text starts with a window of its own
        begins = np.concatenate([[0], ends[:-1]])
        texts_of = self.texts.__getitem__
        listed = numbers.tolist()
        digests = [hashlib.sha256("".join(map(texts_of, listed[b:e]))[:-1].encode()).hexdigest() if e > b else ""
                   for b, e in zip(begins.tolist(), ends.tolist())]

        link_ends = np.array(self.link_ends)
        sums = [np.concatenate([[0], np.cumsum(x[numbers])]) for x in (np.array(self.groups, dtype=np.int64), np.diff(link_ends))]
        owner = np.repeat(np.arange(len(texts)), ends - begins)
        used, times = np.unique(owner << 32 | numbers, return_counts=True)
        owner, used = used >> 32, used & 0xFFFFFFFF
        sizes = link_ends[used + 1] - link_ends[used]
        pairs = np.array(self.links, dtype=np.int64)[ranges(link_ends[used], sizes)]
        order = np.lexsort((pairs, np.repeat(owner, sizes)))
        pairs, owner, times = pairs[order], np.repeat(owner, sizes)[order], np.repeat(times, sizes)[order]
        new = np.flatnonzero(np.concatenate([[True], (pairs[1:] != pairs[:-1]) | (owner[1:] != owner[:-1])])[:len(pairs)])
        offsets = np.searchsorted(owner[new], np.arange(len(texts) + 1)).astype(np.int32)
        times = np.add.reduceat(times, new) if len(new) else times
        return {"n_a": n_a, "n_b": n_b, "n_groups": sums[0][ends] - sums[0][begins], "n_links": sums[1][ends] - sums[1][begins],
                "groups_sha256": digests,
                "pairs": pa.ListArray.from_arrays(offsets, pairs[new]),
                "times": pa.ListArray.from_arrays(offsets, times.astype(np.int32))}


@lru_cache(maxsize=1)
def aligner(byte_tokenizer: str, piece_model: str) -> Aligner:
    return Aligner(byte_tokenizer, piece_model)


def _chunks(rows: Iterable[tuple[object, str | None]]) -> Iterator[tuple[list, list]]:
    ids, texts, size = [], [], 0
    for row_id, text in rows:
        ids.append(row_id)
        texts.append(text)
        size += len(text or "") + 100
        if size >= CHUNK_CHARS:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def align_texts(docs: DataFrame, byte_tokenizer: str, piece_model: str,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Alignment of every whole text: ``doc_id, row, n_a, n_b, n_groups, n_links, groups_sha256, pairs, times``.

    ``pairs`` holds the distinct linked id pairs of the text and ``times`` how often each
    is linked; ``row`` numbers the input rows, without gaps only within a partition.
    """
    counts = [StructField(c, LongType()) for c in ("row", "n_a", "n_b", "n_groups", "n_links")]
    schema = StructType([StructField("doc_id", docs.schema[id_col].dataType), *counts,
                         StructField("groups_sha256", StringType()),
                         StructField("pairs", ArrayType(LongType())), StructField("times", ArrayType(IntegerType()))])
    types = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool, row = aligner(byte_tokenizer, piece_model), TaskContext.get().partitionId() << 33
        for ids, texts in _chunks((i.as_py(), t.as_py()) for b in batches for i, t in zip(b.column(0), b.column(1))):
            columns = {"doc_id": ids, "row": np.arange(row, row + len(ids)), **tool.chunk(texts)}
            row += len(ids)
            yield pa.RecordBatch.from_arrays([
                c.cast(f.type) if isinstance(c := columns[f.name], pa.Array) else pa.array(c, f.type) for f in types], schema=types)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, count, is_best``: documents that link a pair, and whether no pair of the same first id has more.

    A first id has at most as many pairs as the second vocabulary has ids, so the window stays small.
    """
    counted = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").count()
    most = F.max("count").over(Window.partitionBy(F.shiftright("pair", PAIR_SHIFT)))
    return counted.select("pair", "count", (F.col("count") == most).alias("is_best"))


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: str,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token alignment of every whole text with corpus-wide support of its links.

    Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``, one
    row per input row.  The first tokenizer reads the text after a space, as the second
    one does by itself.  Groups lie between places where tokens of both end; two tokens
    are linked where they share bytes.  A pair's count is the number of rows that link it;
    ``n_best`` counts links to the commonest partner of their first id (ties included) and
    ``count_sum`` adds the counts of all links.  ``groups_sha256`` is the SHA-256 of
    ``a1,a2|b1;a3|b2,b3``.  Null and empty texts, and those that a tokenizer does not
    spell exactly, have zeros and an empty digest.

    Alignments are stored once in the session's shared folder, then joined with the pair
    counts; the pair table is broadcast only while it is small.
    """
    spark = docs.sparkSession
    root = f"{checkpoint_root(spark)}/alignment-{uuid.uuid4().hex}"
    align_texts(docs, byte_tokenizer, piece_model, id_col, text_col).write.option("compression", "zstd").parquet(f"{root}/texts")
    aligned = spark.read.parquet(f"{root}/texts")
    pair_counts(aligned).write.parquet(f"{root}/pairs")
    pairs = spark.read.parquet(f"{root}/pairs")
    links = aligned.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    support = (links.join(F.broadcast(pairs) if pairs.count() <= BROADCAST_PAIRS else pairs, "pair").groupBy("row")
               .agg(F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"),
                    F.sum(F.col("times") * F.col("count")).alias("count_sum")))
    return aligned.drop("pairs", "times").join(support, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"), "groups_sha256")
