"""Packing of tokenized documents into training sequences of bounded length.

Documents keep their order.  A dynamic programme chooses where sequences end so
that padding plus penalties for cut documents is least; a monotone queue gives
each step its best predecessor within the window.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, LongType, StructField, StructType
from tokenizers import Tokenizer

SEQUENCE_TOKENS = 2048
END_ID = 1
# Penalties, in tokens of padding that one such cut is worth.
SENTENCE_CUT, WORD_CUT = 4, 64
# A sequence of one of these lengths needs no padding; shorter ones would only multiply sequences.
UNPADDED = (1024, 512, 256)
SHORT_SEQUENCE = 2
CHUNK_TOKENS = 256 * SEQUENCE_TOKENS
CARRIED_SEQUENCES = 8
OUTPUT_ROWS = 2_000  # at most 16 MB of ids

# How byte-level BPE vocabularies of this family split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write visible Latin-1 bytes as themselves, the others as U+0100 onwards."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


class TextIds:
    """Ids of whole texts from a byte-level BPE tokenizer.

    In these vocabularies an id is also a merge's rank, which lets the faster
    merge routine of tiktoken stand in for ordinary text; texts that hold special
    strings or endless white space go to the tokenizer itself.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = self.tokenizer.get_added_tokens_decoder()
        self.special = [t.content for t in special.values()]
        symbols = _byte_of_symbol()
        ranks = {bytes(symbols[c] for c in name): i
                 for name, i in self.tokenizer.get_vocab().items() if i not in special}
        self.merges = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.ends_sentence = np.zeros(max([*ranks.values(), *special]) + 1, dtype=bool)
        self.ends_sentence[[i for t, i in ranks.items() if t.endswith((b".", b"!", b"?", b"\n"))]] = True

    def encode(self, text: str) -> bytes:
        """Little-endian 32-bit ids of a text."""
        ids = None
        if not any(s in text for s in self.special):
            try:
                ids = self.merges.encode_to_numpy(text, disallowed_special=())
            except ValueError:  # its pattern search gives up on runs of over a million white spaces
                pass
        if ids is None:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.asarray(ids, dtype="<u4").tobytes()


@lru_cache(maxsize=2)
def text_ids(tokenizer_file: str) -> TextIds:
    return TextIds(tokenizer_file)


def choose_cuts(ends: np.ndarray, penalties: np.ndarray, window: int = SEQUENCE_TOKENS) -> list[int]:
    """Sequence ends with the least padding plus penalties.

    ``ends`` holds the allowed cut positions in rising order, at most ``window``
    apart from each other and from zero; the last one is always cut.
    """
    position, penalty = [0, *ends.tolist()], [0, *penalties.tolist()]
    cost, back = [0] * len(position), [0] * len(position)
    index = {0: 0}
    queue = deque([0])  # candidates whose cost + position rises
    for j in range(1, len(position)):
        at = position[j]
        while at - position[queue[0]] > window:
            queue.popleft()
        i = queue[0]
        best = cost[i] + window - at + position[i]
        for length in UNPADDED:
            k = index.get(at - length)
            if k is not None and cost[k] + SHORT_SEQUENCE < best:
                i, best = k, cost[k] + SHORT_SEQUENCE
        cost[j], back[j], index[at] = best + penalty[j], i, j
        level = cost[j] + at
        while queue and cost[queue[-1]] + position[queue[-1]] >= level:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(position) - 1
    while j:
        cuts.append(position[j])
        j = back[j]
    return cuts[::-1]


def allowed_cuts(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray,
                 window: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """Cut positions and their penalties: document ends, sentence ends, and cuts inside longer sentences."""
    penalties = np.full(len(ids) + 1, -1, dtype=np.int64)
    penalties[1:][ends_sentence[np.minimum(ids, len(ends_sentence) - 1)]] = SENTENCE_CUT
    penalties[doc_ends] = 0
    penalties[0] = 0
    at = np.flatnonzero(penalties >= 0)
    for start, gap in zip(at[:-1][np.diff(at) > window // 2], np.diff(at)[np.diff(at) > window // 2]):
        penalties[start + window // 2:start + gap:window // 2] = WORD_CUT
    at = np.flatnonzero(penalties >= 0)[1:]
    return at, penalties[at]


def pack_stream(docs: Iterable[tuple[object, bytes]], ends_sentence: np.ndarray, first_sequence: int = 0,
                window: int = SEQUENCE_TOKENS, chunk: int = CHUNK_TOKENS) -> Iterator[tuple]:
    """Pieces ``(doc_id, start, length, crc32, doc_tokens, sequence_id, offset, ids)`` of a stream of documents.

    Works on about ``chunk`` tokens at a time; the last sequences of a chunk are
    planned again with the next one, so chunk ends leave no padding.
    """
    held: list[tuple] = []  # (doc_id, ids, tokens that earlier chunks placed)
    sequence, waiting = first_sequence, 0

    def flush(final: bool) -> Iterator[tuple]:
        nonlocal held, sequence, waiting
        lengths = np.array([len(ids) // 4 - done for _, ids, done in held])
        doc_ends = np.cumsum(lengths)
        stream = np.frombuffer(b"".join(ids[4 * done:] for _, ids, done in held), dtype="<u4")
        cuts = choose_cuts(*allowed_cuts(stream, doc_ends, ends_sentence, window), window)
        if not final:
            cuts = cuts[:-CARRIED_SEQUENCES]
        d, at = 0, 0
        for cut in cuts:
            offset = 0
            while at < cut:
                doc_id, ids, done = held[d]
                begin = int(done + at - (doc_ends[d] - lengths[d]))
                n = int(min(cut, doc_ends[d]) - at)
                piece = ids[4 * begin:4 * (begin + n)]
                yield doc_id, begin, n, zlib.crc32(piece), len(ids) // 4, sequence, offset, piece
                at, offset = at + n, offset + n
                d += at == doc_ends[d]
            sequence += 1
        held = [(i, ids, len(ids) // 4 - int(min(doc_ends[k] - at, lengths[k]))) for k, (i, ids, _) in enumerate(held) if k >= d]
        waiting = int(doc_ends[-1]) - at

    for doc_id, ids in docs:
        held.append((doc_id, ids, 0))
        waiting += len(ids) // 4
        if waiting >= chunk:
            yield from flush(False)
    if held:
        yield from flush(True)


def pack_documents(docs: DataFrame, tokenizer_file: str, with_ids: bool = False,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack every document, followed by token ``END_ID``, into sequences of at most 2048 tokens.

    Returns one row per piece of a document: ``doc_id, start, length, ids_crc32,
    doc_tokens, sequence_id, offset`` and, ``with_ids``, the piece's ids as
    little-endian 32-bit numbers.  Every id lies in one piece; pieces fill a
    sequence without gaps.  Null and empty texts are a single end token; repeated
    rows are packed each time they come; an empty table gives an empty result.

    Each task packs its own documents in table order, without a shuffle, and
    numbers sequences by its partition, so a task that runs again gives the same
    rows.  A task holds a few hundred sequences at a time besides its text.
    """
    id_type = docs.schema[id_col].dataType
    schema = StructType([StructField("doc_id", id_type)] + [StructField(c, LongType()) for c in (
        "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")])
    if with_ids:
        schema = schema.add("ids", BinaryType())
    end = np.array([END_ID], dtype="<u4").tobytes()
    out_types = to_arrow_schema(schema).types

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = text_ids(tokenizer_file)

        def encoded():
            for batch in batches:
                for doc_id, text in zip(batch.column(0), batch.column(1)):
                    yield doc_id.as_py(), tokenizer.encode(text.as_py() or "") + end

        pieces = pack_stream(encoded(), tokenizer.ends_sentence, TaskContext.get().partitionId() << 33)
        while rows := list(islice(pieces, OUTPUT_ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), out_types)],
                                             names=schema.names)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(pack, schema)
