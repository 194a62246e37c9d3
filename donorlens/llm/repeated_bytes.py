"""Remove passages that occur more than once anywhere in a corpus, by a distributed merge sort of suffixes.

A passage is any string of ``LENGTH`` bytes.  Which of its first ``WINDOW`` bytes is its
anchor depends on the passage alone (the least hash of eight bytes), so equal passages
have equal anchors, and neighbouring passages mostly share one.  Only suffixes that start
at anchors are sorted:

1. Texts are packed into blocks.  Every block sends hashes of the bytes that follow its
   anchors; anchors whose hash occurs once in the corpus start nothing that repeats.
2. The other suffixes are sorted within their block and exchanged as front-coded runs:
   each suffix without the prefix it shares with the one before.
3. Loser trees merge the runs.  They keep how many bytes each suffix shares with the last
   one put out and never compare those bytes again.  Suffixes that share enough bytes are
   next to each other then, and the bytes before their anchors tell which passages repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from donorlens.llm.stretches import Hashes, mixed, ranges, window_minima
from donorlens.session import checkpoint_root

LENGTH = 200
WINDOW = 100
SHARED = LENGTH - WINDOW + 1  # bytes after an anchor that all its passages hold
BLOCK_BYTES = 2_000_000
PART_BYTES = 16_000_000  # of text whose suffixes are merged together
CROWDED = 20_000  # anchors with the same bytes after them; beyond this, passages are dealt out one by one

_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))
_UPPER = np.uint64(0xFFFFFFFF00000000)
_LOWER = np.uint64(0xFFFFFFFF)
_CODEC = pa.Codec("zstd", 1)
UNIQUE, REPEATED, MANY = 0, 1, 2


def _packed(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + _CODEC.compress(data, asbytes=True)


def _unpacked(data: bytes) -> bytes:
    return _CODEC.decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True)


class Block:
    """Some texts one after the other, and their anchors.

    Anchor ``at[i]`` serves the passages that start from ``low[i]`` to ``high[i]``.
    """

    def __init__(self, data: bytes, sizes: np.ndarray):
        self.data, self.sizes = data, sizes
        self.text = np.frombuffer(data, np.uint8)
        starts = np.cumsum(sizes) - sizes
        long = sizes >= LENGTH
        place = ranges(starts[long], sizes[long] - LENGTH + 1)
        self.hashes = Hashes(_BYTE_VALUES[self.text])
        n = len(data)
        padded = np.concatenate([self.text, np.zeros(15, np.uint8)])
        grams = np.empty((n + 7) // 8 * 8, np.uint64)
        for shift in range(8):
            grams[shift::8] = padded[shift:shift + len(grams)].view("<u8")
        grams = mixed(grams[:n]) & _UPPER | np.arange(n, dtype=np.uint64)
        anchor = (window_minima(grams, WINDOW)[place] & _LOWER).astype(np.int64) if len(place) else place
        first = np.flatnonzero(np.diff(anchor, prepend=-1) | (np.diff(place, prepend=-1) != 1))
        self.at, self.low = anchor[first], place[first]
        self.high = place[np.append(first[1:], len(place)) - 1] if len(place) else place
        self.keys = self.hashes.of(self.at, self.at + SHARED)

    def dealt_keys(self, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct keys by part, how often each occurs, the part of each, and each anchor's place among them."""
        keys, place, count = np.unique(self.keys, return_inverse=True, return_counts=True)
        part = (keys % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        return keys[order], count[order], part[order], rank[place]

    def suffixes(self, status: np.ndarray, parts: int) -> dict[int, tuple[list, np.ndarray, np.ndarray, np.ndarray]]:
        """Distinct suffixes of repeated anchors by part, sorted: ``(after, before)`` the anchor.

        With them: whether a suffix occurs twice in the block, and for each occurrence its
        place among them and the first of its passages.
        """
        keep, spread = status == REPEATED, status == MANY
        single = ranges(self.low[spread], self.high[spread] - self.low[spread] + 1)
        at, low, high = (np.concatenate([x[keep], single]) for x in (self.at, self.low, self.high))
        part = (np.concatenate([self.keys[keep], self.hashes.of(single, single + LENGTH)]) % np.uint64(parts)).astype(np.int64)
        data, found = self.data, {}
        for p, a, b, c in zip(part.tolist(), at.tolist(), low.tolist(), high.tolist()):
            found.setdefault(p, {}).setdefault((data[a:c + LENGTH], data[b:a]), []).append(b)
        result = {}
        for p, places in found.items():
            strings = sorted(places)
            sizes = np.array([len(places[s]) for s in strings])
            result[p] = (strings, sizes > 1, np.repeat(np.arange(len(strings)), sizes),
                         np.array([b for s in strings for b in places[s]]))
        return result


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that agree on their first ``known`` bytes."""
    n = min(len(a), len(b))
    differing = int.from_bytes(a[known:n]) ^ int.from_bytes(b[known:n])
    return n - (differing.bit_length() + 7) // 8


def front_coded(strings: list[tuple[bytes, bytes]], twice: np.ndarray) -> bytes:
    """A sorted run as bytes; of every suffix only what follows the prefix shared with the one before."""
    shared, last = [], b""
    for after, _ in strings:
        shared.append(common_prefix(last, after))
        last = after
    sizes = np.array([shared, [len(a) for a, _ in strings], [len(b) for _, b in strings], twice], dtype="<u2")
    tails = b"".join(a[s:] for (a, _), s in zip(strings, shared))
    return _packed(len(strings).to_bytes(4, "little") + sizes.tobytes() + tails + b"".join(b for _, b in strings))


def read_run(run: bytes) -> Iterator[tuple[int, bytes, bytes, int]]:
    """Shared prefix length, suffix, bytes before the anchor, and 2 if the block has it twice, else 1."""
    data = _unpacked(run)
    n = int.from_bytes(data[:4], "little")
    shared, after, before, twice = np.frombuffer(data, "<u2", 4 * n, 4).reshape(4, n).astype(np.int64)
    tail, head, last = 4 + 8 * n, 4 + 8 * n + int((after - shared).sum()), b""
    for s, a, b, t in zip(shared.tolist(), after.tolist(), before.tolist(), twice.tolist()):
        last = last[:s] + data[tail:tail + a - s]
        yield s, last, data[head:head + b], 1 + t
        tail, head = tail + a - s, head + b


def merge_runs(runs: list[Iterator[tuple[int, bytes, bytes, int]]]) -> Iterator[tuple[int, int, bytes, bytes, int]]:
    """Merge sorted runs: ``run, shared, suffix, before, times`` with the prefix shared with the suffix before.

    A loser tree whose players know how many bytes they share with the last winner.  More
    shared bytes win without a look at the text; equal numbers are compared from there on.
    """
    end = (-1, b"", b"", 0)  # loses against every suffix
    size = 1 << max(len(runs) - 1, 0).bit_length()
    heads = [next(r, end) for r in runs] + [end] * (size - len(runs))
    known = [h[0] for h in heads]
    losers = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser then knows what it shares with the winner."""
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        if known[a] < 0:
            return a, b
        x, y = heads[a][1], heads[b][1]
        shared = common_prefix(x, y, known[a])
        if x[shared:shared + 1] > y[shared:shared + 1]:
            a, b = b, a
        known[b] = shared
        return a, b

    best = list(range(size))
    for level in reversed(range(size.bit_length() - 1)):
        for k in range(1 << level):
            best[k], losers[(1 << level) + k] = play(best[2 * k], best[2 * k + 1])
    winner = best[0]
    while known[winner] >= 0:
        _, suffix, before, times = heads[winner]
        yield winner, known[winner], suffix, before, times
        heads[winner] = next(runs[winner], end)
        mine = known[winner] = heads[winner][0]
        node = (winner + size) >> 1
        while node:
            other = losers[node]
            if known[other] > mine:
                losers[node], winner = winner, other
                mine = known[winner]
            elif known[other] == mine:
                winner, losers[node] = play(winner, other)
                mine = known[winner]
            node >>= 1


def repeated_passages(group: list[tuple[int, bytes, bytes, int]]) -> list[bytes | None]:
    """For suffixes that follow each other and share ``SHARED`` bytes: a flag for each passage, first passage first.

    A group's entries are ``shared, suffix, before, times``.  A passage that starts ``d``
    bytes before the anchor repeats if another suffix has the same ``LENGTH - d`` bytes
    after and ``d`` bytes before.
    """
    times: dict[tuple[bytes, bytes], int] = {}
    for _, after, before, n in group:
        times[after, before] = times.get((after, before), 0) + n
    flags = {key: bytes([n > 1]) * (len(key[0]) + len(key[1]) - LENGTH + 1) for key, n in times.items()}
    if len(times) > 1 and 1 in times.values():
        alike = [0] * WINDOW  # by d: the first suffix with the same LENGTH - d bytes
        seen: dict[tuple[int, bytes], tuple[bytes, bytes] | None] = {}
        repeats: dict[tuple[bytes, bytes], set[int]] = {}
        done = set()
        for number, (shared, after, before, _) in enumerate(group):
            if shared < LENGTH:
                alike[:LENGTH - shared] = [number] * min(LENGTH - shared, WINDOW)
            key = after, before
            if key in done:
                continue
            done.add(key)
            for d in range(LENGTH - len(after), len(before) + 1):
                passage = alike[d] * WINDOW + d, before[len(before) - d:]
                if passage in seen:
                    repeats.setdefault(key, set()).add(d)
                    if other := seen[passage]:
                        repeats.setdefault(other, set()).add(d)
                        seen[passage] = None
                else:
                    seen[passage] = key
        for key, places in repeats.items():
            if times[key] == 1:
                flags[key] = bytes(len(key[1]) - i in places for i in range(len(flags[key])))
    return [flags[after, before] for _, after, before, _ in group]


def merged_flags(runs: list[bytes]) -> list[bytes]:
    """Merge front-coded runs; for each run, the flags of the passages of its suffixes in order."""
    flags: list[list[bytes]] = [[] for _ in runs]
    group: list[tuple[int, bytes, bytes, int]] = []
    owners: list[int] = []

    def settle() -> None:
        for owner, found in zip(owners, repeated_passages(group)):
            flags[owner].append(found)
        group.clear()
        owners.clear()

    for owner, shared, after, before, times in merge_runs([read_run(r) for r in runs]):
        if shared < SHARED and group:
            settle()
        group.append((shared, after, before, times))
        owners.append(owner)
    if group:
        settle()
    return [np.packbits(np.frombuffer(b"".join(f), np.uint8)).tobytes() for f in flags]


def _map_blocks(blocks: DataFrame, schema: StructType, work) -> DataFrame:
    """Apply ``work(row, block)``, which gives tuples, to every block."""
    types = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k] for name in batch.schema.names}
                rows = list(work(row, Block(_unpacked(row["data"].as_py()), np.array(row["sizes"].as_py(), dtype=np.int64))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in rows], f.type) for i, f in enumerate(types)], schema=types)

    return blocks.mapInArrow(run, schema)


def _merge_parts(sent: DataFrame, merge) -> DataFrame:
    """Answer what blocks sent to each part; ``merge`` gets all of a part and returns one answer per sender."""
    def run(table: pa.Table) -> pa.Table:
        return table.set_column(table.schema.get_field_index("sent"), "sent",
                                pa.array(merge(table["sent"].to_pylist()), pa.binary()))

    return sent.groupBy("part").applyInArrow(run, sent.schema)


def text_blocks(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``block, ids, sizes, data``: whole texts packed one after the other into about ``BLOCK_BYTES``."""
    schema = StructType([StructField("block", LongType()), StructField("ids", ArrayType(docs.schema[id_col].dataType)),
                         StructField("sizes", ArrayType(IntegerType())), StructField("data", BinaryType())])
    types = to_arrow_schema(schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, texts, size = TaskContext.get().partitionId() << 33, [], [], 0

        def block() -> pa.RecordBatch:
            values = number, ids, [len(t) for t in texts], _packed(b"".join(texts))
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, types)], schema=types)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids.append(doc_id.as_py())
                texts.append((text.as_py() or "").encode())
                size += len(texts[-1])
                if size >= BLOCK_BYTES:
                    yield block()
                    number, ids, texts, size = number + 1, [], [], 0
        if ids:
            yield block()

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(pack, schema)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", crowded: int = CROWDED) -> DataFrame:
    """Cut every passage of ``LENGTH`` bytes that starts anywhere else too out of every whole text.

    Returns ``doc_id, n_bytes, spans, kept``, one row per input row: the removed stretches
    of the UTF-8 text as ``start, end`` (end exclusive), and the remaining bytes.  All
    occurrences go, the first included; passages are looked up in the input, may overlap and
    never cross texts.  A null text counts as empty; texts shorter than ``LENGTH`` stay whole.

    Blocks and the answers about their keys are stored in the session's checkpoint folder.
    ``crowded`` is the number of equal anchors from which their passages are dealt out one
    by one, instead of being compared in one task.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    blocks = text_blocks(docs, id_col, text_col).checkpoint()
    total = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x))).first()[0] or 0
    parts = total // PART_BYTES + 1
    message = StructType([StructField("block", LongType()), StructField("part", LongType()), StructField("sent", BinaryType())])

    def answered(answers: DataFrame, name: str) -> DataFrame:
        """One column more in the blocks: each part's answer."""
        return answers.groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("part", "sent"))).alias(name))

    def send_keys(row: dict, block: Block) -> Iterator[tuple]:
        keys, count, part, _ = block.dealt_keys(parts)
        cuts = np.flatnonzero(np.diff(part, prepend=-1, append=parts))
        for i, j in zip(cuts, cuts[1:]):
            yield row["block"].as_py(), int(part[i]), keys[i:j].tobytes() + count[i:j].astype("<u4").tobytes()

    def merge_keys(sent: list[bytes]) -> list[bytes]:
        sizes = [len(s) // 12 for s in sent]
        keys = np.concatenate([np.frombuffer(s, "<u8", n) for s, n in zip(sent, sizes)])
        count = np.concatenate([np.frombuffer(s, "<u4", n, 8 * n) for s, n in zip(sent, sizes)])
        distinct, place = np.unique(keys, return_inverse=True)
        count = np.bincount(place, count, len(distinct))
        status = ((count > 1).astype(np.uint8) + (count > crowded))[place]
        return [s.tobytes() for s in np.split(status, np.cumsum(sizes)[:-1])]

    def suffixes(row: dict, block: Block) -> dict:
        answers = dict(row["keys"].as_py() or [])
        status = np.frombuffer(b"".join(answers[p] for p in sorted(answers)), np.uint8)
        return block.suffixes(status[block.dealt_keys(parts)[3]], parts)

    def send_suffixes(row: dict, block: Block) -> Iterator[tuple]:
        for part, (strings, twice, _, _) in suffixes(row, block).items():
            yield row["block"].as_py(), part, front_coded(strings, twice)

    run = StructType([StructField("start", LongType()), StructField("end", LongType())])
    result = StructType([StructField("doc_id", docs.schema[id_col].dataType), StructField("n_bytes", LongType()),
                         StructField("spans", ArrayType(run)), StructField("kept", BinaryType())])

    def cut(row: dict, block: Block) -> Iterator[tuple]:
        answers = dict(row["flags"].as_py() or [])
        edges = np.zeros(len(block.data) + 1, np.int32)
        for part, (strings, _, place, low) in suffixes(row, block).items():
            sizes = np.array([len(a) + len(b) - LENGTH + 1 for a, b in strings])
            flags = np.unpackbits(np.frombuffer(answers[part], np.uint8))
            starts = (np.cumsum(sizes) - sizes)[place]
            hit = ranges(low, sizes[place])[flags[ranges(starts, sizes[place])] > 0]
            edges[hit] += 1
            edges[hit + LENGTH] -= 1
        gone = np.cumsum(edges[:-1]) > 0
        start = 0
        for doc_id, size in zip(row["ids"].as_py(), block.sizes.tolist()):
            mine = gone[start:start + size]
            bounds = np.flatnonzero(np.diff(mine, prepend=False, append=False)).tolist() if mine.any() else []
            kept = block.text[start:start + size][~mine].tobytes()
            yield doc_id, size, [{"start": i, "end": j} for i, j in zip(bounds[::2], bounds[1::2])], kept
            start += size

    keys = answered(_merge_parts(_map_blocks(blocks, message, send_keys), merge_keys), "keys").checkpoint()
    judged = blocks.join(keys, "block", "left")
    flags = answered(_merge_parts(_map_blocks(judged, message, send_suffixes), merged_flags), "flags")
    return _map_blocks(judged.join(flags, "block", "left"), result, cut)
