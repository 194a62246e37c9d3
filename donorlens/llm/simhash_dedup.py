"""Near-duplicate detection on SimHash fingerprints with Golay-code keys.

A fingerprint is a 64-bit majority vote over the hashes of a text's word
shingles.  Fingerprints within ``MAX_BITS`` bits are linked.  Candidates come
from the perfect (23, 12, 7) Golay code: any two 23-bit words that differ in at
most two bits lie within four bits of a common codeword, so decoding a segment
to its nearby codewords gives a few keys that both words share.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from donorlens.llm.components import connected_components
from donorlens.session import checkpoint_root

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
BUCKET_ROWS = 2048
GOLAY_POLYNOMIAL = 0b101011100011
VOTE_ROWS = 1 << 16


def simhash(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint of one text; zero when it has no word.

    Only A-Z are lower-cased, words end at ASCII white space, and repeated
    shingles vote repeatedly.  A text with fewer words than a shingle votes
    with its whole word sequence.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    spans = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((digest(b" ".join(s), HASH_SEED) for s in spans), dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), VOTE_ROWS):
        part = hashes[at:at + VOTE_ROWS]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1,
                               bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(votes * 2 > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


@F.pandas_udf(LongType())
def fingerprint(text: pd.Series) -> pd.Series:
    """SimHash of every text (three-word shingles)."""
    return pd.Series([simhash(t) for t in text], dtype="int64")


@lru_cache(maxsize=1)
def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Syndromes of single bits, and per syndrome the error patterns that lead to nearby codewords.

    A word at distance 0 to 2 from a codeword gets that codeword alone.  One at
    distance 3 also gets the five codewords at distance 4 (padded by repeating
    the first pattern).
    """
    unit = np.zeros(23, dtype=np.int64)
    for bit in range(23):
        rest = 1 << bit
        for top in range(bit, 10, -1):
            if rest >> top & 1:
                rest ^= GOLAY_POLYNOMIAL << (top - 11)
        unit[bit] = rest
    found: list[list[int]] = [[] for _ in range(2048)]
    near = [(0, 0)]
    for weight in range(5):
        for pattern, syndrome in near:
            if weight < 4 or len(found[syndrome]) and found[syndrome][0].bit_count() == 3:
                found[syndrome].append(pattern)
        near = [(p | 1 << b, s ^ int(unit[b])) for p, s in near for b in range(p.bit_length(), 23)]
    patterns = np.array([(f * 6)[:6] if len(f) == 1 else f for f in found], dtype=np.int64)
    return unit, patterns


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Six codeword indices per 23-bit word; equal ones repeat."""
    unit, patterns = _golay_tables()
    syndrome = np.zeros(len(words), dtype=np.int64)
    for bit in range(23):
        syndrome ^= (words >> bit & 1) * unit[bit]
    return (words[:, None] ^ patterns[syndrome]) >> 11


def _field(bits: np.ndarray, at: int, width: int) -> np.ndarray:
    return (bits >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64)


def candidate_keys(prints: np.ndarray) -> list[np.ndarray]:
    """Keys such that fingerprints within three bits share at least one.

    The first 23 bits are the Golay segment S, the other 41 the rest R; e and f
    count differing bits in each, with e + f <= 3:

    * e <= 2 and f <= 2: a nearby codeword of S is shared, and one of three
      blocks of R is equal.
    * e = 3, so f = 0: all of R is equal.
    * f = 3, so e = 0: S is equal, and one of four blocks of R.
    """
    bits = prints.astype(np.int64).view(np.uint64)
    segment, rest = _field(bits, 0, 23), _field(bits, 23, 41)
    columns = [rest]
    for tag, (at, width) in enumerate(((23, 10), (33, 10), (43, 10), (53, 11)), 1):
        columns.append(tag << 48 | _field(bits, at, width) << 23 | segment)
    for tag, (at, width) in enumerate(((23, 14), (37, 14), (51, 13)), 5):
        for codeword in nearby_codewords(segment).T:
            columns.append(tag << 48 | _field(bits, at, width) << 12 | codeword)
    return [np.unique(row) for row in np.stack(columns, axis=1)]


@F.pandas_udf(ArrayType(LongType()))
def golay_keys(prints: pd.Series) -> pd.Series:
    return pd.Series(candidate_keys(prints.to_numpy()))


def spanning_links(prints: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Links that connect exactly what all links within ``max_bits`` connect, at most one per row.

    Rows leave the search once linked, so a dense group costs few passes.
    """
    rest, links = prints.astype(np.int64), []
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            one = queue.pop()
            near = np.bitwise_count((rest ^ one).view(np.uint64)) <= max_bits
            if near.any():
                queue.extend(rest[near])
                links.extend((int(one), int(x)) for x in rest[near])
                rest = rest[~near]
    return links


@F.pandas_udf(ArrayType(StructType().add("a", LongType()).add("b", LongType())))
def bucket_links(prints: pd.Series) -> pd.Series:
    return pd.Series([[{"a": a, "b": b} for a, b in spanning_links(p)] for p in prints])


def fingerprint_links(prints: DataFrame, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Verified links ``a, b`` between distinct fingerprints (column ``fingerprint``).

    A bucket beyond ``bucket_rows`` is dealt into chunks, and every pair of
    chunks is searched as a unit of its own, so no task holds a whole bucket
    and no link is lost.
    """
    keyed = prints.select("fingerprint", F.explode(golay_keys("fingerprint")).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    chunk = F.pmod(F.xxhash64("fingerprint"), F.col("chunks"))
    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other")
    # A row of chunk c joins the units {c, 0}, {c, 1}, ...: one unit when the bucket is small.
    units = (keyed.join(sizes, "key")
             .withColumn("chunks", F.ceil(F.col("n") / bucket_rows).cast("int"))
             .select("key", "fingerprint", "chunks", chunk.cast("int").alias("chunk"), other)
             .where("chunks = 1 or other != chunk")
             .groupBy("key", F.least("chunk", "other").alias("i"), F.greatest("chunk", "other").alias("j"))
             .agg(F.collect_set("fingerprint").alias("prints")).where(F.size("prints") > 1))
    return units.select(F.explode(bucket_links("prints")).alias("l")).select("l.a", "l.b").distinct()


def group_fingerprints(prints: DataFrame) -> DataFrame:
    """Groups of linked fingerprints from a table ``doc_id, fingerprint``.

    Returns ``fingerprint, root, component_id``, one row per distinct fingerprint: the group's
    smallest fingerprint and smallest doc_id.  Exact copies, however many, cost one row here.
    """
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(fingerprint_links(distinct))
    rooted = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.join(groups, "root").select("fingerprint", "root", "component_id")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``doc_id, fingerprint, component_id`` with one row per input row: the fingerprint as 16
    hex digits and the smallest id of the group.  Null and empty texts have fingerprint zero and are
    linked like any other; repeated rows stay repeated; null ids stay null and never name a group
    that has another id.  An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    marked = docs.select(F.col(id_col).alias("doc_id"), fingerprint(text_col).alias("fingerprint")).checkpoint()
    return marked.join(group_fingerprints(marked), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one document of each group, the one with the smallest id, with all columns of ``docs``.

    Rows are told apart by id and a hash of the text, so rows that repeat both count as one and
    null ids do no harm.
    """
    checkpoint_root(docs.sparkSession)
    text_hash = F.xxhash64(text_col)
    marked = docs.select(F.col(id_col).alias("doc_id"), text_hash.alias("text_hash"),
                         fingerprint(text_col).alias("fingerprint")).checkpoint()
    kept = (marked.join(group_fingerprints(marked), "fingerprint").where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .groupBy("root").agg(F.min(F.struct("doc_id", "text_hash")).alias("keep")))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc_id"), text_hash.alias("text_hash"))
    same = rows.doc_id.eqNullSafe(kept.keep.doc_id) & (rows.text_hash == kept.keep.text_hash)
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text_hash"]).select("row.*")
