import numpy as np
import xxhash
from pyspark.sql import functions as F

from donorlens.llm import simhash_dedup as S
from donorlens.llm.components import connected_components


def brute_groups(prints):
    """Components by comparing every pair."""
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(prints)
    for i in ids:
        for j in ids:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= 3:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in ids}


def test_fingerprint_is_a_majority_vote_over_shingles():
    words = "the cat sat on the mat the cat sat".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(7)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 3.5)
    assert S.simhash("The CAT\tsat on the mat \n the cat sat") % 2**64 == expected
    assert S.simhash("One two") % 2**64 == xxhash.xxh64_intdigest("one two", 42)
    assert S.simhash(None) == S.simhash(" \n") == 0


def test_hash_equals_sparks(spark):
    row = spark.sql("select xxhash64('a b é') h").first()
    assert row.h % 2**64 == xxhash.xxh64_intdigest("a b é", 42)


def test_fingerprints_within_three_bits_share_a_key():
    rng = np.random.default_rng(3)
    for flips in (1, 2, 3):
        a = rng.integers(-2**63, 2**63 - 1, 20000)
        b = a.copy()
        for row in range(len(b)):
            for bit in rng.choice(64, flips, replace=False):
                b[row] ^= np.int64(np.uint64(1 << int(bit)).view(np.int64))
        assert all(np.intersect1d(x, y).size for x, y in zip(S.candidate_keys(a), S.candidate_keys(b)))


def test_links_match_all_pairs_also_in_split_buckets(spark):
    rng = np.random.default_rng(5)
    centres = rng.integers(-2**63, 2**63 - 1, 6)
    prints = set()
    for c in centres:
        for _ in range(60):
            x = int(c) % 2**64
            for bit in rng.choice(12, 4, replace=False):
                x ^= 1 << int(bit) * 5
            prints.add(x - 2**64 if x >= 2**63 else x)
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    expected = brute_groups({p: p % 2**64 for p in prints})
    for rows in (7, 2048):
        links = S.fingerprint_links(table, bucket_rows=rows)
        got = {r.node: r.root for r in connected_components(links).collect()}
        groups = {p: got.get(p, p) for p in prints}
        assert {frozenset(q for q in prints if groups[q] == groups[p]) for p in prints} == \
               {frozenset(q for q in prints if expected[q] == expected[p]) for p in prints}


def test_groups_on_odd_rows(spark):
    long_text = " ".join(f"w{i % 977}" for i in range(30000))
    docs = [(5, long_text), (3, long_text), (9, long_text + " end"), (4, None), (8, ""), (8, ""), (2, "alone here now"),
            (None, "alone here now"), (None, "nobody else says this")]
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, component_id int, fingerprint string")
    got = S.near_duplicate_groups(table)
    assert got.columns == ["doc_id", "fingerprint", "component_id"]
    rows = sorted((r.doc_id or -1, r.component_id or -1) for r in got.collect())
    assert rows == [(-1, -1), (-1, 2), (2, 2), (3, 3), (4, 4), (5, 3), (8, 4), (8, 4), (9, 3)]
    assert S.near_duplicate_groups(table.where(F.lit(False))).count() == 0


def test_chains_contract_to_their_smallest_node(spark):
    chain = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 100), (7, 7)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(2, 61)} | {101: 100}
