import xxhash
from pyspark.sql import functions as F

from donorlens.llm.order_minhash import as_hex, document_signatures, likeness, signature


def java_hash(values, seed=42):
    """Hash of several longs, each seeding the next."""
    for v in values:
        seed = xxhash.xxh64_intdigest((v % 2**64).to_bytes(8, "little"), seed)
    return seed


def by_hand(text):
    """The signature from its definition: number every run, keep the smallest per bin, restore text order."""
    words = [xxhash.xxh64_intdigest(w, 42) for w in text.encode().split()]
    runs = [java_hash(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    seen, bins = {}, {}
    for place, run in enumerate(runs):
        seen[run >> 29] = n = seen.get(run >> 29, 0) + 1
        h = xxhash.xxh64_intdigest(n.to_bytes(4, "little"), java_hash([run >> 29]))
        bins.setdefault(h >> 57, []).append((h >> 29, place))
    return [b << 32 | java_hash([runs[p] for p in sorted(p for _, p in sorted(found)[:2])]) >> 32
            for b, found in sorted(bins.items())]


def test_signatures_match_the_definition(spark):
    texts = ["", None, " \n ", "one", "one two", "a b c d e f g", "x y z " * 40 + "tail end", "à b\tc\x0bd  e f é g " * 3,
             " ".join(f"w{i * i % 701}" for i in range(5000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("signature", F.lit("clash"))
    got = document_signatures(docs)
    assert got.columns == ["doc_id", "signature"]
    for row in got.collect():
        assert row.signature == by_hand(texts[row.doc_id] or ""), texts[row.doc_id]
    assert document_signatures(docs.where("doc_id < 0")).count() == 0


def test_likeness_falls_with_edits_and_reordering(spark):
    words = [f"w{i}" for i in range(2000)]
    edits = {"same": words, "one": words[:700] + ["new"] + words[701:], "half": words[:1000] + [f"v{i}" for i in range(1000)],
             "swapped": words[1000:] + words[:1000], "other": [f"u{i}" for i in range(2000)]}
    rows = [(k, " ".join(words), " ".join(v)) for k, v in edits.items()]
    near = {r.k: r.near for r in spark.createDataFrame(rows, "k string, a string, b string").select(
        "k", likeness(signature(F.col("a")), signature(F.col("b"))).alias("near")).collect()}
    assert near["same"] == 1 and near["one"] > 0.8 and near["other"] == 0
    assert 0 < near["half"] < near["one"] and near["swapped"] < near["one"]
    empty = spark.sql("select array(cast(null as string)) x").select(likeness(signature(F.lit("")), signature(F.lit(" "))), as_hex(signature(F.lit("a"))))
    assert empty.first()[0] == 1 and len(empty.first()[1]) == 10


def test_half_edited_texts_stay_above_unrelated_ones(spark):
    rows = [(" ".join(f"a{i}_{k}" for k in range(200)), " ".join(f"{'a' if k < 100 else 'b'}{i}_{k}" for k in range(200)),
             " ".join(f"c{i}_{k}" for k in range(200))) for i in range(2000)]
    a, half, other = (signature(F.col(c)) for c in ("a", "half", "other"))
    near = spark.createDataFrame(rows, "a string, half string, other string").repartition(8).select(
        likeness(a, half).alias("half"), likeness(a, other).alias("other"))
    assert near.where("half <= other").count() == 0
