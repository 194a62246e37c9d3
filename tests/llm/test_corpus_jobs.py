"""Every corpus job and pipeline stage over a small folder with missing, empty, repeated and long texts."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from donorlens.llm import queries as Q

# Made-up text in two languages, enough for the models to learn from.
WORDS = {"en": "the river runs past an old mill and then under a stone bridge to the quiet sea".split(),
         "fr": "la rivière passe devant un vieux moulin puis sous le pont de pierre vers la mer calme".split()}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(2)
    rows = []
    for i in range(240):
        lang = "en" if i % 2 else "fr"
        text = " ".join(rng.choice(WORDS[lang]) for _ in range(rng.randint(20, 120))).capitalize() + "."
        rows.append((i, text, lang, f"src{i % 3}", len(text)))
    rows += [(1000, None, None, None, None), (1001, "", "en", "src0", 0), (1002, rows[1][1], "en", "src1", rows[1][4]),
             (1003, "the old mill " * 8000, "en", "src2", 104000), (1004, "12 34 !!", None, None, 8)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    (docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic")).where("doc_id < 200")
     .write.parquet(f"{folder}/labels.parquet"))
    docs.select(F.col("doc_id").alias("page_id"), F.lit("http://a.example/").alias("url"), F.col("text").alias("html")).write.parquet(
        f"{folder}/pages.parquet")
    return folder, rows


def test_packing_places_every_token_once(spark, corpus):
    folder, rows = corpus
    placed = Q.packed_documents(spark, folder).groupBy("doc_id").agg(F.sum("length").alias("n"), F.first("doc_tokens").alias("all")).collect()
    assert {r.doc_id for r in placed} == {r[0] for r in rows} and all(r.n == r.all for r in placed)


def test_pipeline_stages_keep_clean_documents_and_columns(spark, corpus, tmp_path):
    folder, rows = corpus
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, folder)
        if name != "packing":
            assert result.columns == docs.columns
        result.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert not kept["language"] & {1000, 1001, 1004} and len(kept["language"]) > 230
    assert 1 in kept["near duplicates"] and 1002 not in kept["near duplicates"]
    assert len(kept["secrets"]) > 230 and kept["packing"] == kept["mixing"]
