"""Token alignment against a plain comparison of all token pairs."""

import hashlib
import os
import random
from collections import Counter

from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from donorlens.llm.token_alignment import align_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_TOKENIZER, PIECE_MODEL = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"


def byte_symbols():
    """Bytes of the visible characters that byte-level vocabularies are written in."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}


def plain_alignment(texts):
    first = Tokenizer.from_file(BYTE_TOKENIZER)
    first.encode_special_tokens = True
    second, symbols = SentencePieceProcessor(model_file=PIECE_MODEL), byte_symbols()
    rows, count = [], Counter()
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = first.encode(whole.decode(), add_special_tokens=False)
        a = [(i, bytes(symbols[c] for c in t)) for i, t in zip(a.ids, a.tokens)]
        b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else
              second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text or "")]
        if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            a, b = [], []
        spans = [[], []]
        for side, tokens in enumerate((a, b)):
            at = 0
            for i, t in tokens:
                spans[side].append((i, at, at + len(t)))
                at += len(t)
        cuts = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        groups = ["|".join(",".join(str(i) for i, s, _ in side if low <= s < high) for side in spans)
                  for low, high in zip([0, *cuts], cuts)]
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        rows.append((len(a), len(b), groups, links))
        count.update(set(links))
    best = {}
    for (i, _), n in count.items():
        best[i] = max(best.get(i, 0), n)
    return [(a, b, len(groups), len(links), sum(count[x] == best[x[0]] for x in links), sum(count[x] for x in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for a, b, groups, links in rows]


def test_alignment_matches_all_pairs(spark):
    rng = random.Random(4)
    parts = ["the ", "mill", " ", "  ", "\n", "über", "tion", "12", "3.5", "你好", "\U0001f600", "é", "▁", "<s>", "<|endoftext|>",
             "\t", "Ġ", " ", "don't ", "http://a.b", "é", " of", "A", "\x00", "\r\n", "\u3000", "\u00a0", "the\nmill ", ".\n", "\x1c", "\u2028"]
    texts = [None, "", " ", "▁", "the mill"] + ["".join(rng.choice(parts) for _ in range(rng.randint(1, 40))) for _ in range(600)]
    texts += [" ".join(rng.choice(parts).strip() or "x" for _ in range(rng.randint(1, 20))) for _ in range(300)]
    texts += texts[5:25]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("pairs", F.lit("clash"))
    got = {r[0]: tuple(r)[1:] for r in align_tokens(docs.repartition(3), BYTE_TOKENIZER, PIECE_MODEL).collect()}
    expected = plain_alignment(texts)
    assert len(got) == len(texts)
    for i, row in enumerate(expected):
        assert got[i] == row, texts[i]


def test_very_long_repeated_and_missing_rows(spark):
    long = "water " * 60_000
    docs = spark.createDataFrame([(1, long), (1, long), (None, "a"), (2, "x" * 50_000), (3, " " * 50_000)], "doc_id long, text string")
    rows = align_tokens(docs, BYTE_TOKENIZER, PIECE_MODEL).collect()
    assert len(rows) == 5
    same = [r for r in rows if r.doc_id == 1]
    assert same[0] == same[1] and same[0].n_links >= 60_000
    assert align_tokens(docs.limit(0), BYTE_TOKENIZER, PIECE_MODEL).count() == 0
