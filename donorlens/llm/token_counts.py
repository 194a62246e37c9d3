"""Token counts of a SentencePiece BPE model, counted word by word.

No vocabulary string has a space mark after another character, and none holds a
line feed, so merges never cross the start of a word or a line.  Words can then
be counted on their own.  Vocabulary strings that the model encodes as one token
are proven once per worker; such words count one, and only the rest are merged.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from sentencepiece import SentencePieceProcessor

CONTEXT_TOKENS = 4096
CACHED_WORDS = 400_000
LONGEST_CACHED = 40  # characters; where words are not parted by spaces, whole lines would fill the memory
SPACE = "▁"


class WordCounts(dict):
    """Tokens per word.  A plain word stands for itself after a space, one that
    starts with a line feed for itself after that line feed."""

    def __init__(self, model_file: str):
        self.model = SentencePieceProcessor(model_file=model_file)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.separable = not any(SPACE in p.lstrip(SPACE) or "\n" in p for p in pieces)
        words = [p[1:] for p in pieces if p[:1] == SPACE and p[1:] and SPACE not in p[1:]]
        self.proven = {w: 1 for w, ids in zip(words, self.model.encode(words)) if len(ids) == 1}
        self.proven[""] = 1
        super().__init__(self.proven)

    def __missing__(self, word: str) -> int:
        # The model puts a space mark before every text; before a line feed it stands alone.
        n = len(self.model.encode(word)) - (word[0] == "\n")
        if len(word) <= LONGEST_CACHED:
            if len(self) >= CACHED_WORDS:
                self.clear()
                self.update(self.proven)
            self[word] = n
        return n

    def count(self, text: str | None) -> int:
        """Tokens of a text; runs of spaces can merge with each other, so such texts are encoded whole."""
        if not text:
            return 0
        if not self.separable or "  " in text or text[0] == " " or SPACE in text:
            return len(self.model.encode(text))
        return sum(map(self.__getitem__, text.replace("\n", " \n").split(" ")))


@lru_cache(maxsize=2)
def word_counts(model_file: str) -> WordCounts:
    return WordCounts(model_file)


def count_tokens(docs: DataFrame, model_file: str, limit: int = CONTEXT_TOKENS,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Exact token count of every whole text, without begin, end or special tokens.

    Returns ``doc_id, n_bytes, n_tokens, over_limit``, one row per input row; a
    null or empty text has zero bytes and tokens.  ``model_file`` must be readable
    on every executor.
    """
    @F.pandas_udf(LongType())
    def tokens(text: pd.Series) -> pd.Series:
        counter = word_counts(model_file)
        return pd.Series([counter.count(t) for t in text], dtype="int64")

    return (docs.select(F.col(id_col).alias("doc_id"),
                        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
                        tokens(text_col).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
