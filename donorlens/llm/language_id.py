"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes in windows, in both directions, and labels
every position; a document's probabilities are the mean over its positions.  It is
trained in numpy by backpropagation through time on a bounded sample.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from donorlens.llm.sampling import distinct_sample

UNKNOWN = "und"
WINDOW, HIDDEN, BATCH = 64, 8, 2048
SAMPLE_DOCS, SAMPLE_CHARS = 1200, 640
STEPS, TRAIN_BATCH, RATE = 400, 256, 0.02
MIN_SCORE = 0.4


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """In place: half of one plus the hyperbolic tangent of half the input."""
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


@dataclass
class ByteNetwork:
    """Weights by name.  For each direction d: ``in_d`` (3 x hidden, 256) has the gates' input for every
    byte, ``re_d`` (3 x hidden, hidden) the recurrent weights, ``bias_d`` the candidate's recurrent bias.
    ``out`` and ``shift`` label a position from both states."""

    languages: list[str]
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def initial(cls, languages: list[str], seed: int = 5) -> "ByteNetwork":
        rng = np.random.default_rng(seed)

        def normal(*shape: int, scale: float) -> np.ndarray:
            return (rng.standard_normal(shape) * scale).astype(np.float32)

        w = {"out": normal(len(languages), 2 * HIDDEN, scale=0.3), "shift": np.zeros((len(languages), 1), np.float32)}
        for d in "fb":
            w |= {f"in_{d}": normal(3 * HIDDEN, 256, scale=0.3), f"re_{d}": normal(3 * HIDDEN, HIDDEN, scale=0.3),
                  f"bias_{d}": np.zeros((HIDDEN, 1), np.float32)}
        return cls(languages, w)

    def _read(self, x: np.ndarray, d: str, keep: list | None = None) -> np.ndarray:
        """States (time, hidden, batch) of one direction over bytes (time, batch)."""
        w_in, w_re, bias = (self.weights[f"{k}_{d}"] for k in ("in", "re", "bias"))
        h = np.zeros((HIDDEN, x.shape[1]), np.float32)
        states = np.empty((len(x), *h.shape), np.float32)
        for t in range(len(x)) if d == "f" else range(len(x) - 1, -1, -1):
            g, u = w_in.take(x[t], axis=1), w_re @ h
            gates = _sigmoid(g[:2 * HIDDEN] + u[:2 * HIDDEN])
            update, reset = gates[:HIDDEN], gates[HIDDEN:]
            inner = u[2 * HIDDEN:] + bias
            new = np.tanh(g[2 * HIDDEN:] + reset * inner)
            if keep is not None:
                keep.append((t, h, update, reset, inner, new))
            h = new + update * (h - new)
            states[t] = h
        return states

    def _label(self, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
        """Probabilities (time, languages, batch) of every position."""
        out = self.weights["out"]
        p = out[:, :HIDDEN] @ forward + out[:, HIDDEN:] @ backward + self.weights["shift"]
        np.exp(p - p.max(axis=1, keepdims=True), out=p)
        p /= p.sum(axis=1, keepdims=True)
        return p

    def label(self, x: np.ndarray) -> np.ndarray:
        return self._label(self._read(x, "f"), self._read(x, "b"))

    def gradients(self, x: np.ndarray, language: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy over all positions and its gradient, by backpropagation through time."""
        steps: dict[str, list] = {"f": [], "b": []}
        states = {d: self._read(x, d, steps[d]) for d in "fb"}
        p = self._label(states["f"], states["b"])
        columns = np.arange(x.shape[1])
        loss = float(-np.log(np.maximum(p[:, language, columns], 1e-9)).mean())
        p[:, language, columns] -= 1
        p /= x.size
        both = np.concatenate([states["f"], states["b"]], axis=1)
        grad = {"out": np.einsum("tlb,thb->lh", p, both), "shift": p.sum(axis=(0, 2))[:, None]}
        for d, part in (("f", slice(0, HIDDEN)), ("b", slice(HIDDEN, 2 * HIDDEN))):
            w_re = self.weights[f"re_{d}"]
            above = self.weights["out"][:, part].T @ p
            g_in, g_re, g_bias = np.zeros((256, 3 * HIDDEN), np.float32), np.zeros_like(w_re), np.zeros((HIDDEN, 1), np.float32)
            dh = np.zeros((HIDDEN, x.shape[1]), np.float32)
            for t, h, update, reset, inner, new in reversed(steps[d]):
                dh = dh + above[t]
                d_new = dh * (1 - update) * (1 - new ** 2)
                d_update = dh * (h - new) * update * (1 - update)
                d_reset = d_new * inner * reset * (1 - reset)
                d_inner = d_new * reset
                at_input = np.concatenate([d_update, d_reset, d_new])
                at_state = np.concatenate([d_update, d_reset, d_inner])
                np.add.at(g_in, x[t], at_input.T)
                g_re += at_state @ h.T
                g_bias += d_inner.sum(axis=1, keepdims=True)
                dh = dh * update + w_re.T @ at_state
            grad |= {f"in_{d}": g_in.T, f"re_{d}": g_re, f"bias_{d}": g_bias}
        return loss, grad

    def fit(self, x: np.ndarray, language: np.ndarray, steps: int = STEPS, seed: int = 5) -> "ByteNetwork":
        """Adam on random batches of windows (columns of ``x``), each language equally often."""
        rng = np.random.default_rng(seed)
        groups = [np.flatnonzero(language == k) for k in range(len(self.languages))]
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = np.concatenate([rng.choice(g, -(-TRAIN_BATCH // len(groups))) for g in groups])
            _, grad = self.gradients(x[:, chosen], language[chosen])
            rate = RATE * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, g in grad.items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                self.weights[k] -= rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
        return self


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes (window, WINDOW) of all texts, the text each window is from, and how many of its bytes are text.

    The last window of a text is filled up with spaces.
    """
    counts = np.array([-(-len(t) // WINDOW) for t in texts], dtype=np.int64)
    data = b"".join(t.ljust(n * WINDOW) for t, n in zip(texts, counts.tolist()))
    owner = np.repeat(np.arange(len(texts)), counts)
    filled = np.full(len(owner), WINDOW)
    filled[np.cumsum(counts)[counts > 0] - 1] = [len(t) - (n - 1) * WINDOW for t, n in zip(texts, counts.tolist()) if n]
    return np.frombuffer(data, np.uint8).reshape(-1, WINDOW), owner, filled


def document_probabilities(network: ByteNetwork, texts: list[bytes]) -> np.ndarray:
    """Mean of the position probabilities of every text; rows of empty texts are zero."""
    x, owner, filled = windows(texts)
    total = np.zeros((len(texts), len(network.languages)))
    for at in range(0, len(x), BATCH):
        part = slice(at, at + BATCH)
        p = network.label(np.ascontiguousarray(x[part].T))
        short = np.flatnonzero(filled[part] < WINDOW)
        for i in short:
            p[filled[at + i]:, :, i] = 0
        np.add.at(total, owner[part], p.sum(axis=0).T)
    return total / np.maximum([len(t) for t in texts], 1)[:, None]


def train_network(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> ByteNetwork:
    """Train on documents with a text and a language.

    At most 1200 distinct texts per language are used, chosen by a hash, and at most 640 characters
    from the middle of each.  Without any such document the network has no language and
    every prediction is ``und``.
    """
    usable = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")).select(
        F.col(lang_col).alias("group"), F.col(text_col).alias("text"))
    begin = F.greatest(F.lit(1), F.floor((F.length("text") - SAMPLE_CHARS) / 2)).cast("int")
    rows = distinct_sample(usable, SAMPLE_DOCS, F.substring("text", begin, F.lit(SAMPLE_CHARS))).toPandas()
    rows = rows.sort_values(["group", "place"]).groupby("group").head(SAMPLE_DOCS)
    languages = sorted(rows.group.unique())
    if not languages:
        return ByteNetwork([])
    x, owner, filled = windows([t.encode() for t in rows.text])
    language = rows.group.map({k: i for i, k in enumerate(languages)}).to_numpy()[owner]
    full = (filled == WINDOW) | ~np.isin(language, language[filled == WINDOW])
    return ByteNetwork.initial(languages).fit(np.ascontiguousarray(x[full].T), language[full])


def predict_language(network: ByteNetwork, text: Column) -> Column:
    """Struct ``lang, score`` of every whole text; ``und`` and 0 if it is null or has no letter."""
    @F.pandas_udf(StructType().add("lang", StringType()).add("score", DoubleType()))
    def predict(batch: pd.Series) -> pd.DataFrame:
        found = [(UNKNOWN, 0.0)] * len(batch)
        read = [i for i, t in enumerate(batch) if t and network.languages and any(map(str.isalpha, t))]
        for at in range(0, len(read), 256):
            part = read[at:at + 256]
            p = document_probabilities(network, [batch.iloc[i].encode() for i in part])
            for i, row in zip(part, p):
                found[i] = network.languages[int(row.argmax())], float(min(row.max(), 1.0))
        return pd.DataFrame(found, columns=["lang", "score"])

    return predict(text)


def identify_languages(docs: DataFrame, network: ByteNetwork, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score``, one row per input row; only the text is read for it."""
    return docs.select(F.col(id_col).alias("doc_id"), predict_language(network, F.col(text_col)).alias("p")).select(
        "doc_id", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))


def recognised(network: ByteNetwork, text: Column, min_score: float = MIN_SCORE) -> Column:
    """True for texts in one of the learned languages."""
    p = predict_language(network, text)
    return p["score"] >= min_score
