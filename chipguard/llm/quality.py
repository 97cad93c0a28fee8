"""Document quality by attention-based multiple-instance learning.

Only documents carry labels, but a bad passage can spoil a good document. So
a text is a bag of passages: each is encoded, a gate learns how much attention
it deserves, and the weighted mean of the encodings is scored. Encoder, gate
and score are trained together from document labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, functions as F

from chipguard.llm.texts import id_and_text, id_type, sampled, slices

PASSAGE_BYTES = 1000
FEATURES = 257


def passages(texts: list[str], size: int = PASSAGE_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """The features of every passage, and each text's first passage.

    They are the frequencies of all bytes (square roots, so that rare signs count) and how
    well the passage compresses, which tells repetition. Both fade for short passages.
    """
    raw = [t.encode() for t in texts]
    lengths = np.array([len(t) for t in raw], np.int64)
    counts = np.maximum(1, -(-lengths // size))
    first = np.append(0, np.cumsum(counts))
    data = np.frombuffer(b"".join(raw), np.uint8)
    at = np.arange(len(data)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    cell = (np.repeat(first[:-1], lengths) + at // size) * 256 + data
    found = np.bincount(cell, minlength=first[-1] * 256).reshape(-1, 256).astype(np.float32)
    compress = zstandard.ZstdCompressor(level=1, write_content_size=False).compress
    parts = [t[i:i + size] for t in raw for i in range(0, max(1, len(t)), size)]
    length = found.sum(1, keepdims=True)
    saved = length - np.array([[len(compress(p))] for p in parts], np.float32).reshape(-1, 1)
    return np.hstack([np.sqrt(found / (length + 50)), np.maximum(0, saved) / (length + 50)]).astype(np.float32), first


@dataclass
class AttentionModel:
    """Weights of encoder, gate and score; `score` gives the probability of label 1."""

    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, encoding: int = 24, gate: int = 12, seed: int = 7) -> AttentionModel:
        rng = np.random.default_rng(seed)
        shapes = {"encode": (FEATURES, encoding), "encode_bias": (encoding,), "signal": (encoding, gate),
                  "gate": (encoding, gate), "attend": (gate,), "judge": (encoding,), "judge_bias": (1,)}
        return cls({k: rng.normal(0, (1 / s[0]) ** 0.5, s) * (len(s) > 1 or "bias" not in k) for k, s in shapes.items()})

    def _forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w, starts, sizes = self.weights, first[:-1], np.diff(first)
        h = np.tanh(x @ w["encode"] * 4 + w["encode_bias"])
        signal, gate = np.tanh(h @ w["signal"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        raw = (signal * gate) @ w["attend"]
        e = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), sizes))
        a = e / np.repeat(np.add.reduceat(e, starts), sizes)
        z = np.add.reduceat(h * a[:, None], starts)
        p = 1 / (1 + np.exp(-np.clip(z @ w["judge"] + w["judge_bias"], -30, 30)))
        return {"h": h, "signal": signal, "gate": gate, "a": a, "z": z, "p": p}

    def score(self, texts: list[str]) -> np.ndarray:
        return self._forward(*passages(texts))["p"]

    def train(self, texts: list[str], labels: np.ndarray, steps: int = 300, rate: float = 0.02,
              decay: float = 1e-4) -> None:
        """Adam on the log loss with weight decay, all bags at once."""
        x, first = passages(texts)
        sizes, w = np.diff(first), self.weights
        mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
        for step in range(1, steps + 1):
            f = self._forward(x, first)
            error = (f["p"] - labels) / len(labels)
            dz = np.repeat(error[:, None] * w["judge"], sizes, 0)
            da = (dz * f["h"]).sum(1)
            draw = f["a"] * (da - np.repeat(np.add.reduceat(f["a"] * da, first[:-1]), sizes))
            dmix = draw[:, None] * w["attend"]
            dsignal = dmix * f["gate"] * (1 - f["signal"] ** 2)
            dgate = dmix * f["signal"] * f["gate"] * (1 - f["gate"])
            dh = (dz * f["a"][:, None] + dsignal @ w["signal"].T + dgate @ w["gate"].T) * (1 - f["h"] ** 2)
            slopes = {"encode": x.T @ dh * 4, "encode_bias": dh.sum(0), "signal": f["h"].T @ dsignal,
                      "gate": f["h"].T @ dgate, "attend": (f["signal"] * f["gate"]).T @ draw,
                      "judge": f["z"].T @ error, "judge_bias": error.sum(keepdims=True)}
            for k, g in slopes.items():
                g = g + decay * w[k]
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                w[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)


def excerpt(text: Column, max_chars: int, piece: int = PASSAGE_BYTES) -> Column:
    """A text of more than `max_chars` characters cut down to evenly spaced pieces from its start to its end."""
    n = max(2, max_chars // piece)
    pieces = F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.substring(
        text, F.floor(i * (F.length(text) - piece) / (n - 1)).cast("int") + 1, F.lit(piece)))
    return F.when(F.length(text) <= max_chars, text).otherwise(F.array_join(pieces, ""))


def learn_quality(docs: DataFrame, labels: DataFrame, sample_docs: int = 6000, max_chars: int = 20_000) -> AttentionModel:
    """Trains on about `sample_docs` of the documents with a value in `labels.quality` (0 or 1).

    At most about `max_chars` characters of each are used, taken from all over a longer text, which
    bounds what the driver holds. Null labels and labels without a document are left out. Without
    any labelled document the model is untrained and scores near one half.
    """
    usable = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where(F.col("quality").isin(0, 1))
    chosen = F.broadcast(usable.where(sampled(sample_docs, usable.count())))
    rows = (id_and_text(docs).join(chosen, "doc_id").select("doc_id", excerpt(F.col("text"), max_chars).alias("text"), "quality")
            .orderBy("doc_id", "text", "quality").collect())
    model = AttentionModel.fresh()
    if rows:
        model.train([r.text for r in rows], np.array([r.quality for r in rows], float))
    return model


def score_quality(docs: DataFrame, model: AttentionModel, threshold: float = 0.3) -> DataFrame:
    """doc_id, score (0 to 1; higher: label 1 likelier) and predicted (1 from `threshold` on) of every whole text.

    A null text is scored as an empty one. Repeated rows are scored each, an empty
    table gives no rows, and other columns are ignored.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in slices(batches):
            p = model.score(texts)
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array(p, pa.float64()), pa.array((p >= threshold).astype(np.int32))],
                names=["doc_id", "score", "predicted"])

    return id_and_text(docs).mapInArrow(scored, f"doc_id {id_type(docs)}, score double, predicted int")
