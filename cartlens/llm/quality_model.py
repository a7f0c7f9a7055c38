"""Document quality by attention over passages (multiple-instance learning).

Only whole documents carry labels.  Every passage is encoded, a gated
attention unit weighs the passages of a document against each other, and a
logistic unit scores the weighted mean.  The weights are learned together from
the document labels, on a bounded random sample of labelled documents; scoring
runs over all documents where they lie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.llm.shared import stage_table, text_or_empty, text_slices

PASSAGE_BYTES = 1000
_BUCKETS = 256
_HIDDEN, _ATTENTION = 24, 12


def encode_passages(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(vectors, first): text ``i`` has the passages ``first[i]:first[i + 1]``, at least one.

    A passage is about ``PASSAGE_BYTES`` long and all of the text is used.  Its
    vector holds the square roots of its shares of hashed byte pairs.
    """
    lengths = np.diff(offsets)
    counts = np.maximum(1, np.round(lengths / PASSAGE_BYTES).astype(np.int64))
    first = np.concatenate([[0], np.cumsum(counts)])
    text = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(data)) - offsets[text]
    passage = first[text] + place * counts[text] // np.maximum(lengths[text], 1)
    after = np.concatenate([data[1:], data[:1]]).astype(np.int64)
    pair = (data.astype(np.int64) * 167 + after * 59) % _BUCKETS
    table = np.bincount(passage * _BUCKETS + pair, minlength=first[-1] * _BUCKETS).reshape(-1, _BUCKETS)
    return np.sqrt(table / np.maximum(table.sum(axis=1, keepdims=True), 1)).astype(np.float32), first


class AttentionModel:
    """Gated attention over passage vectors; ``weights`` are a few thousand numbers."""

    def __init__(self, seed: int = 3):
        rng = np.random.default_rng(seed)
        shapes = {"encode": (_BUCKETS, _HIDDEN), "encode_0": (_HIDDEN,), "value": (_HIDDEN, _ATTENTION),
                  "gate": (_HIDDEN, _ATTENTION), "attend": (_ATTENTION,), "out": (_HIDDEN,), "out_0": (1,)}
        self.weights = {k: (rng.normal(size=s) / np.sqrt(s[0])).astype(np.float32) if len(s) > 1 or k in ("attend", "out")
                        else np.zeros(s, np.float32) for k, s in shapes.items()}
        self.mean = np.zeros(_BUCKETS, np.float32)
        self.scale = np.ones(_BUCKETS, np.float32)

    def _forward(self, x: np.ndarray, first: np.ndarray) -> tuple:
        w = self.weights
        x = (x - self.mean) * self.scale
        hidden = np.tanh(x @ w["encode"] + w["encode_0"])
        value, gate = np.tanh(hidden @ w["value"]), 1 / (1 + np.exp(-hidden @ w["gate"]))
        logit = (value * gate) @ w["attend"]
        counts = np.diff(first)
        top = np.repeat(np.maximum.reduceat(logit, first[:-1]), counts)
        share = np.exp(logit - top)
        share /= np.repeat(np.add.reduceat(share, first[:-1]), counts)
        bag = np.add.reduceat(share[:, None] * hidden, first[:-1])
        score = 1 / (1 + np.exp(-np.clip(bag @ w["out"] + w["out_0"], -30, 30)))
        return x, hidden, value, gate, share, bag, score

    def scores(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self._forward(x, first)[-1]

    def _gradients(self, x: np.ndarray, first: np.ndarray, label: np.ndarray, weight: np.ndarray) -> dict:
        w, counts = self.weights, np.diff(first)
        x, hidden, value, gate, share, bag, score = self._forward(x, first)
        error = ((score - label) * weight / len(label)).astype(np.float32)
        to_bag = np.repeat(error, counts)[:, None] * w["out"]
        gain = (to_bag * hidden).sum(axis=1)
        to_logit = share * (gain - np.repeat(np.add.reduceat(share * gain, first[:-1]), counts))
        to_value = to_logit[:, None] * w["attend"] * gate * (1 - value ** 2)
        to_gate = to_logit[:, None] * w["attend"] * value * gate * (1 - gate)
        to_hidden = (share[:, None] * to_bag + to_value @ w["value"].T + to_gate @ w["gate"].T) * (1 - hidden ** 2)
        return {"encode": x.T @ to_hidden, "encode_0": to_hidden.sum(axis=0), "value": hidden.T @ to_value,
                "gate": hidden.T @ to_gate, "attend": (value * gate).T @ to_logit, "out": bag.T @ error,
                "out_0": error.sum(keepdims=True)}

    def fit(self, vectors: list[np.ndarray], labels: np.ndarray, epochs: int = 30, batch: int = 64,
            rate: float = 0.003, seed: int = 5) -> "AttentionModel":
        """Learn from one array of passages and one label (0 or 1) per document."""
        rng = np.random.default_rng(seed)
        every = np.concatenate(vectors)
        self.mean, self.scale = every.mean(axis=0), 1 / (every.std(axis=0) + 0.01)
        share = np.clip(labels.mean(), 0.02, 0.98)
        weight = np.where(labels > 0, 0.5 / share, 0.5 / (1 - share))  # both classes count alike
        state = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(labels))
            for at in range(0, len(order), batch):
                docs = order[at:at + batch]
                x = np.concatenate([vectors[i] for i in docs])
                first = np.concatenate([[0], np.cumsum([len(vectors[i]) for i in docs])])
                step += 1
                for k, g in self._gradients(x, first, labels[docs], weight[docs]).items():
                    g = g + 1e-4 * self.weights[k]
                    m, v = state[k]
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    self.weights[k] -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        return self


def train(docs: DataFrame, labels: DataFrame, max_documents: int = 4000, label_col: str = "quality",
          id_col: str = "doc_id", text_col: str = "text", max_passages: int = 200_000) -> AttentionModel:
    """Fit on at most ``max_documents`` labelled documents, chosen by a hash of their id.

    In that order documents are taken whole while they have ``max_passages`` passages in all
    (about 1 KB each in memory), so long texts can't fill the process that fits the model.

    ``labels`` has an id and a label of 0 or 1; rows without either are left
    out, and of several labels of one id the larger counts.  Without both kinds
    of labels the model is left untrained and scores near one half.
    """
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).cast("long").alias("_id")).agg(F.max(label_col).cast("double").alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(max_documents))
    rows = (docs.select(F.col(id_col).cast("long").alias("_id"), text_or_empty(text_col).alias("_text"))
            .join(F.broadcast(chosen), "_id").select("_id", "_label", "_text"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, offsets, data in text_slices(batches, 2):
            vectors, first = encode_passages(offsets, data)
            packed = [vectors[a:b].astype(np.float16).tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(packed, pa.binary())],
                                             ["_id", "_label", "_passages"])

    sample = stage_table(rows.mapInArrow(encoded, "_id long, _label double, _passages binary"), "quality-sample")
    in_order = Window.orderBy(F.xxhash64("_id"), "_id")  # over ids and sizes of the sampled documents
    fitting = (sample.groupBy("_id").agg((F.sum(F.octet_length("_passages")) / (2 * _BUCKETS)).alias("_n"))
               .withColumn("_total", F.sum("_n").over(in_order)).where(F.col("_total") <= max_passages))
    sample = sample.join(F.broadcast(fitting.select("_id")), "_id").toPandas()
    model = AttentionModel()
    if sample["_label"].nunique() < 2:
        model.weights["out"] *= 0
        return model
    sample = sample.sort_values(["_id", "_passages"])
    vectors = [np.frombuffer(p, np.float16).reshape(-1, _BUCKETS).astype(np.float32) for p in sample["_passages"]]
    return model.fit(vectors, sample["_label"].to_numpy())


def score(docs: DataFrame, model: AttentionModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) of every row: higher where label 1 is likelier.  A NULL text counts as empty."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, offsets, data in text_slices(batches, 1):
            result = model.scores(*encode_passages(offsets, data))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(result.astype(np.float64))], ["doc_id", "score"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("_text"))
            .mapInArrow(scored, "doc_id long, score double"))
