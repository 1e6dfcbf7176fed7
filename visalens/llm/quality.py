"""Document quality from a byte-level convolutional network.

A text is its UTF-8 bytes, each with a small learned vector.  Learned filters
slide over overlapping chunks of CHUNK bytes, half a chunk at a time, from the
first byte to the last; each filter keeps its strongest response (max-pooling),
and a small layer turns the responses into one probability.  Any length of text
needs the same memory, since responses are pooled slice by slice.

The network is fitted with numpy on a bounded sample of labelled documents and
sent to the tasks (about 60 KB).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HALF = 8
CHUNK = 2 * HALF
SLICE = 1 << 19


@dataclass
class ByteNetwork:
    """Weights: ``bytes`` (256, d), ``filters`` (CHUNK * d, f) with ``bias``, then a hidden and an output layer."""

    bytes: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def start(cls, seed: int, width: int = 8, filters: int = 32, hidden: int = 16) -> ByteNetwork:
        draw = np.random.default_rng(seed)
        f = lambda *shape, scale: (draw.standard_normal(shape) * scale).astype(np.float32)
        return cls(
            f(256, width, scale=0.5), f(CHUNK * width, filters, scale=0.15), np.zeros(filters, np.float32),
            f(filters, hidden, scale=0.2), np.zeros(hidden, np.float32), f(hidden, scale=0.3), np.zeros(1, np.float32),
        )

    def weights(self) -> list[np.ndarray]:
        return [self.bytes, self.filters, self.bias, self.hidden, self.hidden_bias, self.out, self.out_bias]

    def pooled(self, texts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Strongest response of every filter per text, the chunk that gave it, and the padded bytes in half chunks."""
        padded = [np.concatenate([t, np.zeros(CHUNK + -len(t) % HALF, np.uint8)]) for t in texts]
        halves = np.concatenate(padded).reshape(-1, HALF)
        vectors = self.bytes[halves].reshape(len(halves), -1)
        cut = len(self.filters) // 2
        response = vectors @ self.filters[:cut]
        response[:-1] += vectors[1:] @ self.filters[cut:]
        ends = np.cumsum([len(p) // HALF for p in padded])
        response[ends - 1] = -np.inf  # a chunk does not reach into the next text
        starts = np.concatenate([[0], ends[:-1]])
        strongest = np.maximum.reduceat(response, starts)
        return strongest, response, halves

    def probability(self, strongest: np.ndarray) -> np.ndarray:
        hidden = np.maximum(np.maximum(strongest + self.bias, 0) @ self.hidden + self.hidden_bias, 0)
        return 1 / (1 + np.exp(-np.clip(hidden @ self.out + self.out_bias, -30, 30)))

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        """Probability per text; null counts as empty."""
        out = np.empty((len(texts), self.filters.shape[1]), np.float32)
        group, rows, size = [], [], 0
        for i, text in enumerate(texts):
            raw = np.frombuffer(text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b"", np.uint8)
            if len(raw) > SLICE:  # pooled slice by slice, each beginning half a chunk before the last one's end
                parts = [self.pooled([raw[a : a + SLICE]])[1] for a in range(0, len(raw), SLICE - HALF)]
                # The last chunks of a slice are padded; only those of the last slice are chunks of the text.
                strongest = [p[: SLICE // HALF - 1].max(axis=0) for p in parts[:-1]] + [parts[-1].max(axis=0)]
                out[i] = np.max(strongest, axis=0)
                continue
            group.append(raw)
            rows.append(i)
            size += len(raw)
            if size > SLICE:
                out[rows] = self.pooled(group)[0]
                group, rows, size = [], [], 0
        if group:
            out[rows] = self.pooled(group)[0]
        return self.probability(out)

    def gradients(self, texts: Sequence[np.ndarray], labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean log loss.  Only the chunk with the strongest response passes a filter's gradient on."""
        strongest, response, halves = self.pooled(texts)
        sizes = np.array([(len(t) + CHUNK + -len(t) % HALF) // HALF for t in texts])
        starts = np.cumsum(sizes) - sizes
        chunk = np.stack([a + response[a : a + n].argmax(axis=0) for a, n in zip(starts, sizes)])
        active = np.maximum(strongest + self.bias, 0)
        hidden = np.maximum(active @ self.hidden + self.hidden_bias, 0)
        error = (1 / (1 + np.exp(-np.clip(hidden @ self.out + self.out_bias, -30, 30))) - labels) / len(labels)
        d_hidden = np.outer(error, self.out) * (hidden > 0)
        d_active = (d_hidden @ self.hidden.T) * (active > 0)
        letters = np.concatenate([halves[chunk], halves[chunk + 1]], axis=2)  # text, filter, byte
        vectors = self.bytes[letters].reshape(*chunk.shape, -1)
        d_bytes = np.zeros_like(self.bytes)
        spread = (d_active[:, :, None] * self.filters.T).reshape(-1, self.bytes.shape[1])
        np.add.at(d_bytes, letters.ravel(), spread)
        return [
            d_bytes, np.einsum("tf,tfc->cf", d_active, vectors), d_active.sum(0),
            active.T @ d_hidden, d_hidden.sum(0), hidden.T @ error, error.sum(keepdims=True),
        ]


def fit(texts: Sequence[str | None], labels: Sequence[int], epochs: int = 8, batch: int = 32, seed: int = 7) -> ByteNetwork:
    """A network fitted to 0/1 labels with Adam, both labels weighing as they occur."""
    raws = [np.frombuffer((t or "").encode("utf-8", "surrogatepass"), np.uint8) for t in texts]
    wanted, draw, model = np.asarray(labels, np.float32), np.random.default_rng(seed), ByteNetwork.start(seed)
    mean = [np.zeros_like(w) for w in model.weights()]
    square = [np.zeros_like(w) for w in model.weights()]
    step, steps = 0, epochs * -(-len(raws) // batch)
    for _ in range(epochs):
        order = draw.permutation(len(raws))
        for a in range(0, len(raws), batch):
            rows = order[a : a + batch]
            step += 1
            rate = 0.004 * (1 - step / (steps + 1))
            for w, g, m, s in zip(model.weights(), model.gradients([raws[i] for i in rows], wanted[rows]), mean, square):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return model


def fit_on_sample(docs: DataFrame, labels: DataFrame, learn_from: Column, most: int = 3000) -> ByteNetwork:
    """A network fitted on at most ``most`` labelled documents, chosen by a hash of doc_id.

    ``learn_from`` says which documents may be learned from.  Rows without a text
    or a label are left out.  Without any labelled row every score is 0.5 or close.
    """
    known = labels.select("doc_id", F.col("quality").alias("_label")).filter("_label IS NOT NULL").dropDuplicates(["doc_id"])
    chosen = known.filter(learn_from).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").filter("text IS NOT NULL").collect()
    rows.sort(key=lambda r: r["doc_id"])
    return fit([r["text"] for r in rows], [r["_label"] for r in rows])


def scored(docs: DataFrame, model: ByteNetwork) -> DataFrame:
    """``docs`` with ``score``, the probability of good quality, from the whole text; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for text in texts:
            yield pd.Series(shared.value.score(text.tolist()).astype(float))

    return docs.withColumn("score", score("text"))


def drop_low_quality(docs: DataFrame, model: ByteNetwork, least: float = 0.3) -> DataFrame:
    """The documents that score ``least`` or more, with their columns as they were."""
    names = docs.columns
    plain = docs.select("doc_id", "text") if "score" in names else docs
    good = scored(plain, model).filter(F.col("score") >= least)
    return docs.join(good.select("doc_id"), "doc_id", "left_semi") if "score" in names else good.select(*names)
