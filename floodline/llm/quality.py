"""Text quality by attention over passages, learned from labels of whole documents.

A document is a bag of passages, its lines.  Each passage is encoded by how it
is written: its mix of characters, the length of its words and how often words
and lines repeat.  A gated attention network weighs the passages, and the
weighted sum decides.  Only documents have labels, so the network learns by
itself which passages give a document away.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodline.llm.tables import prepare
from floodline.llm.words import BLOCK, text_bytes, word_hashes

#: Labelled documents that the network is fitted on, chosen by a hash of their id.
SAMPLE = 8_000
HIDDEN = 24
EPOCHS = 30

#: Kinds of characters: small letters, capitals, digits, white space, other letters' bytes, each sign on its own.
_KIND = np.zeros(256, np.int64)
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[128:] = 1, 2, 3, 4
_SIGNS = [b for b in range(33, 127) if not chr(b).isalnum()]
_KIND[_SIGNS] = 5 + np.arange(len(_SIGNS))
_KINDS = 5 + len(_SIGNS)
FEATURES = _KINDS + 6


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One row of features per passage, and the first row of each text.  An empty text has one empty passage."""
    lines = pc.split_pattern(texts.cast(pa.large_string()).fill_null(""), "\n")
    first = np.asarray(lines.offsets)[:-1].astype(np.int64)
    parts = lines.flatten()
    data, limits = text_bytes(parts)
    size = np.diff(limits)
    counts = np.zeros(len(parts) * _KINDS)
    for a in range(0, len(data), BLOCK):
        b = min(len(data), a + BLOCK)
        low, high = np.searchsorted(limits, [a, b - 1], "right") - 1
        owner = np.repeat(np.arange(high - low + 1), np.diff(np.clip(limits[low:high + 2], a, b)))
        own = np.bincount(owner * _KINDS + _KIND[data[a:b]], minlength=(high - low + 1) * _KINDS)
        counts[low * _KINDS:(high + 1) * _KINDS] += own
    words, word_limits = word_hashes(parts)
    number = np.diff(word_limits)
    owner = np.repeat(np.arange(len(parts)), number)
    keys = np.sort((owner.astype(np.uint64) << np.uint64(36)) | (words >> np.uint64(28)))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    distinct = np.bincount((keys[new] >> np.uint64(36)).astype(np.int64), minlength=len(parts))
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    line = np.zeros(len(parts), np.uint64)
    np.add.at(line, owner, words)
    text = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(parts))))
    order = np.lexsort((line, text))
    seen = np.zeros(len(parts), bool)
    seen[order[1:]] = (line[order[1:]] == line[order[:-1]]) & (text[order[1:]] == text[order[:-1]]) & (size[order[1:]] > 0)
    some, any_word = np.maximum(size, 1), np.maximum(number, 1)
    more = [distinct / any_word, np.bincount(owner, again, len(parts)) / any_word, size / any_word / 10,
            np.log1p(number) / 5, seen, size == 0]
    return np.column_stack([counts.reshape(-1, _KINDS) / some[:, None], *more]).astype(np.float32), first


class Attention:
    """A network that turns the passages of a document into the probability of label 1."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.mean, self.spread = mean, spread
        shapes = {"enter": (len(mean), HIDDEN), "shift": (HIDDEN,), "view": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN),
                  "weight": (HIDDEN,), "leave": (HIDDEN,), "base": (1,)}
        self.parts = {k: rng.normal(0, 1 / np.sqrt(s[0]), s) if k not in ("shift", "base") else np.zeros(s)
                      for k, s in shapes.items()}

    def _forward(self, rows: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        p, doc = self.parts, np.repeat(np.arange(len(first)), np.diff(np.append(first, len(rows))))
        x = np.clip((rows - self.mean) / self.spread, -8, 8)
        h = np.tanh(x @ p["enter"] + p["shift"])
        view, gate = np.tanh(h @ p["view"]), 1 / (1 + np.exp(-(h @ p["gate"])))
        pull = (view * gate) @ p["weight"]
        share = np.exp(pull - np.maximum.reduceat(pull, first)[doc])
        share /= np.add.reduceat(share, first)[doc]
        whole = np.add.reduceat(share[:, None] * h, first, axis=0)
        score = 1 / (1 + np.exp(-(whole @ p["leave"] + p["base"])))
        return {"doc": doc, "x": x, "h": h, "view": view, "gate": gate, "share": share, "whole": whole, "score": score}

    def score(self, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self._forward(rows, first)["score"]

    def gradients(self, rows: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss."""
        p, f = self.parts, self._forward(rows, first)
        h, view, gate, share, doc = f["h"], f["view"], f["gate"], f["share"], f["doc"]
        out = (f["score"] - labels) / len(labels)
        d_whole = (out[:, None] * p["leave"])[doc]
        d_share = (h * d_whole).sum(1)
        d_pull = share * (d_share - np.add.reduceat(share * d_share, first)[doc])
        d_view = d_pull[:, None] * p["weight"] * gate * (1 - view**2)
        d_gate = d_pull[:, None] * p["weight"] * view * gate * (1 - gate)
        d_h = (share[:, None] * d_whole + d_view @ p["view"].T + d_gate @ p["gate"].T) * (1 - h**2)
        return {"enter": f["x"].T @ d_h, "shift": d_h.sum(0), "view": h.T @ d_view, "gate": h.T @ d_gate,
                "weight": (view * gate).T @ d_pull, "leave": f["whole"].T @ out, "base": out.sum(keepdims=True)}

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS, batch: int = 128) -> None:
        """Adam on shuffled batches of documents."""
        rng = np.random.default_rng(1)
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.parts.items()}
        step = 0
        for epoch in range(epochs):
            order = rng.permutation(len(bags))
            for at in range(0, len(order), batch):
                chosen, step = order[at:at + batch], step + 1
                own = [bags[k] for k in chosen]
                first = np.cumsum([0, *map(len, own[:-1])])
                for k, g in self.gradients(np.concatenate(own), first, labels[chosen]).items():
                    one, two = moments[k]
                    one += 0.1 * (g - one)
                    two += 0.001 * (g * g - two)
                    rate = 0.01 * (1 - epoch / epochs)
                    self.parts[k] -= rate * (one / (1 - 0.9**step)) / (np.sqrt(two / (1 - 0.999**step)) + 1e-8)


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, first = passages(batch["text"])
        cuts = np.append(first, len(rows))
        yield pa.RecordBatch.from_arrays(
            [batch["label"], pa.array([rows[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())],
            ["label", "passages"])


def learn_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
                  text_col: str = "text", sample: int = SAMPLE) -> Attention:
    """Fit the network on at most ``sample`` labelled documents; without any, every score is one half."""
    spark = docs.sparkSession
    prepare(spark)
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    chosen = known.join(docs.select(id_col), id_col, "left_semi").orderBy(F.xxhash64(id_col), label_col).limit(sample)
    texts = docs.select(id_col, F.col(text_col).alias("text")).join(
        F.broadcast(chosen.select(id_col, F.col(label_col).cast("int").alias("label"))), id_col)
    found = sorted((r["passages"], r["label"]) for r in texts.select("label", "text")
                   .mapInArrow(_bags, "label int, passages binary").toLocalIterator())
    bags = [np.frombuffer(b, np.float32).reshape(-1, FEATURES) for b, _ in found]
    if not bags:
        network = Attention(np.zeros(FEATURES), np.ones(FEATURES))
        network.parts["leave"][:] = 0
        return network
    rows = np.concatenate(bags)
    network = Attention(rows.mean(0), rows.std(0) + 0.01)
    network.fit(bags, np.array([label for _, label in found], float))
    return network


def _score(network):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = network.value.score(*passages(batch["text to score"])) if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(score, pa.float64())],
                                             [*batch.schema.names[:-1], "score"])
    return run


def score_quality(docs: DataFrame, network: Attention, text_col: str = "text",
                  keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` with ``score``, from 0 to 1, for every whole text.

    NULL and empty texts are one empty passage and get the score that it earns.
    """
    prepare(docs.sparkSession)
    rows = docs.select(*keep, F.col(text_col).alias("text to score"))
    schema = docs.select(*keep, F.lit(0.0).alias("score")).schema
    return rows.mapInArrow(_score(docs.sparkSession.sparkContext.broadcast(network)), schema)
