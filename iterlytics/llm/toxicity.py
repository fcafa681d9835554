"""Scores texts for toxicity with a bidirectional gated recurrent network, trained in NumPy.

Each word enters with three inputs: how far its parts, their most telling beginning and their most telling
run of characters point to toxic documents in the training sample. Parts are what lies between
punctuation, so quotation marks, brackets and hyphens hide nothing, and a changed letter leaves most runs
of characters as they were. The network reads windows of 32 words in both
directions, pools them by attention and gives each a probability. Windows overlap by half and cover the
whole text; a document scores as its worst window.

Null and empty texts are one window without words, and are scored like any other. Repeated rows get
equal scores. Without labels of both kinds all scores are 0. Other columns are never read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iterlytics.llm.words import FOLDED_KEYS, Block, word_blocks

WINDOW, STRIDE = 32, 16
#: Lengths in bytes of the beginnings by which words of one family are known, and of the runs looked up everywhere.
BEGINNINGS, RUN = (4, 5, 6, 7, 8), 6
SLOTS, INPUTS = 1 << 20, 3
#: Bytes of digits, ASCII letters and all other characters beyond ASCII.
IN_PART = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _looked_up(block: Block) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each input the table slots that count for it, and the word that each belongs to."""
    inside, first = IN_PART[block.data], np.zeros(len(block.data) + 1, bool)
    first[block.starts] = first[block.ends] = True
    starts = np.flatnonzero(inside & (first[:-1] | ~np.concatenate([[False], inside[:-1]])[: len(inside)]))
    ends = np.flatnonzero(inside & (first[1:] | ~np.concatenate([inside[1:], [False]])[: len(inside)])) + 1
    word = np.searchsorted(block.starts, starts, side="right") - 1
    begun = np.concatenate([np.flatnonzero(ends - starts >= n) for n in BEGINNINGS])
    length = np.repeat(BEGINNINGS, [(ends - starts >= n).sum() for n in BEGINNINGS])
    count = np.maximum(ends - starts - RUN + 1, 0)
    part = np.repeat(np.arange(len(count)), count)
    run = starts[part] + np.arange(len(part)) - np.repeat(np.cumsum(count) - count, count)
    spans = (starts, ends, word), (starts[begun], starts[begun] + length, word[begun]), (run, run + RUN, word[part])
    return [((block.spans(a, b) % np.uint64(SLOTS)).astype(np.int64), owner) for a, b, owner in spans]


def _evidence(toxic: np.ndarray, clean: np.ndarray, share: float, prior: float = 5.0) -> np.ndarray:
    """How much likelier a slot is in toxic documents, on a log scale; 0 for slots never met.

    `toxic` and `clean` are the documents of each kind that hold it, and `share` is the toxic part of
    all. The prior, in toxic documents, keeps words of a few documents near 0.
    """
    return np.log((toxic + prior) / (clean * share / (1 - share) + prior)).astype(np.float32)


def _inputs(n_words: int, found: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """(word, input): the highest evidence of each kind; beginnings and runs count from 0 up."""
    highest = np.zeros((INPUTS, n_words), np.float32)
    highest[0] = -np.inf
    for kind, (evidence, word) in zip(highest, found):
        np.maximum.at(kind, word, evidence)
    return np.where(np.isfinite(highest), highest, 0).T


def windows(block: Block, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows of all rows (window, word, input), padded with zeros, and the row of each."""
    n, bounds = block.n_words, block.word_bounds
    count = np.maximum(-(-n // STRIDE) - 1, 1)
    row = np.repeat(np.arange(block.n_rows), count)
    start = bounds[row] + STRIDE * (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count))
    at = start[:, None] + np.arange(WINDOW)
    at = np.where(at < bounds[row + 1][:, None], at, len(inputs))
    return np.concatenate([inputs, np.zeros((1, INPUTS), np.float32)])[at], row


class Network:
    """Two GRUs of opposite direction, attention over their states, and a logistic output."""

    def __init__(self, hidden: int = 6, seed: int = 5):
        rng, self.hidden = np.random.default_rng(seed), hidden
        draw = lambda *shape: (rng.normal(size=shape) * 0.4).astype(np.float32)
        zero = np.zeros(3 * hidden, np.float32)
        self.values = {f"{k}{d}": v for d in (0, 1) for k, v in (("in", draw(INPUTS, 3 * hidden)), ("state", draw(hidden, 3 * hidden)), ("bias", zero.copy()))}
        self.values |= {"attention": draw(2 * hidden), "out": draw(2 * hidden), "shift": np.zeros(1, np.float32)}

    def _read(self, x: np.ndarray, direction: int, steps: list | None) -> np.ndarray:
        """States after each word; `steps` collects what the backward pass needs."""
        n, h = self.hidden, np.zeros((len(x), self.hidden), np.float32)
        into, state, bias = (self.values[f"{k}{direction}"] for k in ("in", "state", "bias"))
        states = np.empty((len(x), x.shape[1], n), np.float32)
        for t in range(x.shape[1])[:: -1 if direction else 1]:
            given, held = x[:, t] @ into + bias, h @ state
            gates = _sigmoid(given[:, : 2 * n] + held[:, : 2 * n])
            new = np.tanh(given[:, 2 * n :] + gates[:, n:] * held[:, 2 * n :])
            if steps is not None:
                steps.append((t, h, gates, new, held[:, 2 * n :]))
            h = new + gates[:, :n] * (h - new)
            states[:, t] = h
        return states

    def forward(self, x: np.ndarray, steps: tuple | None = None):
        states = np.concatenate([self._read(x, d, steps[d] if steps else None) for d in (0, 1)], axis=2)
        weight = states @ self.values["attention"]
        weight = np.exp(weight - weight.max(axis=1, keepdims=True))
        weight /= weight.sum(axis=1, keepdims=True)
        pooled = np.einsum("bt,bth->bh", weight, states)
        return _sigmoid(pooled @ self.values["out"] + self.values["shift"]), states, weight, pooled

    def gradients(self, x: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss."""
        steps, n, v = ([], []), self.hidden, self.values
        p, states, weight, pooled = self.forward(x, steps)
        off = ((p - label) / len(x)).astype(np.float32)
        grads = {"out": pooled.T @ off, "shift": off.sum(keepdims=True)}
        to_pooled = off[:, None] * v["out"]
        pull = weight * (np.einsum("bth,bh->bt", states, to_pooled) - (pooled * to_pooled).sum(axis=1)[:, None])
        grads["attention"] = np.einsum("bt,bth->h", pull, states)
        to_states = weight[:, :, None] * to_pooled[:, None] + pull[:, :, None] * v["attention"]
        for d in (0, 1):
            into, state, bias = (np.zeros_like(v[f"{k}{d}"]) for k in ("in", "state", "bias"))
            back = np.zeros((len(x), n), np.float32)
            for t, h, gates, new, held in reversed(steps[d]):
                back = back + to_states[:, t, n * d : n * (d + 1)]
                keep, reset = gates[:, :n], gates[:, n:]
                to_new = back * (1 - keep) * (1 - new**2)
                to_keep, to_reset = back * (h - new) * keep * (1 - keep), to_new * held * reset * (1 - reset)
                given = np.concatenate([to_keep, to_reset, to_new], axis=1)
                kept = np.concatenate([to_keep, to_reset, to_new * reset], axis=1)
                into += x[:, t].T @ given
                bias += given.sum(axis=0)
                state += h.T @ kept
                back = back * keep + kept @ v[f"state{d}"].T
            grads |= {f"in{d}": into, f"state{d}": state, f"bias{d}": bias}
        return grads

    def train(self, x: np.ndarray, label: np.ndarray, passes: int = 400, batch: int = 256, rate: float = 0.02) -> None:
        """Adam on random batches with as many toxic as clean windows."""
        rng, kinds = np.random.default_rng(11), [np.flatnonzero(label == k) for k in (0, 1)]
        mean, square = ({k: np.zeros_like(v) for k, v in self.values.items()} for _ in range(2))
        for i in range(1, passes + 1):
            at = np.concatenate([rng.choice(k, batch // 2) for k in kinds])
            for k, g in self.gradients(x[at], label[at]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g**2
                self.values[k] -= rate * (mean[k] / (1 - 0.9**i)) / (np.sqrt(square[k] / (1 - 0.99**i)) + 1e-6)


@dataclass
class Model:
    network: Network
    evidence: list[np.ndarray]

    def score(self, texts: pa.Array) -> np.ndarray:
        """The highest window probability of each text."""
        scores = []
        for block in word_blocks(texts, FOLDED_KEYS):
            known = [(table[slots], word) for table, (slots, word) in zip(self.evidence, _looked_up(block))]
            x, row = windows(block, _inputs(len(block.row), known))
            p = np.concatenate([self.network.forward(x[i : i + 4096])[0] for i in range(0, len(x), 4096)])
            scores.append(np.maximum.reduceat(p, np.searchsorted(row, np.arange(block.n_rows))))
        return np.concatenate(scores).astype(np.float64) if scores else np.zeros(0)


def train_model(texts: list[str | None], labels: np.ndarray, folds: int = 4) -> Model:
    """Learns from whole texts with labels 0 and 1.

    While the network trains, the evidence in a document comes from the other `folds - 1` parts of the
    sample, as it will for unseen texts. From a toxic document it sees the window with the most evidence,
    from a clean one that window and another. Toxic documents with no more evidence than clean ones have
    are left out, as they would only teach it to suspect ordinary words.
    """
    counts = np.zeros((INPUTS, folds, 2, SLOTS), np.int32)
    folds_of = np.random.default_rng(3).integers(0, folds, len(texts))
    sample = pa.array(texts, pa.string())

    def blocks() -> Iterator[tuple[Block, list[tuple[np.ndarray, np.ndarray]], np.ndarray]]:
        """One at a time and anew for each use, as what is looked up takes many times the space of the texts."""
        for block in word_blocks(sample, FOLDED_KEYS, 1 << 17):
            yield block, _looked_up(block), labels[block.first : block.last]

    for block, kinds, label in blocks():
        for held, (slots, word) in zip(counts, kinds):
            once = np.unique(block.row[word] * SLOTS + slots)
            np.add.at(held, (folds_of[block.first + once // SLOTS], label[once // SLOTS], once % SLOTS), 1)
    totals = counts.sum(axis=1)
    xs, ys, rng, share = [], [], np.random.default_rng(2), float(np.mean(labels))
    for block, kinds, label in blocks():
        known = []
        for held, total, (slots, word) in zip(counts, totals, kinds):
            fold = folds_of[block.first + block.row[word]]
            toxic, clean = (total[k][slots] - held[fold, k, slots] for k in (1, 0))
            known.append((_evidence(toxic, clean, share), word))
        x, row = windows(block, _inputs(len(block.row), known))
        order = np.lexsort((x.max(axis=(1, 2)), row))
        last = np.searchsorted(row, np.arange(block.n_rows), side="right") - 1
        other = order[np.searchsorted(row, np.arange(block.n_rows)) + (rng.random(block.n_rows) * np.bincount(row)).astype(int)]
        clean = label == 0
        xs += [x[order[last]], x[other[clean]]]
        ys += [label, np.zeros(clean.sum(), int)]
    x, y = np.concatenate(xs), np.concatenate(ys)
    strongest = x.max(axis=(1, 2))
    telling = (y == 0) | (strongest > np.quantile(strongest[y == 0], 0.98))
    network = Network()
    network.train(*((x[telling], y[telling]) if y[telling].any() else (x, y)))
    return Model(network, [_evidence(toxic, clean, share) for clean, toxic in totals])


def score_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000, sample_text_bytes: int = 1 << 15) -> DataFrame:
    """doc_id and score (0 to 1) of every document, learnt from `labels` (doc_id, label 0 or 1).

    The model trains on at most `sample_rows` labelled documents, half of each label, picked by a hash of
    their id. Their whole texts go to the Spark driver, so documents of over `sample_text_bytes` are not
    learnt from. All documents are scored whole.
    """
    short = docs.where(F.coalesce(F.octet_length("text"), F.lit(0)) <= sample_text_bytes)
    known = short.select("doc_id", "text").join(labels.where("label in (0, 1)").select("doc_id", "label"), "doc_id")
    picked = [labels.where(F.col("label") == k).orderBy(F.xxhash64("doc_id")).limit(sample_rows // 2).select("doc_id") for k in (0, 1)]
    sample = known.join(F.broadcast(picked[0].union(picked[1]).distinct()), "doc_id", "left_semi").orderBy("doc_id", "label").limit(sample_rows).toArrow()
    marks = sample["label"].to_numpy().astype(int)
    model = train_model(sample["text"].to_pylist(), marks) if len(set(marks)) == 2 else None

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.score(batch.column(1)) if model else np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
