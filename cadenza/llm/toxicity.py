"""Scoring texts for toxicity with a small recurrent network.

A word enters as the sum of a word vector and vectors of its character
n-grams, so endings and spellings never seen before still count.  Gated units
read a window of words in both directions, attention pools their states, and
a text scores as high as its worst window.  Windows overlap by a quarter and
cover the whole text.

Labels belong to texts, not windows.  Training therefore alternates: the
network picks the window of each text that looks worst, then learns that
text's label on it."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.tables import slices, texts

WINDOW, STEP = 64, 48
#: Sizes of word vectors, hidden states and the tables of hashed n-grams.
WIDTH, HIDDEN, BUCKETS = 12, 8, 2 ** 14
#: Bounds of the training sample: documents of each label, and bytes of a text.
SAMPLE_TEXTS, SAMPLE_BYTES = 1000, 16_000
#: Training steps, windows in each, and the first step's size.
STEPS, BATCH, RATE = 240, 96, 0.02
#: Distinct words a worker remembers; the memory starts afresh beyond it.
REMEMBERED = 150_000

#: Columns of the update, reset and new-state gates.
GATES = [slice(k * HIDDEN, (k + 1) * HIDDEN) for k in range(3)]

_letters = re.compile(r"[^\W\d_]+")


def grams(word: str) -> list[int]:
    """Table rows of a word: one for itself, then one for every four bytes."""
    marked = f"<{word}>".encode()
    crc = zlib.crc32
    return [BUCKETS + crc(marked) % BUCKETS] + [crc(marked[i:i + 4]) % BUCKETS for i in range(len(marked) - 3)]


def windows(n_words: int) -> range:
    """Starts of the overlapping windows; an empty text has one."""
    return range(0, max(n_words - WINDOW + STEP, 1), STEP)


def _sigmoid(x):
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _sum_rows(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Rows of ``values`` summed by their index."""
    out, order = np.zeros((size, values.shape[1]), np.float32), np.argsort(index, kind="stable")
    found, first = np.unique(index[order], return_index=True)
    out[found] = np.add.reduceat(values[order], first, axis=0)
    return out


class Network:
    """Parameters and passes.  Row 0 of a batch's words is the filler."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        normal = lambda *shape: draw.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
        self.p = {"grams": (0.1 * draw.normal(size=(2 * BUCKETS, WIDTH))).astype(np.float32),
                  "score": normal(2 * HIDDEN), "out": normal(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
        for way in "fb":
            self.p |= {f"in_{way}": normal(WIDTH, 3 * HIDDEN), f"b_{way}": np.zeros(3 * HIDDEN, np.float32),
                       f"own_{way}": normal(HIDDEN, 3 * HIDDEN)}

    def vectors(self, rows: list[list[int]]) -> np.ndarray:
        """Word vectors, after one of zeros for the filler."""
        sizes = np.array([len(r) for r in rows])
        if not len(rows):
            return np.zeros((1, WIDTH), np.float32)
        flat = self.p["grams"][np.concatenate(rows)]
        summed = np.add.reduceat(flat, np.cumsum(sizes) - sizes, axis=0) / np.sqrt(sizes)[:, None]
        return np.concatenate([np.zeros((1, WIDTH)), summed]).astype(np.float32)

    def project(self, vectors: np.ndarray) -> list[np.ndarray]:
        """What each word feeds into the three gates of both directions, the
        same at every place."""
        return [vectors @ self.p[f"in_{way}"][:, gate] + self.p[f"b_{way}"][gate] for way in "fb" for gate in GATES]

    def forward(self, fed: list[np.ndarray], words: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Scores of windows given as rows of word numbers."""
        n, steps = words.shape
        states = np.zeros((steps, n, 2 * HIDDEN), np.float32)
        for way, order, at in (("f", range(steps), 0), ("b", range(steps - 1, -1, -1), HIDDEN)):
            given = fed[:3] if way == "f" else fed[3:]
            own = [np.ascontiguousarray(self.p[f"own_{way}"][:, gate]) for gate in GATES]
            state = np.zeros((n, HIDDEN), np.float32)
            for t in order:
                now, recalled = words[:, t], state @ own[2]
                z = _sigmoid(given[0].take(now, axis=0) + state @ own[0])
                r = _sigmoid(given[1].take(now, axis=0) + state @ own[1])
                new = np.tanh(given[2].take(now, axis=0) + r * recalled)
                if keep is not None:
                    keep.append((way, t, state, z, r, new, recalled))
                state = new + z * (state - new)
                states[t, :, at:at + HIDDEN] = state
        raw = states @ self.p["score"]
        weight = np.exp(raw - raw.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = (weight[:, :, None] * states).sum(axis=0)
        if keep is not None:
            keep.append((states, weight, pooled))
        return _sigmoid(pooled @ self.p["out"] + self.p["bias"])

    def gradients(self, rows: list[list[int]], words: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over windows."""
        vectors, kept, g = self.vectors(rows), [], {k: np.zeros_like(v) for k, v in self.p.items()}
        error = (self.forward(self.project(vectors), words, kept) - labels) / len(labels)
        states, weight, pooled = kept.pop()
        g["out"], g["bias"] = pooled.T @ error, error.sum(keepdims=True)
        d_pooled = error[:, None] * self.p["out"]
        d_weight = (states * d_pooled).sum(axis=2)
        d_raw = weight * (d_weight - (weight * d_weight).sum(axis=0))
        g["score"] = np.einsum("tn,tnh->h", d_raw, states)
        d_states = weight[:, :, None] * d_pooled + d_raw[:, :, None] * self.p["score"]
        d_fed = {way: np.zeros((*words.shape, 3 * HIDDEN), np.float32) for way in "fb"}
        later, way_before = 0, ""
        for way, t, state, z, r, new, recalled in reversed(kept):
            if way != way_before:
                later, way_before = np.zeros_like(state), way
            at = HIDDEN * (way == "b")
            d = later + d_states[t, :, at:at + HIDDEN]
            d_new = d * (1 - z) * (1 - new ** 2)
            d_z, d_r = d * (state - new) * z * (1 - z), d_new * recalled * r * (1 - r)
            d_own = np.concatenate([d_z, d_r, d_new * r], axis=1)
            g[f"own_{way}"] += state.T @ d_own
            later = d * z + d_own @ self.p[f"own_{way}"].T
            d_fed[way][:, t] = np.concatenate([d_z, d_r, d_new], axis=1)
        d_vectors = np.zeros_like(vectors)
        for way, d in d_fed.items():
            d = _sum_rows(words.reshape(-1), d.reshape(-1, 3 * HIDDEN), len(vectors))
            g[f"in_{way}"], g[f"b_{way}"] = vectors.T @ d, d.sum(axis=0)
            d_vectors += d @ self.p[f"in_{way}"].T
        if rows:
            sizes = np.array([len(r) for r in rows])
            spread = np.repeat(d_vectors[1:] / np.sqrt(sizes)[:, None], sizes, axis=0)
            g["grams"] = _sum_rows(np.concatenate(rows), spread, 2 * BUCKETS)
        return g


def _cut(numbers: list[int]) -> np.ndarray:
    """All windows of one text, filled up with 0."""
    starts = windows(len(numbers))
    padded = np.zeros(starts[-1] + WINDOW, np.int32)
    padded[:len(numbers)] = numbers
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STEP]


def _score(net: Network, fed: list[np.ndarray], cut: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Scores of each text's windows."""
    every = np.concatenate(cut)
    scores = np.concatenate([net.forward(fed, every[i:i + 2048]) for i in range(0, len(every), 2048)])
    return iter(np.split(scores, np.cumsum([len(c) for c in cut])[:-1]))


def train(sample: list[str], labels: list[int], seed: int = 7) -> Network:
    """Fit a network to texts and their labels, by Adam steps.  Without texts
    it stays untrained and scores everything alike, near its bias."""
    net, draw = Network(seed), np.random.default_rng(seed)
    if not sample:
        net.p["out"][:], net.p["bias"][:] = 0, -3
        return net
    numbers: dict[str, int] = {}
    cut = [_cut([numbers.setdefault(w, len(numbers) + 1) for w in _letters.findall(t.lower())]) for t in sample]
    rows, target = [grams(w) for w in numbers], np.array(labels, np.float32)
    first = {k: np.zeros_like(v) for k, v in net.p.items()}
    second, steps = {k: np.zeros_like(v) for k, v in net.p.items()}, 0
    while steps < STEPS:
        if steps < STEPS // 5:
            worst = [draw.integers(len(c)) for c in cut]
        else:
            worst = [int(s.argmax()) for s in _score(net, net.project(net.vectors(rows)), cut)]
        # A second window of harmless texts, as every one of them is harmless.
        picks = [(i, w) for i, w in enumerate(worst)]
        picks += [(i, draw.integers(len(cut[i]))) for i in np.flatnonzero(target == 0)]
        order = draw.permutation(len(picks))
        for at in range(0, len(order), BATCH):
            chosen = [picks[i] for i in order[at:at + BATCH]]
            used, words = np.unique(np.stack([cut[i][w] for i, w in chosen]), return_inverse=True)
            if used[0] != 0:
                used, words = np.concatenate([[0], used]), words + 1
            g = net.gradients([rows[u - 1] for u in used[1:]], words.reshape(-1, WINDOW), target[[i for i, _ in chosen]])
            steps += 1
            rate = RATE * max(0.05, 1 - steps / STEPS) * np.sqrt(1 - 0.999 ** steps) / (1 - 0.9 ** steps)
            for k, d in g.items():
                first[k] += 0.1 * (d - first[k])
                second[k] += 0.001 * (d * d - second[k])
                net.p[k] -= rate * first[k] / (np.sqrt(second[k]) + 1e-8)
    return net


def fit(docs: DataFrame, labels: DataFrame) -> Network:
    """Train on labelled texts: for each label ``SAMPLE_TEXTS`` documents picked
    by a hash of their ids, without those of more than ``SAMPLE_BYTES``.

    ``labels`` holds ``doc_id, toxic``; rows with a null label are left out."""
    known = labels.where(F.col("doc_id").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    picked = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_TEXTS)
              for label in (0, 1)]
    # A fixed number of ids; only their texts leave the scan.
    rows = (texts(docs).where(F.octet_length("text").between(1, SAMPLE_BYTES))
            .join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id").collect())
    rows.sort(key=lambda r: (r["doc_id"], r["text"], r["toxic"]))
    return train([r["text"] for r in rows], [r["toxic"] for r in rows])


def score(docs: DataFrame, net: Network) -> DataFrame:
    """``doc_id, score``: from 0 to 1, the score of the worst window.  Null
    texts count as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        fed = net.project(net.vectors([]))
        for batch in slices(batches, "text"):
            if len(known) > REMEMBERED:
                known, fed = {}, [f[:1] for f in fed]
            split = [_letters.findall(t.lower()) for t in batch.column("text").to_pylist()]
            new = [w for w in dict.fromkeys(w for words in split for w in words) if w not in known]
            known.update(zip(new, range(len(known) + 1, len(known) + len(new) + 1)))
            for at in range(0, len(new), 50_000):
                more = net.project(net.vectors([grams(w) for w in new[at:at + 50_000]])[1:])
                fed = [np.concatenate(pair) for pair in zip(fed, more)]
            cut = [_cut(list(map(known.__getitem__, words))) for words in split]
            scores = [float(s.max()) for s in _score(net, fed, cut)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return texts(docs).mapInArrow(run, "doc_id long, score double")
