"""Score texts for toxicity with a small recurrent network.

Every word enters the network with what labelled texts say about it: how much more often
toxic texts hold the word itself, and each of its first few characters, than others do. A
gated recurrent network reads windows of words in both directions, attention pools its
states, and a logistic output scores the window. A text's score is that of its worst
window; windows overlap by half and cover the whole text.

The network is trained with numpy on the driver, from a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.llm.word_hashes import TextSlice, mixed, text_slices

#: Labelled texts of each class that the network learns from, at most.
SAMPLE_TEXTS = 2000
WINDOW, STEP = 32, 16
STATE = 8
#: First bytes of a word that count as its character inputs.
PREFIXES = (3, 4, 5, 6, 7)
BUCKETS = 1 << 20
#: Evidence from which a word marks a toxic text's window at first.
PLAIN = 0.8
#: Times that the windows to learn from are chosen.
ROUNDS = 4
#: Texts of each class added to every count, so that a few texts prove little.
DOUBT = 1.0
#: Windows scored together, few enough for a processor's cache.
BLOCK = 1024


def _features(texts: TextSlice) -> np.ndarray:
    """Hashes of each word (first column) and of its first characters; 0 where it is shorter."""
    columns = [texts.words]
    for size in PREFIXES:
        ends = np.minimum(texts.starts + size, texts.ends)
        hashes = texts.byte_spans(texts.starts, ends) ^ np.uint64(size)
        columns.append(np.where(texts.ends - texts.starts >= size, hashes, np.uint64(0)))
    return np.stack(columns, axis=1)


def _texts_with(parts: list, kind: int) -> tuple[np.ndarray, np.ndarray]:
    """Features of the texts of one class, and the number of texts that hold each."""
    found = []
    for column in range(len(PREFIXES) + 1):
        held = []
        for words, label, features in parts:
            rows = np.flatnonzero((label[words.text_of_word] == kind) & (features[:, column] != 0))
            value = features[rows, column]
            _, once = np.unique(value + mixed(words.text_of_word[rows].astype(np.uint64)),
                                return_index=True)
            held.append(value[once])
        found.append(np.unique(np.concatenate(held), return_counts=True))
    return np.concatenate([v for v, _ in found]), np.concatenate([n for _, n in found])


class Evidence:
    """How strongly each known feature speaks for a toxic text; 0 for all others.

    A bucket of the table holds one feature with its whole hash; where features share a bucket,
    the strongest stays.
    """

    def __init__(self, features: np.ndarray, toxic: np.ndarray, other: np.ndarray):
        toxic, other = np.maximum(toxic, 0), np.maximum(other, 0)
        # Rare toxic texts aren't weighed up: a common syllable in a few of them would look like proof.
        scale = max((toxic.sum() + 1.0) / (other.sum() + 1.0), 1.0)
        strength = np.log((toxic + DOUBT) / (other * scale + DOUBT))
        order = np.argsort(np.abs(strength), kind="stable")
        bucket = (features[order].astype(np.uint64) % np.uint64(BUCKETS)).astype(np.int64)
        self.known, self.strength = np.zeros(BUCKETS, np.uint64), np.zeros(BUCKETS, np.float32)
        self.known[bucket], self.strength[bucket] = features[order], strength[order]

    def inputs(self, features: np.ndarray) -> np.ndarray:
        """Evidence of each feature of each word, and the strongest of them."""
        bucket = (features % np.uint64(BUCKETS)).astype(np.int64)
        found = np.where(self.known[bucket] == features, self.strength[bucket], np.float32(0))
        return np.concatenate([found, found.max(axis=1, keepdims=True)], axis=1)


def _windows(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and first word of the overlapping windows that cover every text."""
    lengths = np.diff(offsets)
    counts = np.where(lengths > 0, 1 + np.maximum(-(-(lengths - WINDOW) // STEP), 0), 0)
    text = np.repeat(np.arange(len(lengths)), counts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    return text, offsets[text] + number * STEP


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Network:
    """Weights by name: ``f`` and ``b`` for reading forwards and backwards."""

    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, n_inputs: int, seed: int = 7) -> Network:
        rng = np.random.default_rng(seed)
        w = {}
        for way in "fb":
            w[f"{way}_in"] = rng.normal(0, 0.3, (n_inputs, 3 * STATE))
            w[f"{way}_state"] = rng.normal(0, 0.3, (STATE, 3 * STATE))
            w[f"{way}_bias"] = np.zeros(3 * STATE)
        w |= {"attend": rng.normal(0, 0.3, 2 * STATE), "out": rng.normal(0, 0.3, 2 * STATE),
              "out_bias": np.zeros(1)}
        return cls({k: v.astype(np.float32) for k, v in w.items()})

    def _read(self, way: str, gates: np.ndarray, mask: np.ndarray, keep: list | None) -> np.ndarray:
        """States after each word; ``gates`` holds the inputs' share of the three gates."""
        steps = range(len(gates)) if way == "f" else range(len(gates) - 1, -1, -1)
        state = np.zeros((gates.shape[1], STATE), np.float32)
        states = np.empty((len(gates), *state.shape), np.float32)
        for t in steps:
            own = state @ self.weights[f"{way}_state"]
            both = _sigmoid(gates[t][:, :2 * STATE] + own[:, :2 * STATE])
            update, reset = both[:, :STATE], both[:, STATE:]
            new = np.tanh(gates[t][:, 2 * STATE:] + reset * own[:, 2 * STATE:])
            if keep is not None:
                keep.append((t, state, own, update, reset, new))
            state = np.where(mask[t][:, None], new + update * (state - new), state)
            states[t] = state
        return states

    def _pool(self, states: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Attention to each word, pooled states and window scores."""
        pull = np.where(mask, states @ self.weights["attend"], np.float32(-1e9))
        pull = np.exp(pull - pull.max(axis=0))
        share = pull / pull.sum(axis=0)
        pooled = np.einsum("tb,tbs->bs", share, states)
        return share, pooled, _sigmoid(pooled @ self.weights["out"] + self.weights["out_bias"])

    def gates(self, inputs: np.ndarray) -> dict[str, np.ndarray]:
        """The words' share of the gates in both directions."""
        return {way: inputs @ self.weights[f"{way}_in"] + self.weights[f"{way}_bias"] for way in "fb"}

    def score(self, gates: dict[str, np.ndarray], first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Score of each window of words ``first`` up to ``end``, of at most WINDOW words."""
        at = first + np.arange(WINDOW)[:, None]
        mask = at < end
        at = np.minimum(at, len(gates["f"]) - 1)
        states = [self._read(way, gates[way][at], mask, None) for way in "fb"]
        return self._pool(np.concatenate(states, axis=2), mask)[2]

    def score_all(self, inputs: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Scores of any number of windows, a block at a time."""
        gates = self.gates(inputs)
        return np.concatenate([np.empty(0), *(
            self.score(gates, first[lo:lo + BLOCK], end[lo:lo + BLOCK])
            for lo in range(0, len(first), BLOCK))])

    def gradients(self, x: np.ndarray, mask: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss; ``x`` is (word, window, input)."""
        w, kept = self.weights, {"f": [], "b": []}
        states = np.concatenate([self._read(way, x @ w[f"{way}_in"] + w[f"{way}_bias"], mask, kept[way])
                                 for way in "fb"], axis=2)
        share, pooled, score = self._pool(states, mask)
        error = (score - label) / len(label)
        to_pooled = error[:, None] * w["out"]
        to_share = np.einsum("bs,tbs->tb", to_pooled, states)
        to_pull = share * (to_share - (share * to_share).sum(axis=0))
        to_states = share[:, :, None] * to_pooled + to_pull[:, :, None] * w["attend"]
        grad = {"out": pooled.T @ error, "out_bias": error.sum(keepdims=True),
                "attend": np.einsum("tb,tbs->s", to_pull, states)}
        for way, part in (("f", slice(0, STATE)), ("b", slice(STATE, None))):
            to_in, to_own, back = np.zeros_like(w[f"{way}_in"]), np.zeros_like(w[f"{way}_state"]), 0.0
            bias = np.zeros(3 * STATE, np.float32)
            for t, state, own, update, reset, new in reversed(kept[way]):
                to_state = to_states[t][:, part] + back
                live = to_state * mask[t][:, None]
                to_new = live * (1 - update) * (1 - new * new)
                to_update = live * (state - new) * update * (1 - update)
                to_reset = to_new * own[:, 2 * STATE:] * reset * (1 - reset)
                to_gates = np.concatenate([to_update, to_reset, to_new], axis=1)
                from_state = np.concatenate([to_update, to_reset, to_new * reset], axis=1)
                to_in += x[t].T @ to_gates
                bias += to_gates.sum(axis=0)
                to_own += state.T @ from_state
                back = to_state - live + live * update + from_state @ w[f"{way}_state"].T
            grad |= {f"{way}_in": to_in, f"{way}_state": to_own, f"{way}_bias": bias}
        return grad

    def train(self, x: np.ndarray, mask: np.ndarray, label: np.ndarray, steps: int, seed: int = 7) -> None:
        """Adam over random batches of windows, a quarter of them toxic."""
        rng, rate = np.random.default_rng(seed), 0.02
        kinds = [np.flatnonzero(label == kind) for kind in (0, 1)]
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            rows = np.concatenate([rng.choice(k, n) for k, n in zip(kinds, (192, 64), strict=True)])
            for k, g in self.gradients(x[:, rows], mask[:, rows], label[rows]).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                self.weights[k] = (self.weights[k] - rate * (first[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)


def train_model(texts: pa.RecordBatch, toxic: np.ndarray, steps: int = 250) -> tuple[Evidence, Network]:
    """Evidence of every feature and a trained network, from texts and their labels (0 or 1).

    A text's own label is taken out of the evidence that the network sees for it in training.
    Every text shows its most suspicious window, by the evidence at first and then by the network
    itself, so that the network meets the clean windows that it takes for toxic. A toxic text in
    which nothing looks suspicious is left out, as all its windows may be clean.
    """
    toxic = toxic.astype(bool)
    network = Network.fresh(len(PREFIXES) + 2)
    if toxic.all() or not toxic.any():
        network.weights["out_bias"] -= 3
        return Evidence(*np.zeros((3, 0), np.int64)), network
    parts, lo = [], 0
    for rows, words in text_slices(texts, lower=True):
        parts.append((words, toxic[lo:lo + len(rows)], _features(words)))
        lo += len(rows)
    counted = [_texts_with(parts, kind) for kind in (0, 1)]
    known = np.union1d(counted[0][0], counted[1][0])
    held = np.zeros((2, len(known)), np.int64)
    for kind, (features, number) in enumerate(counted):
        held[kind, np.searchsorted(known, features)] = number
    evidence = Evidence(known, held[1], held[0])
    unseen = {1: Evidence(known, held[1] - 1, held[0]), 0: Evidence(known, held[1], held[0] - 1)}

    # Each word enters with the evidence that its own text's label has no part in.
    shown = []
    for words, label, features in parts:
        own = label[words.text_of_word]
        x = np.where(own[:, None], unseen[1].inputs(features), unseen[0].inputs(features))
        shown.append((words.offsets, label, x.astype(np.float32)))
    del parts, unseen
    taken: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for turn in range(ROUNDS):
        taken = [t for t in taken if not t[2][0]]  # clean windows stay, toxic ones are chosen anew
        for offsets, label, x in shown:
            text, first = _windows(offsets)
            end = offsets[text + 1]
            if turn:
                strength = network.score_all(x, first, end)
            else:
                strength = np.maximum.reduceat(np.append(x[:, -1], -9), np.stack(
                    [first, np.minimum(first + WINDOW, end)], axis=1).ravel())[::2] if len(first) else first
            order = np.lexsort((-strength, text))
            best = np.ones(len(order), bool)
            best[1:] = text[order][1:] != text[order][:-1]
            for kind in (0, 1):
                take = order[best & (label[text[order]] == kind)]
                if kind:
                    take = take[strength[take] >= (0.5 if turn else PLAIN)]
                if len(take):
                    at = first[take] + np.arange(WINDOW)[:, None]
                    taken.append((x[np.minimum(at, len(x) - 1)], at < end[take],
                                  np.full(len(take), kind, np.float32)))
        if not any(t[2][0] for t in taken):
            break
        network.train(*(np.concatenate([t[i] for t in taken], axis=-1 if i else 1) for i in range(3)),
                      steps=steps)
    return evidence, network


def learn_toxicity(documents: DataFrame, labels: DataFrame,
                   sample_texts: int = SAMPLE_TEXTS) -> tuple[Evidence, Network]:
    """Train on documents (doc_id, text) with labels (doc_id, toxic), 0 or 1.

    At most ``sample_texts`` labels of each class are used, those with the smallest hashes of
    their doc_id, so reruns agree. Null ids, texts and labels teach nothing. Without texts of
    both classes, no text is toxic.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic").distinct()
    chosen = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(sample_texts) for kind in (0, 1)]
    # A bounded number of ids, so the texts aren't shuffled to find them.
    rows = (documents.where("text is not null").select("doc_id", "text")
            .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
            .select("doc_id", "text", "toxic").collect())
    rows.sort()
    texts = pa.RecordBatch.from_arrays([pa.array([r.text for r in rows], pa.string())], names=["text"])
    return train_model(texts, np.array([r.toxic for r in rows], dtype=np.int64))


def score_texts(documents: DataFrame, model: tuple[Evidence, Network]) -> DataFrame:
    """The documents' columns plus ``score``: from 0 to 1, higher for texts likelier toxic.

    A text without words scores 0, a null one too. An existing ``score`` column is replaced.
    """
    kept = documents.drop("score")
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        evidence, network = shared.value
        for batch in batches:
            for rows, words in text_slices(batch, lower=True):
                scores = np.zeros(len(rows))
                text, first = _windows(words.offsets)
                if len(text):
                    np.maximum.at(scores, text, network.score_all(
                        evidence.inputs(_features(words)), first, words.offsets[text + 1]))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(scores)],
                                                 names=[*rows.schema.names, "score"])

    return kept.mapInArrow(run, T.StructType([*kept.schema, T.StructField("score", T.DoubleType())]))
