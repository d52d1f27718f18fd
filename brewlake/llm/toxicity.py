"""Score texts for toxicity with a small bidirectional recurrent network.

A word enters the network as evidence: how much more often the word itself and
its character n-grams occur in toxic than in clean documents.  Gated recurrent
units read each window of words in both directions, attention pools their
states into one score, and overlapping windows cover the whole text; the
highest window decides.  Everything is trained in numpy on a bounded sample of
labelled rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

WORD = re.compile(r"[^\W_]+")
WINDOW, STRIDE = 24, 16
UNITS = 8
# Texts that a bucket's evidence is weighed against, and parts of the sample
# that take turns in learning from the evidence of the others.
DOUBT, FOLDS = 8, 4
BUCKET_BITS = 18
SPARE = 1 << BUCKET_BITS
GRAMS = (4, 5)
# Words whose inputs a task keeps at hand, and windows scored in one block.
KEPT_WORDS = 500_000
BLOCK = 4096
# Words of texts that are looked up together.
LOOKUP = 1 << 17
ODD, PRIME = np.uint64(0x9E3779B97F4A7C15), np.uint64(0x100000001B3)


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes * ODD >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def word_codes(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash buckets of the words; those of the n-grams at each character; where words start.

    Words are bordered, so an n-gram at the start or end of a word has a bucket
    of its own.  Where a word is too short for an n-gram, the bucket is the
    spare last one.
    """
    points = np.frombuffer(("\x02" + "\x03\x02".join(words) + "\x03").encode("utf-32-le", "surrogatepass"),
                           np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    ends = np.cumsum(sizes)
    starts = ends - sizes
    left = np.repeat(ends, sizes) - np.arange(len(points))
    powers = np.cumprod(np.full(int(sizes.max()), PRIME, np.uint64))
    whole = _buckets(np.add.reduceat(points * powers[left - 1], starts))
    grams = np.full((len(GRAMS), len(points)), SPARE)
    rolled = points.copy()
    for n in range(2, max(GRAMS) + 1):
        rolled = rolled[:len(points) - n + 1] * PRIME + points[n - 1:]
        if n in GRAMS:
            grams[GRAMS.index(n), :len(rolled)] = np.where(left[:len(rolled)] >= n, _buckets(rolled), SPARE)
    return whole, grams, starts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


@dataclass
class ToxicityModel:
    """Evidence of words and n-grams by bucket, and the network's weights."""

    word_evidence: np.ndarray
    gram_evidence: np.ndarray
    weights: dict[str, np.ndarray]
    _known: dict[str, int] = field(default_factory=dict, repr=False)
    _inputs: np.ndarray = field(default_factory=lambda: np.zeros((0, 3), np.float32), repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_known": {}, "_inputs": np.zeros((0, 3), np.float32)}

    def forget(self) -> None:
        """Drop the inputs kept of words seen so far."""
        self.__dict__.update(self.__getstate__())

    def _learn(self, words: list[str]) -> np.ndarray:
        """The word's own evidence, and the greatest and mean evidence of its n-grams."""
        whole, grams, starts = word_codes(words)
        found = self.gram_evidence[grams]
        counts = np.add.reduceat((grams != SPARE).sum(axis=0), starts)
        return np.column_stack([self.word_evidence[whole], np.maximum.reduceat(found.max(axis=0), starts),
                                np.add.reduceat(found.sum(axis=0), starts) / np.maximum(counts, 1)])

    def inputs(self, words: list[str]) -> np.ndarray:
        """Network inputs of the words, one row each."""
        known = self._known
        if len(known) > KEPT_WORDS:
            known.clear()
        new = [w for w in set(words) if w not in known]
        if new:
            size = len(known)
            if size + len(new) > len(self._inputs):
                self._inputs = np.resize(self._inputs, (2 * (size + len(new)), 3))
            self._inputs[size:size + len(new)] = self._learn(new)
            known.update(zip(new, range(size, size + len(new))))
        return self._inputs[np.fromiter(map(known.__getitem__, words), np.int64, len(words))]

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The calibrated score of each whole text; zero for texts without words."""
        scale, shift = self.weights["scale"]
        with np.errstate(over="ignore"):
            return _sigmoid(scale * self.strongest(WORD.findall(t.lower()) if t else [] for t in texts) + shift)

    def strongest(self, texts: Iterable[list[str]]) -> np.ndarray:
        """Log odds of the highest window of each text, given as words."""
        result: list[float] = []
        words: list[str] = []
        parts: list[tuple[int, int]] = []  # text and word count

        def flush() -> None:
            ends = np.cumsum([n for _, n in parts])
            inputs = self.inputs(words)
            cut = [windowed(inputs[end - n:end]) for (_, n), end in zip(parts, ends)]
            owners = np.repeat([i for i, _ in parts], [len(c) for c in cut])
            cut = np.concatenate(cut)
            for at in range(0, len(cut), BLOCK):
                odds = forward(self.weights, cut[at:at + BLOCK])[0]
                for i, value in zip(owners[at:at + BLOCK].tolist(), odds.tolist()):
                    result[i] = max(result[i], value)
            words.clear()
            parts.clear()

        for i, found in enumerate(texts):
            result.append(-np.inf)
            # A long text is looked up in parts that overlap like its windows.
            for at in range(0, max(1, len(found) - WINDOW + STRIDE) if found else 0, LOOKUP):
                part = found[at:at + LOOKUP + WINDOW - STRIDE]
                words += part
                parts.append((i, len(part)))
                if len(words) >= LOOKUP:
                    flush()
        if parts:
            flush()
        return np.array(result)


def windowed(inputs: np.ndarray) -> np.ndarray:
    """Overlapping windows over the words; the last ends with the text, a short text is padded."""
    if len(inputs) < WINDOW:
        inputs = np.concatenate((inputs, np.zeros((WINDOW - len(inputs), inputs.shape[1]), np.float32)))
    starts = np.append(np.arange(0, len(inputs) - WINDOW, STRIDE), len(inputs) - WINDOW)
    return inputs[starts[:, None] + np.arange(WINDOW)]


def forward(w: dict[str, np.ndarray], x: np.ndarray, keep: bool = False) -> tuple[np.ndarray, dict]:
    """Log odds of each window (rows of word inputs); ``keep`` returns what training needs."""
    n = len(x)
    focus, value = np.full((n, WINDOW), w["bias"][0]), np.zeros((n, WINDOW), np.float32)
    kept = {}
    for side, order in (("f", range(WINDOW)), ("b", range(WINDOW - 1, -1, -1))):
        state = np.zeros((n, UNITS), np.float32)
        projected = x.transpose(1, 0, 2) @ w["x" + side] + w["c" + side]
        for t in order:
            before, ahead = state, state @ w["u" + side]
            gates = _sigmoid(projected[t, :, :2 * UNITS] + ahead[:, :2 * UNITS])
            update, reset = gates[:, :UNITS], gates[:, UNITS:]
            fresh = np.tanh(projected[t, :, 2 * UNITS:] + reset * ahead[:, 2 * UNITS:])
            state = fresh + update * (before - fresh)
            focus[:, t] += state @ w["a" + side]
            value[:, t] += state @ w["o" + side]
            if keep:
                kept[side, t] = before, ahead, update, reset, fresh, state
    share = np.exp(focus - focus.max(axis=1, keepdims=True))
    share /= share.sum(axis=1, keepdims=True)
    odds = (share * value).sum(axis=1) + w["bias"][1]
    return odds, kept | {"share": share, "value": value}


def gradients(w: dict[str, np.ndarray], x: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean log loss, by back-propagation through time."""
    odds, kept = forward(w, x, keep=True)
    share, value = kept["share"], kept["value"]
    slope = ((_sigmoid(odds) - labels) / len(x)).astype(np.float32)[:, None]
    to_value = slope * share
    to_focus = to_value * (value - (share * value).sum(axis=1, keepdims=True))
    out = {k: np.zeros_like(v) for k, v in w.items() if k != "scale"}
    out["bias"][1] = slope.sum()
    for side, order in (("f", range(WINDOW - 1, -1, -1)), ("b", range(WINDOW))):
        carried = np.zeros((len(x), UNITS), np.float32)
        for t in order:
            before, ahead, update, reset, fresh, state = kept[side, t]
            out["a" + side] += state.T @ to_focus[:, t]
            out["o" + side] += state.T @ to_value[:, t]
            d = carried + np.outer(to_focus[:, t], w["a" + side]) + np.outer(to_value[:, t], w["o" + side])
            d_fresh = d * (1 - update) * (1 - fresh ** 2)
            d_update = d * (before - fresh) * update * (1 - update)
            d_reset = d_fresh * ahead[:, 2 * UNITS:] * reset * (1 - reset)
            d_in = np.concatenate((d_update, d_reset, d_fresh), axis=1)
            d_ahead = np.concatenate((d_update, d_reset, d_fresh * reset), axis=1)
            out["x" + side] += x[:, t].T @ d_in
            out["c" + side] += d_in.sum(axis=0)
            out["u" + side] += before.T @ d_ahead
            carried = d * update + d_ahead @ w["u" + side].T
    return out


def _evidence(codes: list[np.ndarray], labels: np.ndarray, buckets: int) -> np.ndarray:
    """Log ratio of the shares of toxic and of clean texts that hold each bucket.

    Rare buckets are drawn towards zero, and unseen ones are zero.
    """
    counts = np.zeros((2, buckets))
    for found, label in zip(codes, labels):
        counts[int(label), found] += 1
    sizes = np.array([[(labels == 0).sum()], [(labels == 1).sum()]]) + 1e-9
    clean, toxic = np.log((counts + DOUBT * sizes / sizes.sum()) / sizes)
    return (toxic - clean).astype(np.float32)


def fit(texts: list[str], labels: list[int], steps: int = 400, seed: int = 5) -> ToxicityModel:
    """Fit evidence and network to labelled texts.

    Without both labels every score is the share of label 1 in the sample.
    """
    rng = np.random.default_rng(seed)
    split = [found for t in texts if (found := WORD.findall(t.lower()))]
    y = np.array([k for t, k in zip(texts, labels) if WORD.search(t)], int)
    w = {name + side: rng.normal(0, 0.3, shape).astype(np.float32) for side in "fb" for name, shape in
         {"x": (3, 3 * UNITS), "u": (UNITS, 3 * UNITS), "c": 3 * UNITS, "a": UNITS, "o": UNITS}.items()}
    share = np.clip(y.mean() if len(y) else 0, 1e-3, 1 - 1e-3)
    w["bias"] = np.array([0, np.log(share / (1 - share))], np.float32)
    untrained = {"bias", "scale"}
    w["scale"] = np.array([1, 0], np.float32)
    if len(set(y)) < 2:
        nothing = np.zeros(SPARE + 1, np.float32)
        return ToxicityModel(nothing[:-1], nothing, {k: v if k in untrained else 0 * v for k, v in w.items()})
    codes = [word_codes(list(set(words)))[:2] for words in split]
    whole = [np.unique(c) for c, _ in codes]
    grams = [(found := np.unique(g))[found != SPARE] for _, g in codes]

    def evidence(chosen: np.ndarray) -> ToxicityModel:
        return ToxicityModel(_evidence([whole[i] for i in chosen], y[chosen], SPARE),
                             _evidence([grams[i] for i in chosen], y[chosen], SPARE + 1), w)

    # The network learns from texts that its evidence was not counted in.  A
    # toxic text teaches its window of most evidence, a clean one that and another.
    windows, targets = [], []
    fold = np.empty(len(y), int)
    for k in (0, 1):
        members = rng.permutation(np.flatnonzero(y == k))
        fold[members] = np.arange(len(members)) % FOLDS
    others = [evidence(np.flatnonzero(fold != k)) for k in range(FOLDS)]
    for k in range(FOLDS):
        for i in np.flatnonzero(fold == k):
            cut = windowed(others[k].inputs(split[i]))
            strength = cut[:, :, :2].sum(axis=2).max(axis=1)
            chosen = [int(strength.argmax())] + ([] if y[i] else [int(rng.integers(len(cut)))])
            windows.append(cut[chosen])
            targets += [y[i]] * len(chosen)
        others[k].forget()
    x, aims = np.concatenate(windows), np.array(targets, np.float32)
    groups = [np.flatnonzero(aims == k) for k in (0, 1)]
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, steps + 1):
        batch = np.concatenate([rng.choice(g, 64 * n) for g, n in zip(groups, (3, 1))])
        for k, g in gradients(w, x[batch], aims[batch]).items():
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.001 * (g * g - second[k])
            w[k] -= 0.02 * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    # Calibrate the highest window of a text to the chance that the text is toxic.
    odds = np.zeros(len(y))
    for k in range(FOLDS):
        odds[fold == k] = others[k].strongest(split[i] for i in np.flatnonzero(fold == k))
        others[k].forget()
    w["scale"] = _calibrated(odds, y)
    return evidence(np.arange(len(y)))


def _calibrated(odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Scale and shift that fit the odds to the labels, by Newton steps on a damped log loss."""
    x, at = np.column_stack([odds, np.ones(len(odds))]), np.array([1.0, 0.0])
    for _ in range(100):
        chance = _sigmoid(np.clip(x @ at, -30, 30))
        slope = x.T @ (chance - labels) + 0.1 * (at - [1, 0])
        step = np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x + 0.1 * np.eye(2), slope)
        at = at - step / max(1.0, 2 * np.abs(step).max())
    return np.array([max(at[0], 0.05), at[1]], np.float32)


def train(docs: DataFrame, labels: DataFrame, per_label: int = 2000, longest: int = 50_000,
          doc_id: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Fit a model to about ``per_label`` rows of each label, spread by a hash of the id.

    The ids are drawn from ``labels`` first, so only this bounded list meets
    the documents.  Rows with texts of over ``longest`` characters and rows
    without id, text or label teach nothing.
    """
    marked = labels.where(F.col(label).isin(0, 1)).select(
        F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"))
    counts = {r["label"]: r["count"] for r in marked.groupBy("label").count().collect()}
    part = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)
    clean, toxic = (min(1.0, per_label / max(1, counts.get(k, 0))) for k in (0, 1))
    drawn = marked.where(part < F.when(F.col("label") == 1, toxic).otherwise(clean))
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where(F.length("text") <= longest)
    sample = sorted(tuple(r) for r in texts.join(F.broadcast(drawn), "id").select("id", "label", "text").collect())
    return fit([r[2] for r in sample], [r[1] for r in sample])


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) of each whole text and ``predicted`` (1 from ``threshold`` on).

    Null texts and texts without words score zero.
    """

    @arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts.to_pylist()))

    return docs.withColumn("score", scores(F.col(text))) \
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
