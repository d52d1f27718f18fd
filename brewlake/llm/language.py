"""Language identification with string kernels.

Two texts are alike in the blended-spectrum presence kernel when they have
many character n-grams of one to three characters in common, however often
each occurs.  A bounded sample of labelled texts gives the landmarks of a
Nystroem map and the rows of a one-versus-rest kernel ridge regression.  As
the kernel is linear in the n-grams present, map and regression fold into one
matrix, and a text is scored by the product of its segments' presence rows
with it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from brewlake.llm.tables import spare_name

UNKNOWN = "und"
WORD_SIGN = re.compile(r"[^\W\d_]")  # letters, and number signs such as a half
# Characters of one segment, and segments scored in one product.
SEGMENT = 1024
BATCH = 64
# First code points of blocks of scripts: Greek, Cyrillic, Hebrew, Arabic, Indic, Thai, Jamo, signs, kana, Chinese characters, Hangul.
SCRIPTS = (0x370, 0x400, 0x590, 0x600, 0x900, 0xE00, 0x1100, 0x2000, 0x3040, 0x3100, 0xAC00, 0xD7B0)
# Character classes: the commonest characters get their own, the others share one per block.
OWN = 82
CLASSES = OWN + len(SCRIPTS) + 1
# Texts that are turned into rows of n-grams at a time.
TEXTS = 256


def has_letter(text: str) -> bool:
    return any(m[0].isalpha() for m in WORD_SIGN.finditer(text))


@dataclass
class LanguageModel:
    """A fitted model: character classes, n-gram columns and their weights."""

    classes: np.ndarray
    columns: np.ndarray
    weights: np.ndarray
    languages: list[str]

    def rows(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Presence of each known n-gram in each segment of ``text``, and segment lengths."""
        ids = _classes_of(text, self.classes)
        n = -(-len(ids) // SEGMENT)
        present = np.zeros((n, self.weights.shape[0] + 1), np.float32)
        segment = np.arange(len(ids)) // SEGMENT
        for codes in _grams(ids):
            present[segment[:len(codes)], self.columns[codes]] = 1
        return present[:, :-1], np.bincount(segment)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and score of a whole text; ``und`` when it has no letter."""
        if not text or not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        total = np.zeros(len(self.languages))
        low = text.lower()
        for at in range(0, len(low), BATCH * SEGMENT):
            present, sizes = self.rows(low[at:at + BATCH * SEGMENT])
            norm = np.sqrt(np.maximum(present.sum(axis=1), 1))
            total += (sizes / norm) @ (present @ self.weights)
        total /= len(low)
        best = int(np.argmax(total))
        return self.languages[best], float(np.clip(total[best], 0, 1))


def _classes_of(text: str, classes: np.ndarray) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return classes[np.minimum(points, len(classes) - 1)]


def _grams(ids: np.ndarray):
    """Codes of the n-grams that start at each position, for n of one to three."""
    one = ids.astype(np.int32)
    yield one
    if len(ids) > 1:
        two = one[:-1] * CLASSES + one[1:]
        yield two + CLASSES
    if len(ids) > 2:
        yield two[:-1] * CLASSES + one[2:] + CLASSES + CLASSES ** 2


def fit(texts: list[str], labels: list[str], landmarks: int = 400, ridge: float = 0.1) -> LanguageModel:
    """Fit the kernel regression to labelled texts; every third is a landmark up to the limit."""
    languages = sorted(set(labels))
    texts = [t.lower() for t in texts]
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    points, counts = np.unique(np.minimum(points, 0xFFFF), return_counts=True)
    classes = (OWN + np.searchsorted(SCRIPTS, np.arange(0x10000), side="right")).astype(np.uint8)
    classes[points[np.argsort(-counts, kind="stable")[:OWN]]] = np.arange(min(OWN, len(points)))
    found = [np.unique(np.concatenate(list(_grams(_classes_of(t, classes))))) for t in texts]
    step = max(1, min(3, len(texts) // max(1, landmarks)))
    marks = list(range(0, len(texts), step))[:landmarks]
    known = np.unique(np.concatenate([found[i] for i in marks])) if marks else np.empty(0, np.int64)
    columns = np.full(CLASSES + CLASSES ** 2 + CLASSES ** 3, len(known), np.int32)
    columns[known] = np.arange(len(known))
    if not languages:
        return LanguageModel(classes, columns, np.zeros((0, 0), np.float32), [])

    def presence(chosen: list[np.ndarray]) -> np.ndarray:
        rows = np.zeros((len(chosen), len(known) + 1))
        for i, codes in enumerate(chosen):
            rows[i, columns[codes]] = 1
        return rows[:, :-1] / np.sqrt(np.maximum(rows[:, :-1].sum(axis=1, keepdims=True), 1))

    base = presence([found[i] for i in marks])
    values, vectors = np.linalg.eigh(base @ base.T)
    keep = values > 1e-6 * values.max()
    to_map = base.T @ (vectors[:, keep] / np.sqrt(values[keep]))  # n-grams to the Nystroem map
    target = np.array(labels)[:, None] == np.array(languages)[None, :]
    # Languages weigh alike, whatever their share of the sample.
    weigh = (target / np.maximum(target.sum(axis=0), 1)).sum(axis=1, keepdims=True) * len(texts) / len(languages)
    # The normal equations are summed up over batches, so that never all texts are rows at once.
    alike, wanted = ridge * np.eye(to_map.shape[1]), np.zeros((to_map.shape[1], len(languages)))
    for at in range(0, len(texts), TEXTS):
        batch = slice(at, at + TEXTS)
        mapped = presence(found[batch]) @ to_map
        alike += mapped.T @ (weigh[batch] * mapped)
        wanted += mapped.T @ (weigh[batch] * target[batch])
    solved = np.linalg.solve(alike, wanted)
    return LanguageModel(classes, columns, (to_map @ solved).astype(np.float32), languages)


def train(labelled: DataFrame, per_language: int = 300, max_languages: int = 500, chars: int = 2048,
          doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit a model to a sample of ``labelled``, spread over it by a hash of the id.

    The sample holds about ``per_language`` rows of each of the
    ``max_languages`` commonest languages, and one stretch of ``chars``
    characters from a hashed place of each row's text.
    """
    rows = labelled.where(F.col(text).rlike(r"\p{L}") & F.col(lang).isNotNull()) \
        .select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(F.col(doc_id)).alias("h"))
    counts = labelled.where(F.col(lang).isNotNull()).groupBy(F.col(lang).alias("lang")).count() \
        .orderBy(F.desc("count"), "lang").limit(max_languages).collect()
    if not counts:
        return fit([], [])
    share = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], min(1.0, per_language / r["count"]))])
    part = F.pmod(F.col("h"), F.lit(1 << 20)) / (1 << 20)
    start = F.pmod(F.shiftright("h", 20), F.greatest(F.length("text") - chars, F.lit(1))) + 1
    sample = rows.where(part < share[F.col("lang")]) \
        .select("lang", "h", F.substring("text", start.cast("int"), F.lit(chars)).alias("text")).collect()
    sample.sort(key=lambda r: (r["h"], r["lang"], r["text"]))
    return fit([r["text"] for r in sample], [r["lang"] for r in sample])


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) of each whole text.

    Null texts and texts without a letter get ``und`` and zero.
    """

    @arrow_udf("struct<lang_pred string, score double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
            names=["lang_pred", "score"])

    spare = spare_name(docs)
    found = docs.withColumn(spare, predict(F.col(text)))
    return found.withColumns({n: F.col(spare)[n] for n in ("lang_pred", "score")}).drop(spare)
