"""Quality rules for documents: fixed text rules and a linear model of word and character n-grams."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.llm.text import map_rows
from carestar.session import materialize, new_run_dir

FEATURES = 1 << 18
RUN = 5  # characters
CACHED_WORDS = 300_000
LONG_WORD = 100  # bytes; longer ones are not cached
_SYMBOLS = re.compile(rb"[#*$%&|<>]")
_PAIR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Fit:
    """How to fit a label: the penalty on large weights, and the power of a text's different words that divides their sum.

    A text is poor as a whole, so its features are averaged out (0.5). A few
    words make a long text toxic, so they must not be (0).
    """

    penalty: float
    power: float
    iterations: int = 60


LABELS = {"quality": Fit(1e-4, 0.5), "toxic": Fit(1e-3, 0.0)}


@dataclass(frozen=True)
class QualityModel:
    """Weights per hashed feature, and the line that turns a margin into a calibrated log-odds."""

    weights: np.ndarray
    power: float
    slope: float
    shift: float

    def probability(self, total: float, different_words: int) -> float:
        margin = self.slope * total / different_words**self.power + self.shift
        return float(1 / (1 + np.exp(-np.clip(margin, -500, 500))))


def _word_features(word: bytes) -> list[int]:
    """The word and its runs of five characters, ends marked, as feature numbers."""
    marked = f"<{word.decode(errors='replace')}>"
    runs = (marked[i : i + RUN].encode() for i in range(len(marked) - RUN + 1))
    return [xxhash.xxh3_64_intdigest(word) % FEATURES, *(xxhash.xxh3_64_intdigest(r, 1) % FEATURES for r in runs)]


def _pair_features(words: list[bytes]) -> np.ndarray:
    """Each pair of neighbouring words once, as feature numbers."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    mixed = np.unique(hashes[:-1] * _PAIR + hashes[1:])
    return ((mixed ^ (mixed >> np.uint64(31))) * _PAIR >> np.uint64(40)).astype(np.int64) % FEATURES


def features(text: bytes) -> tuple[int, np.ndarray]:
    """How many different words a text has, and the feature numbers of each of them and of each different pair of neighbours."""
    words = text.split()
    different = set(words)
    singles = [f for w in different for f in _word_features(w)]
    return len(different), np.concatenate([np.array(singles, np.int64), _pair_features(words)]).astype(np.int32)


class _WordScores(dict):
    """The sum of the weights of a word's features, worked out at first use."""

    def __init__(self, weights: np.ndarray):
        self.weights, self.runs = weights.tolist(), {}

    def __missing__(self, word: bytes) -> complex:
        marked = f"<{word.decode(errors='replace')}>"
        total = self.weights[xxhash.xxh3_64_intdigest(word) % FEATURES]
        for i in range(len(marked) - RUN + 1):
            run = marked[i : i + RUN]
            if run not in self.runs:
                self.runs[run] = self.weights[xxhash.xxh3_64_intdigest(run.encode(), 1) % FEATURES]
            total += self.runs[run]
        if len(word) <= LONG_WORD:
            self[word] = total
        return total

    def trim(self) -> None:
        """Start anew when full."""
        for held in (self, self.runs):
            if len(held) > CACHED_WORDS:
                held.clear()


def _minimum(value_and_slope: Callable, start: np.ndarray, iterations: int, memory: int = 8) -> np.ndarray:
    """Where a convex function is smallest, by the limited-memory quasi-Newton method (L-BFGS)."""
    x, (value, slope) = start, value_and_slope(start)
    past: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(iterations):
        direction, factors = slope.copy(), []
        for moved, bent in reversed(past):
            factors.append(moved @ direction / (moved @ bent))
            direction -= factors[-1] * bent
        direction *= past[-1][0] @ past[-1][1] / (past[-1][1] @ past[-1][1]) if past else 1 / max(1.0, np.abs(slope).sum())
        for (moved, bent), factor in zip(past, reversed(factors)):
            direction += (factor - bent @ direction / (moved @ bent)) * moved
        step = 1.0
        while True:
            there = x - step * direction
            new_value, new_slope = value_and_slope(there)
            if new_value <= value - 1e-4 * step * (slope @ direction):
                break
            step /= 2
            if step < 1e-9:
                return x
        moved, bent, gain = there - x, new_slope - slope, value - new_value
        if moved @ bent > 0:
            past = [*past[1 - memory :], (moved, bent)]
        x, value, slope = there, new_value, new_slope
        if gain < 1e-7 * max(abs(value), 1e-3):
            break
    return x


def _loss(margins: np.ndarray, signs: np.ndarray) -> tuple[float, np.ndarray]:
    """Mean logistic loss and its slope in each margin."""
    against = -signs * margins
    return np.logaddexp(0, against).mean(), -signs / (1 + np.exp(-np.clip(against, -500, 500))) / len(signs)


def _fit(texts: list[np.ndarray], scale: np.ndarray, labels: np.ndarray, held: np.ndarray, how: Fit) -> QualityModel | None:
    """Fit weights on the texts not held out, whose sums ``scale`` divides, then the line from margins to log-odds on those held out."""
    if len(set(labels[held])) < 2 or len(set(labels[~held])) < 2:
        return None
    signs = np.where(labels == 1, 1.0, -1.0)
    # Blocks keep the temporary arrays small.
    seen = np.flatnonzero(~held)
    blocks = [seen[i : i + 500] for i in range(0, len(seen), 500)]
    sums = lambda weights, rows: np.array([weights[texts[r]].sum() for r in rows]) / scale[rows]

    def objective(x: np.ndarray) -> tuple[float, np.ndarray]:
        value, pulls = _loss(np.concatenate([sums(x, b) for b in blocks]) + x[-1], signs[seen])
        slope = np.append(how.penalty * x[:-1], pulls.sum())
        for start, rows in zip(range(0, len(seen), 500), blocks):
            each = np.repeat(pulls[start : start + 500] / scale[rows], [len(texts[r]) for r in rows])
            slope[:-1] += np.bincount(np.concatenate([texts[r] for r in rows]), each, FEATURES)
        return value + how.penalty / 2 * (x[:-1] @ x[:-1]), slope

    weights = _minimum(objective, np.zeros(FEATURES + 1), how.iterations)
    margins = sums(weights, np.flatnonzero(held)) + weights[-1]

    def line(x: np.ndarray) -> tuple[float, np.ndarray]:
        value, pulls = _loss(x[0] * margins + x[1], signs[held])
        return value + 5e-4 * x[0] ** 2, np.array([pulls @ margins + 1e-3 * x[0], pulls.sum()])

    slope, shift = _minimum(line, np.zeros(2), 100)
    return QualityModel(weights[:-1], how.power, float(slope), float(slope * weights[-1] + shift))


def train_label_models(
    docs: DataFrame,
    labels: DataFrame,
    fits: Mapping[str, Fit] = LABELS,
    sample_rows: int = 10_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> list[QualityModel | None]:
    """Fit a model for each label column of ``fits`` on ``sample_rows`` labelled documents at most, chosen by a hash of their ids.

    A fifth of them, which the weights never see, calibrates the probabilities.
    None for a label that doesn't have both classes in each part. Features are
    worked out in parallel and written; one task then fits the models, as the
    sample is bounded.
    """
    names = [f"label{i}" for i in range(len(fits))]
    known = [F.when(F.col(c).isin(0, 1), F.col(c).cast("int")).alias(n) for c, n in zip(fits, names)]
    chosen = (
        labels.where(F.col(id_col).isNotNull())
        .select(F.col(id_col).cast("bigint").alias("_id"), *known)
        .where(F.coalesce(*names).isNotNull())
        .distinct()
        .orderBy(F.xxhash64("_id"), "_id", *names)
        .limit(sample_rows)
    )
    held = (F.pmod(F.xxhash64(F.lit(7), "_id"), F.lit(5)) == 0).alias("held")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    rows = docs.join(F.broadcast(chosen), F.col(id_col).cast("bigint") == F.col("_id")).select("_id", held, F.array(*names), text)

    def vectors(ids: list, held: list, values: list, texts: list) -> Iterator[tuple]:
        for i, h, v, t in zip(ids, held, values, texts):
            size, found = features(t)
            yield i, h, v, size, found.tobytes()

    written = materialize(
        map_rows(rows, vectors, "id bigint, held boolean, labels array<int>, size int, features binary"), new_run_dir(docs.sparkSession, "features")
    )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Sorted, so that the sum's rounding doesn't depend on how the rows were dealt.
        sample = [row for b in batches for row in zip(*(c.to_pylist() for c in b.columns))]
        sample.sort(key=lambda row: (row[0], row[4]))
        texts = [np.frombuffer(row[4], np.int32) for row in sample]
        sizes = np.maximum([row[3] for row in sample], 1)
        for number, how in enumerate(fits.values()):
            labelled = [k for k, row in enumerate(sample) if row[2][number] is not None]
            values = np.array([sample[k][2][number] for k in labelled])
            model = _fit([texts[k] for k in labelled], sizes[labelled] ** how.power, values, np.array([sample[k][1] for k in labelled], bool), how)
            if model:
                cells = number, model.weights.astype(np.float32).tobytes(), model.slope, model.shift
                yield pa.RecordBatch.from_pydict(dict(zip(("label", "weights", "slope", "shift"), ([c] for c in cells))))

    # One row per label: bounded.
    found = {
        r.label: r for r in written.coalesce(1).mapInArrow(fit, "label bigint, weights binary, slope double, shift double").collect()
    }
    return [
        QualityModel(np.frombuffer(found[i].weights, np.float32), how.power, found[i].slope, found[i].shift) if i in found else None
        for i, how in enumerate(fits.values())
    ]


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 10_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel | None:
    """The model of one label; see ``train_label_models``."""
    return train_label_models(docs, labels, {label_col: LABELS["quality"]}, sample_rows, id_col, text_col)[0]


def _counts(text: bytes, words: list[bytes]) -> tuple[int, int, int, int]:
    """Characters in words, symbols, repeated lines and words in repeated runs of five."""
    lines = Counter(line for line in text.split(b"\n") if line and not line.isspace())
    runs = list(zip(words, words[1:], words[2:], words[3:], words[4:]))
    repeated = 0
    if len(set(runs)) < len(runs):
        seen, upto = Counter(runs), 0
        for i, r in enumerate(runs):
            if seen[r] > 1:
                repeated += i + 5 - max(i, upto)
                upto = i + 5
    return len(b"".join(words).decode()), len(_SYMBOLS.findall(text)), sum(lines.values()) - len(lines), repeated


def judge_quality(
    docs: DataFrame,
    model: QualityModel | None,
    threshold: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    toxicity: QualityModel | None = None,
) -> DataFrame:
    """Per document: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, p_quality.

    ``base_failed``: under 10 words, or over a fifth of the words lie in runs
    of five words that occur twice or more. ``kept``: not base_failed, and the
    model's calibrated probability of good quality reaches ``threshold``, and
    that of being toxic, by the model ``toxicity``, stays under a half. A model
    that is None rejects nothing; without ``model``, ``p_quality`` is null.

    Null and empty texts have no words and fail. Null and repeated ids are
    judged like others. Other columns don't matter.
    """
    # One sum gives both verdicts: quality in the real part, toxicity in the imaginary one.
    quality, toxic = (np.zeros(FEATURES, np.float32) if m is None else m.weights for m in (model, toxicity))
    state: dict = {}

    def judge(ids: list, texts: list) -> Iterator[tuple]:
        if not state:
            state["weights"] = quality + 1j * toxic
            state["known"] = _WordScores(state["weights"])
        for doc, text in zip(ids, texts):
            text = text or b""
            words = text.split()
            n = len(words)
            counts = _counts(text, words)
            failed = n < 10 or 100 * counts[3] > 20 * n
            p, clean = None, True
            if n and (model is not None or toxicity is not None):
                state["known"].trim()
                different = set(words)
                size = len(different)
                total = sum(map(state["known"].__getitem__, different)) + complex(state["weights"][_pair_features(words)].sum())
                p = None if model is None else model.probability(total.real, size)
                clean = toxicity is None or toxicity.probability(total.imag, size) < 0.5
            yield doc, n, *counts, failed, not failed and clean and (p is None or p >= threshold), p

    source = docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string").cast("binary"))
    return map_rows(
        source,
        judge,
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,"
        " base_failed boolean, kept boolean, p_quality double",
    )
