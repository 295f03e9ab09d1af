"""Document quality from a linear-chain conditional random field over lines."""

from __future__ import annotations

import string
from collections.abc import Iterable
from dataclasses import dataclass
from math import exp, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .sampling import labelled_sample

SAMPLE_PER_LABEL = 1_500  # labelled rows the model is fitted on, for each of the two labels
STRETCH = 32  # lines that are fitted together
STEPS = 200
GOOD = 0.7  # documents of at least this score are predicted good

UPPER, DIGITS = string.ascii_uppercase.encode(), string.digits.encode()
SYMBOLS = string.punctuation.encode()
CLOSING = tuple(".!?:;\"')”»…。")


def line_features(line: str, seen: bool) -> list[float]:
    """Features of one line without its neighbours; all lie between 0 and about 1."""
    raw, words = line.encode(), line.split()
    n, w = len(raw) or 1, len(words) or 1
    share = lambda of: (len(raw) - len(raw.translate(None, of))) / n
    return [
        log1p(len(line)) / 8,
        share(UPPER),
        min(1.0, 4 * share(SYMBOLS)),
        share(DIGITS),
        1 - len(set(words)) / w,
        sum(map(str.__eq__, words, words[1:])) / w,
        sum(len(word) <= 3 for word in words) / w,
        sum(not word[0].isalnum() for word in words) / w,
        min(1.0, len(line) / w / 20),
        float(line.endswith(CLOSING)),
        float(words[0][0].isupper()) if words else 0.0,
        float(seen),
    ]


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """A row for each line that isn't blank, its own features and those of the lines beside it; and the lines' lengths."""
    lines, seen = [line for line in (text or "").split("\n") if not line.isspace() and line], set()
    own = []
    for line in lines:
        own.append(line_features(line, line in seen))
        seen.add(line)
    if not lines:
        return np.zeros((0, 1 + 3 * len(line_features("", False)))), np.zeros(0)
    own = np.array(own)
    edge = np.zeros((1, own.shape[1]))
    return np.hstack([np.ones((len(lines), 1)), own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge])]), np.array([len(x) for x in lines])


def _marginals(good: np.ndarray, same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains of equal length at once.

    ``good`` holds each line's log-odds of being good, chains by lines; ``same`` the 2 by 2 log
    weights of neighbouring labels. Gives each line's probability of good and, summed over all
    neighbours, the expected counts of label pairs, for each place in the chains.
    """
    chains, n = good.shape
    score, move = np.stack([np.zeros_like(good), good], 2), np.exp(same)
    score = np.exp(score - score.max(2, keepdims=True))
    ahead, behind = np.empty_like(score), np.ones_like(score)
    ahead[:, 0] = score[:, 0] / score[:, 0].sum(1, keepdims=True)
    for t in range(1, n):
        step = ahead[:, t - 1] @ move * score[:, t]
        ahead[:, t] = step / step.sum(1, keepdims=True)
    for t in range(n - 2, -1, -1):
        step = (behind[:, t + 1] * score[:, t + 1]) @ move.T
        behind[:, t] = step / step.sum(1, keepdims=True)
    both = ahead * behind
    pairs = ahead[:, :-1, :, None] * move * (behind * score)[:, 1:, None, :]
    return both[..., 1] / both.sum(2), pairs / pairs.sum((2, 3), keepdims=True)


@dataclass(frozen=True)
class QualityModel:
    weights: tuple[float, ...]
    same: tuple[tuple[float, float], tuple[float, float]]
    slope: float  # turn the share of good text into a document's score
    offset: float

    def good_lines(self, text: str | None) -> tuple[list[float], np.ndarray]:
        """Each line's probability of being good, and its length."""
        rows, lengths = features(text)
        if not len(rows):
            return [], lengths
        (a, b), (c, d) = [[exp(x) for x in row] for row in self.same]
        odds = [exp(max(-30.0, min(30.0, x))) for x in (rows @ np.array(self.weights)).tolist()]
        ahead = [odds[0]]  # odds of good given the lines so far
        for x in odds[1:]:
            o = ahead[-1]
            ahead.append(x * (b + o * d) / (a + o * c))
        found, o = [0.0] * len(odds), 1.0  # and what the lines after it add
        for t in range(len(odds) - 1, -1, -1):
            whole = ahead[t] * o
            found[t] = whole / (1 + whole)
            o *= odds[t]
            o = (c + o * d) / (a + o * b)
        return found, lengths

    def share(self, text: str | None) -> float:
        """The share of a text's characters in good lines; 0 for a text without any."""
        good, lengths = self.good_lines(text)
        return float(np.dot(good, lengths) / lengths.sum()) if good else 0.0

    def score(self, text: str | None) -> float:
        return 1 / (1 + exp(-max(-30.0, min(30.0, self.slope * self.share(text) + self.offset))))


def fit(rows: Iterable[tuple[str | None, int]]) -> QualityModel:
    """Fits line weights on ``(text, label)`` rows, label 1 for good, every line taking its document's label.

    Chains are cut into stretches of ``STRETCH`` lines, the last one filled up with lines that
    don't count. The step from lines to documents is a logistic curve fitted on the same rows.
    """
    rows = [(text, int(label)) for text, label in rows if label is not None]
    sets = [(features(text)[0], label) for text, label in rows]
    width = 1 + 3 * len(line_features("", False))
    stretches = [(x[i : i + STRETCH], label) for x, label in sets for i in range(0, len(x), STRETCH)]
    if len({label for _, label in stretches}) < 2:
        label = stretches[0][1] if stretches else 0
        return QualityModel((0.0,) * width, ((0.0, 0.0), (0.0, 0.0)), 0.0, 4.0 if label else -4.0)
    x = np.zeros((len(stretches), STRETCH, width))
    real = np.zeros((len(stretches), STRETCH))
    label = np.array([y for _, y in stretches], float)[:, None]
    for i, (part, _) in enumerate(stretches):
        x[i, : len(part)], real[i, : len(part)] = part, 1
    # Both labels weigh the same, however many lines their documents have.
    weight = real * np.where(label == 1, 0.5 / (real * label).sum(), 0.5 / (real * (1 - label)).sum())
    beside = weight[:, 1:] * real[:, :-1]
    gold = np.zeros((len(stretches), 1, 2, 2))
    gold[label[:, 0] == 0, 0, 0, 0] = gold[label[:, 0] == 1, 0, 1, 1] = 1
    value = np.zeros(width + 4)
    first, second = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, STEPS + 1):
        good, pairs = _marginals((x @ value[:width]) * real, value[width:].reshape(2, 2))
        slope = np.concatenate(
            [np.tensordot(weight * (good - label), x, 2), ((pairs - gold) * beside[..., None, None]).sum((0, 1)).ravel()]
        ) + 1e-4 * value
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        value -= 0.1 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    same = value[width:].reshape(2, 2)
    model = QualityModel(tuple(value[:width].tolist()), tuple(map(tuple, same.tolist())), 1.0, 0.0)
    shares, labels = np.array([model.share(text) for text, _ in rows]), np.array([y for _, y in rows], float)
    a, b = _logistic(shares, labels)
    return QualityModel(model.weights, model.same, a, b)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset by Newton's method; the small penalty keeps them finite when the labels part cleanly."""
    rows, value = np.stack([x, np.ones_like(x)], 1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ value, -30, 30)))
        slope = rows.T @ (p - y) + 0.1 * value
        value = value - np.linalg.solve(rows.T @ (rows * (p * (1 - p))[:, None]) + 0.1 * np.eye(2), slope)
    return float(value[0]), float(value[1])


def fit_on(labelled: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id", per_label: int = SAMPLE_PER_LABEL) -> QualityModel:
    """``fit`` on a sample of about ``per_label`` rows for each label."""
    rows = labelled.select(F.col(text).alias("text"), F.col(label).alias("label"), F.col(key).alias("key"))
    return fit(sorted((r.text or "", r.label) for r in labelled_sample(rows, "label", "key", per_label)))


def quality(text: Column | str, model: QualityModel) -> Column:
    """Quality of whole texts between 0 and 1. Null, empty and blank texts score lowest."""

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(text) for text in texts.to_pylist()], pa.float64())

    return scores(text)
