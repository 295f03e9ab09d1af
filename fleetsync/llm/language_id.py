"""Language identification by averaged embeddings of hashed subwords and a linear softmax."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .sampling import labelled_sample

UNDETERMINED = "und"
BUCKETS = 1 << 16
DIMENSIONS = 16
SAMPLE_PER_LANGUAGE = 300  # labelled rows the model is fitted on, for each language
SNIPPET_WORDS = (2, 5, 12, 30, 80)  # texts are cut into pieces of these lengths, so that short texts are learnt too
PASSES = 3
RATE = 0.5
LOST = 0.002  # share of texts in known languages that the bound on familiarity may reject where it can't tell them from others
SLICE = 20_000  # words of a text that are looked up at once


def subwords(words: list[str]) -> np.ndarray:
    """Buckets of all stretches of 3 and 4 bytes of the words, a space marking each end of a word."""
    raw = np.frombuffer(f" {' '.join(words)} ".encode(), np.uint8)
    space, found = raw == 32, []
    for n in (3, 4):
        last = len(raw) - n + 1
        value, within = np.full(max(0, last), n, np.uint32), np.ones(max(0, last), bool)
        for i in range(n if last > 0 else 0):
            value = value * np.uint32(0x01000193) + raw[i : last + i]
            if 0 < i < n - 1:
                within &= ~space[i : last + i]
        found.append((value * np.uint32(0x9E3779B1) >> np.uint32(16))[within])
    return np.concatenate(found)


@dataclass(frozen=True)
class LanguageModel:
    """What each bucket says of each language: its score, as embeddings and softmax weights multiply out to, and how common it is there."""

    languages: tuple[str, ...]
    tables: bytes  # float32, buckets by the languages' scores and then the logarithms of the bucket's shares
    bias: tuple[float, ...]
    sharpness: float = 1.0  # makes the probabilities agree with held-back texts
    bounds: tuple[float, ...] = ()  # the least familiar that texts may be, by the binary logarithm of their subwords

    def means(self, text: str) -> tuple[int, np.ndarray, np.ndarray]:
        """Subwords of a text, and the means of their scores and of the logarithms of their shares."""
        table = np.frombuffer(self.tables, np.float32).reshape(BUCKETS, -1)
        words, count, total = text.lower().split(), 0, np.zeros(table.shape[1])
        for i in range(0, len(words), SLICE):
            found = subwords(words[i : i + SLICE])
            count, total = count + len(found), total + table.take(found, 0).sum(0, np.float64)
        return count, *np.split(total / count, 2)

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        raw = self.sharpness * (scores + self.bias)
        raw = np.exp(raw - raw.max())
        return raw / raw.sum()

    def identified(self, text: str) -> tuple[str, float, bool]:
        """Language, probability, and whether the text's subwords are familiar enough for it."""
        count, scores, shares = self.means(text)
        p = self.probabilities(scores)
        best = int(p.argmax())
        return self.languages[best], float(p[best]), bool(not self.bounds or shares[best] >= self.bounds[min(size_class(count), len(self.bounds) - 1)])


def size_class(count: int) -> int:
    return count.bit_length()


def familiarity_bounds(known: list[tuple[int, float]], unknown: list[tuple[int, float]]) -> tuple[float, ...]:
    """The least familiar that a text may be, for each size class, from ``(subwords, familiarity)`` of texts.

    It lies between nearly all texts in known languages and nearly all others, nearer to the latter; where
    these overlap, as for very short texts, it rejects ``LOST`` of the known ones. Neighbouring classes count too.
    """
    bounds, of = [], lambda texts, size: np.array([f for n, f in texts if abs(size_class(n) - size) <= 1])
    for size in range(max((size_class(n) for n, _ in known), default=-1) + 1):
        ours, others = of(known, size), of(unknown, size)
        if not len(ours):
            bounds.append(bounds[-1] if bounds else -np.inf)
            continue
        low, high = np.quantile(ours, LOST), np.quantile(others, 0.99) if len(others) else -np.inf
        bounds.append(float(low if high >= low or not len(others) else high + (low - high) / 4))
    return tuple(bounds)


def _snippets(text: str) -> Iterable[np.ndarray]:
    words = text.lower().split()
    at = turn = 0
    while at < len(words):
        n = SNIPPET_WORDS[turn % len(SNIPPET_WORDS)]
        yield subwords(words[at : at + n])
        at, turn = at + n, turn + 1


def fit(rows: Iterable[tuple[str, str]], seed: int = 0) -> LanguageModel:
    """Fits embeddings and weights by stochastic gradient descent on ``(text, language)`` rows.

    Every fifth row is held back. On those the sharpness of the probabilities is set, and the bounds
    below which a text is too unfamiliar: each held-back text, whole and in pieces, counts as one in a known language, and, judged by
    the other languages alone, as one in a language that was left out.
    """
    rows = [(text, language) for text, language in rows if language is not None and has_letter(text)]
    languages = tuple(sorted({language for _, language in rows})) or (UNDETERMINED,)
    held, used = rows[::5], [row for i, row in enumerate(rows) if i % 5] or rows
    examples = [(s, languages.index(language)) for text, language in used for s in _snippets(text)]
    rng = np.random.default_rng(seed)
    k = len(languages)
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    weights, bias = np.zeros((DIMENSIONS, k)), np.zeros(k)
    steps = PASSES * len(examples)
    for step in range(steps):
        if step % len(examples) == 0:
            order = rng.permutation(len(examples))
        buckets, language = examples[order[step % len(examples)]]
        rate = RATE * (1 - step / steps)
        mean = vectors[buckets].mean(0)
        error = mean @ weights + bias
        error = np.exp(error - error.max())
        error /= error.sum()
        error[language] -= 1
        back = weights @ error
        weights -= rate * np.outer(mean, error)
        bias -= rate * 0.1 * error
        np.subtract.at(vectors, buckets, rate * back / len(buckets) * 20)
    shares = np.ones((BUCKETS, k))
    for i in range(k):
        shares[:, i] += np.bincount(np.concatenate([buckets for buckets, language in examples if language == i] or [[]]).astype(int), minlength=BUCKETS)
    tables = np.hstack([vectors @ weights, np.log(shares / shares.sum(0))]).astype(np.float32).tobytes()
    model = LanguageModel(languages, tables, tuple(bias.tolist()))
    if not held:
        return model
    truth = np.array([languages.index(language) for _, language in held])
    logs = np.log(np.array([model.probabilities(model.means(text)[1]) for text, _ in held]) + 1e-30)

    def sharpened(s: float) -> np.ndarray:
        p = np.exp(s * (logs - logs.max(1, keepdims=True)))
        return p / p.sum(1, keepdims=True)

    sharpness = min((0.25, 0.5, 1.0, 1.5, 2.0, 3.0), key=lambda s: -np.log(sharpened(s)[np.arange(len(held)), truth] + 1e-9).mean())
    known, unknown = [], []
    for (text, _), language in zip(held, truth):
        words, at = text.split(), 0
        pieces = [text]
        for turn in range(len(words)):
            n = SNIPPET_WORDS[turn % len(SNIPPET_WORDS)]
            if at + n > len(words):
                break
            pieces.append(" ".join(words[at : at + n]))
            at += n
        for piece in pieces:
            count, _, shares = model.means(piece)
            known.append((count, shares[language]))
            unknown.append((count, max(np.delete(shares, language), default=-np.inf)))
    return LanguageModel(languages, tables, model.bias, sharpness, familiarity_bounds(known, [u for u in unknown if u[1] > -np.inf]))


def fit_on(documents: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id", per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """``fit`` on a sample of ``documents`` of about ``per_language`` rows for each language."""
    rows = documents.select(F.col(text).alias("text"), F.col(language).alias("language"), F.col(key).alias("key"))
    return fit(sorted((r.text or "", r.language) for r in labelled_sample(rows, "language", "key", per_language)))


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def identify(text: Column | str, model: LanguageModel) -> Column:
    """``language``, ``score`` (its probability) and ``accepted`` for whole texts.

    Texts that are null or have no letter get ``und`` with the score 0 and are not accepted.
    """

    @F.arrow_udf("struct<language: string, score: double, accepted: boolean>")
    def identified(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts.to_pylist():
            found.append(model.identified(text) if has_letter(text) else (UNDETERMINED, 0.0, False))
        return pa.StructArray.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*found), (pa.string(), pa.float64(), pa.bool_()))],
            ["language", "score", "accepted"],
        )

    return identified(text)
