"""Document quality: random-indexing word vectors and a small neural network."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipsense.llm.labelled import labelled_sample, sigmoid
from clipsense.llm.texts import WordTable, each_text

#: Stands for a word that equals the one before it.
AGAIN = "<again>"
MARKS = ".,;:!?\"'()[]{}<>|*#$%&/\\+=_~^-"


def word_forms(word: str) -> tuple[str, str]:
    """A word in lower case without outer marks, and its shape.

    The shape is the case of the letters and the marks behind them, so unseen
    words still have a form that the model knows: ``Best!!`` is ``Xx!!``.
    """
    head = word.rstrip(MARKS)
    core = head.lstrip(MARKS)
    case = "x" if core.islower() else "X" if core.isupper() and len(core) > 1 else "Xx" if core.isalpha() else "0"
    return core.lower(), "/" + case * bool(core) + word[len(head):][:3]


@dataclass
class QualityModel:
    """A vector for each known word form, and the network that scores their mean."""

    forms: dict[str, int]
    vectors: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float

    def numbers(self, words: list[bytes]) -> list[int]:
        """The numbers of both forms of each word, in one integer."""
        known = self.forms.get
        pairs = (word_forms(w.decode("utf-8", "replace")) for w in words)
        return [known(form, 0) << 20 | known(shape, 0) for form, shape in pairs]

    def pooled(self, text: bytes, table: WordTable) -> np.ndarray:
        """The mean vector of all word forms of a text; zeros for an empty one."""
        words = text.split()
        if not words:
            return np.zeros(self.vectors.shape[1])
        both = np.array(table(words))
        forms, form_counts = np.unique(both >> 20, return_counts=True)
        shapes, shape_counts = np.unique(both & 0xFFFFF, return_counts=True)
        again = sum(map(eq, words, words[1:]))
        total = form_counts @ self.vectors[forms] + shape_counts @ self.vectors[shapes]
        return (total + again * self.vectors[self.forms[AGAIN]]) / len(words)

    def score(self, pooled: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of mean vectors."""
        layer = np.tanh(with_one(pooled) @ self.hidden)
        return sigmoid(with_one(layer) @ self.output / self.temperature)


def with_one(rows: np.ndarray) -> np.ndarray:
    return np.column_stack([rows, np.ones(len(rows))])


def word_vectors(texts: list[str], size: int, least: int, words: int, seed: int) -> tuple[dict[str, int], np.ndarray]:
    """Random indexing: each form's vector sums the sparse random vectors of the shapes beside it.

    Forms seen in fewer than ``least`` texts share number 0. A form's own random
    vector counts as much as its neighbours do together, so that forms with like
    neighbours stay distinct.
    """
    split = [[word_forms(w.decode()) for w in t.encode().split()] for t in texts]
    seen = Counter(form for doc in split for form in {f for pair in doc for f in pair})
    kept = [f for f, n in sorted(seen.items(), key=lambda x: (-x[1], x[0])) if n >= least][:words]
    forms = {f: i for i, f in enumerate(["", AGAIN, *(f for f in kept if f)])}
    rng = np.random.default_rng(seed)
    signs = np.zeros((len(forms), size))
    for row in signs:
        row[rng.choice(size, 8, replace=False)] = rng.choice([-1, 1], 8)
    beside = Counter()
    for doc in split:
        ids = [(forms.get(a, 0), forms.get(b, 0)) for a, b in doc]
        beside.update((own, shape) for (one, two), (_, shape) in zip(ids[1:], ids) for own in (one, two))
        beside.update((own, shape) for (one, two), (_, shape) in zip(ids, ids[1:]) for own in (one, two))
    sums = np.zeros_like(signs)
    if beside:
        pairs, times = np.array(list(beside)), np.array(list(beside.values()))
        np.add.at(sums, pairs[:, 0], signs[pairs[:, 1]] * times[:, None])
    return forms, sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9) + signs / 8 ** 0.5


def train_quality(sample: list[tuple[str, int]], size: int = 64, units: int = 24, steps: int = 600,
                  seed: int = 7) -> QualityModel:
    """Fit word vectors, network and temperature on labelled texts.

    A fifth of the texts is kept from the network and sets the temperature that
    makes its probabilities match the labels. Without texts of both labels every
    score is the share of label 1, or one half without any text.
    """
    forms, vectors = word_vectors([t for t, _ in sample], size, 3, 20_000, seed)
    model = QualityModel(forms, vectors, np.zeros((size + 1, units)), np.zeros(units + 1), 1.0)
    labels = np.array([y for _, y in sample], float)
    if len(set(labels.tolist())) < 2:
        model.output[-1] = 0.0 if not len(labels) else 8 * (2 * labels[0] - 1)
        return model
    table = WordTable(model.numbers)
    x = np.array([model.pooled(t.encode(), table) for t, _ in sample])
    check = np.arange(len(x)) % 5 == 4
    rng = np.random.default_rng(seed)
    weights = [rng.normal(0, size ** -0.5, (size + 1, units)), rng.normal(0, units ** -0.5, units + 1)]
    spread = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    inputs, y = with_one(x[~check]), labels[~check]
    for step in range(1, steps + 1):
        layer = with_one(np.tanh(inputs @ weights[0]))
        error = (sigmoid(layer @ weights[1]) - y) / len(y)
        back = np.outer(error, weights[1][:-1]) * (1 - layer[:, :-1] ** 2)
        for w, (mean, square), slope in zip(weights, spread, (inputs.T @ back, layer.T @ error)):
            slope = slope + 1e-5 * w
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope ** 2 - square)
            w -= 0.02 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    model.hidden, model.output = weights
    raw = with_one(np.tanh(with_one(x[check]) @ weights[0])) @ weights[1] if check.any() else np.zeros(0)
    if len(set(labels[check].tolist())) == 2:
        def loss(temperature: float) -> float:
            p = np.clip(sigmoid(raw / temperature), 1e-9, 1 - 1e-9)
            return -np.mean(labels[check] * np.log(p) + (1 - labels[check]) * np.log(1 - p))

        model.temperature = min(np.geomspace(0.5, 8, 41).tolist(), key=loss)
    return model


def quality_score(text: Column, model: QualityModel) -> Column:
    """The model's probability that a whole text is good; null counts as empty."""
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = WordTable(model.numbers)
        for texts in batches:
            rows = [model.pooled(t, table) for t in each_text(texts)]
            yield pa.array(model.score(np.array(rows).reshape(len(rows), -1)) if rows else [], pa.float64())

    return score(text)


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 2_000, longest: int = 20_000) -> QualityModel:
    """Train on a bounded sample of labelled documents.

    Reads ``doc_id`` and ``text`` of ``docs`` and ``doc_id`` and ``quality`` of
    ``labels``. The sample holds at most ``sample_rows`` texts of at most
    ``longest`` characters; longer texts are scored but not trained on.
    """
    return train_quality(labelled_sample(docs, labels, "quality", sample_rows, longest))
