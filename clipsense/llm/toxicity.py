"""Toxicity: a weighted finite-state grammar over clauses."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipsense.llm.labelled import labelled_sample, logistic_fit, sigmoid
from clipsense.llm.texts import WordTable, each_text

#: Word classes of the grammar. Insults and their weights are learned from labels.
OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
CLASSES = {
    THREAT: "kill hurt destroy burn beat shoot stab töten schlagen tuer frapper matar golpear",
    TARGET: "you your yours u he she they him her them du dich ihr euch tu toi vous tú te vosotros ustedes",
    NEGATION: "not never no neither hardly isn't aren't don't kein keine nie jamais nunca",
    REPORT: "said says wrote writes called quoted claimed alleged sagte schrieb dit écrit dijo escribió",
}
THREAT_WEIGHT = 1.0
CLAUSE_END = (b".", b"!", b"?", b";", b":")


@dataclass
class Transducer:
    """A machine that reads word classes and weighs what it passes on.

    ``step`` maps a state and a word class to the next state and a factor for
    the weight of that word; missing entries keep the state and the weight.
    ``final`` gives a factor for the whole clause by the state at its end.
    """

    step: dict[tuple[int, int], tuple[int, float]]
    final: dict[int, float]


#: Passes the weight of insults and threats only.
OFFENCE = Transducer({(0, c): (0, 0.0) for c in (OTHER, TARGET, NEGATION, REPORT)}, {})
#: A negated offence counts less; the negation reaches over two words.
NEGATED = Transducer({**{(s, NEGATION): (2, 1.0) for s in range(3)},
                      **{(s, c): (s - 1, 0.4) for s in (1, 2) for c in (INSULT, THREAT)},
                      **{(s, c): (s - 1, 1.0) for s in (1, 2) for c in (OTHER, TARGET, REPORT)}}, {})
#: What somebody is said to have said counts less until the clause ends.
REPORTED = Transducer({(0, REPORT): (1, 1.0), **{(1, c): (1, 0.6) for c in (INSULT, THREAT)}}, {})
#: An offence aimed at somebody counts more. State 1: offence, 2: target, 3: both.
AIMED = Transducer({**{(0, c): (1, 1.0) for c in (INSULT, THREAT)}, (0, TARGET): (2, 1.0), (1, TARGET): (3, 1.0),
                    **{(2, c): (3, 1.0) for c in (INSULT, THREAT)}}, {3: 1.25})


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One machine that reads each word with both and multiplies their factors."""
    def states(t: Transducer) -> list[int]:
        return sorted({0, *(s for s, _ in t.step), *(s for s, _ in t.step.values()), *t.final})

    width = len(states(second))
    step, final = {}, {}
    for a in states(first):
        for b in states(second):
            final[a * width + b] = first.final.get(a, 1.0) * second.final.get(b, 1.0)
            for c in range(6):
                to_a, by_a = first.step.get((a, c), (a, 1.0))
                to_b, by_b = second.step.get((b, c), (b, 1.0))
                step[a * width + b, c] = to_a * width + to_b, by_a * by_b
    return Transducer(step, final)


GRAMMAR = compose(compose(compose(OFFENCE, NEGATED), REPORTED), AIMED)
EDGES = re.compile(r"^\W+|\W+$")


def bare(word: bytes) -> str:
    """A word in lower case without outer punctuation."""
    return EDGES.sub("", word.decode("utf-8", "replace").lower())


@dataclass
class ToxicityModel:
    """Learned insults and the weights that turn clause scores into a probability."""

    insults: dict[str, float]
    weights: np.ndarray

    def __post_init__(self):
        fixed = {w: (c, THREAT_WEIGHT if c == THREAT else 0.0) for c, ws in CLASSES.items() for w in ws.split()}
        self.known = fixed | {w: (INSULT, weight) for w, weight in self.insults.items()}

    def classes(self, words: list[bytes]) -> list[tuple[int, float]]:
        """The class and weight of each word."""
        return [self.known.get(bare(w), (OTHER, 0.0)) for w in words]

    def clause_scores(self, text: bytes, table: WordTable) -> tuple[list[float], int]:
        """The scores of clauses with an offence, and the number of words of the text."""
        scores, total = [], 0
        for line in text.split(b"\n"):
            words = line.split()
            total += len(words)
            read = table(words)
            if not any(weight for _, weight in read):
                continue
            state, score = 0, 0.0
            for word, (kind, weight) in zip(words, read):
                state, factor = GRAMMAR.step[state, kind]
                score += weight * factor
                if word.endswith(CLAUSE_END):
                    scores.append(score * GRAMMAR.final[state])
                    state, score = 0, 0.0
            scores.append(score * GRAMMAR.final[state])
        return [s for s in scores if s], total

    def features(self, text: bytes, table: WordTable) -> list[float]:
        scores, words = self.clause_scores(text, table)
        total = sum(scores)
        return [max(scores, default=0.0), np.log1p(total), np.log1p(200 * total / (words + 20)), float(total > 0)]


def learn_insults(sample: list[tuple[str, int]], least: int = 4, odds: float = 2.0) -> dict[str, float]:
    """Words typical of toxic texts, weighted by their log odds.

    A word counts once for each word it follows, so copies of one text don't
    make its words look typical. Words with fewer than ``least`` such places in
    toxic texts or log odds under ``odds`` are left out.
    """
    places: tuple[dict, dict] = (defaultdict(set), defaultdict(set))
    sizes = [1, 1]
    for text, label in sample:
        words = text.encode().split()
        sizes[label] += len(words)
        for before, word in zip([b"", *words], words):
            places[label][word].add(before)
    counts: tuple[dict, dict] = (defaultdict(int), defaultdict(int))
    for label in (0, 1):
        for word, befores in places[label].items():
            counts[label][bare(word)] += len(befores)
    found = {}
    for word, n in counts[1].items():
        weight = np.log((n + 0.5) / sizes[1]) - np.log((counts[0].get(word, 0) + 0.5) / sizes[0])
        if word and n >= least and weight >= odds:
            found[word] = min(float(weight), 6.0) / 3
    return found


def train_toxicity(sample: list[tuple[str, int]]) -> ToxicityModel:
    """Learn insults on one half of the texts and the final weights on the other.

    Without texts of both labels every score is that of the grammar's fixed
    words, or close to the only label's.
    """
    texts = sorted(sample)
    model = ToxicityModel(learn_insults(texts[::2] + texts[1::4]), np.array([0.0, 0.0, 1.0, 2.0, -3.0]))
    rest = texts[3::4]
    if len({label for _, label in rest}) == 2:
        table = WordTable(model.classes)
        rows = np.array([model.features(t.encode(), table) for t, _ in rest])
        model.weights = logistic_fit(rows, np.array([y for _, y in rest], float), 1e-3)
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 8_000, longest: int = 20_000) -> ToxicityModel:
    """Train on at most ``sample_rows`` labelled texts of at most ``longest`` characters.

    Reads ``doc_id`` and ``text`` of ``docs`` and ``doc_id`` and ``toxic`` of ``labels``.
    """
    return train_toxicity(labelled_sample(docs, labels, "toxic", sample_rows, longest))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The probability that a whole text is toxic; null counts as empty."""
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = WordTable(model.classes)
        for texts in batches:
            rows = np.array([model.features(t, table) for t in each_text(texts)]).reshape(-1, len(model.weights) - 1)
            yield pa.array(sigmoid(rows @ model.weights[:-1] + model.weights[-1]))

    return score(text)
