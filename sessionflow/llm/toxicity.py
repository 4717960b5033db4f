"""Toxicity scores from clauses that a weighted finite-state grammar matches.

Words become symbols: insult, threat, target, negation, reporting verb or other. Transducers
then read a clause from left to right and rewrite its symbols: an insult after a target
becomes a targeted insult, a target after a threat a threatened one, and matches after a
negation or a reporting verb are marked as such. The transducers are composed into one
machine, which passes over each clause once.

Two things are learned from labelled documents. The lexicon gives insulting words and word
beginnings a weight, the share of toxic documents among those that have it. A noisy-or fit
first settles which of the words in a toxic document explain its label, so words that merely
appear beside an insult earn nothing. And each kind of match gets a factor: how often it
really comes with a toxic label. The factors of negated and reported matches are learned from
documents without any other match.

A clause is as toxic as its strongest match. A document's score is the chance that at least one of
its clauses is toxic. Clauses that deny or report an insult say the same thing however often they
are repeated, so only the strongest of them counts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.storage import stored

MAX_LABELLED = 20_000
THRESHOLD = 0.3

INSULTS = "idiot moron stupid loser scum trash clown worthless disgusting pathetic idiotin dumm trottel abschaum imbécile crétin ordure idiota estúpido imbécil basura escoria"
WORDS = {
    "T": "kill hurt destroy beat attack töten schlagen vernichten tuer frapper détruire matar golpear destruir",
    "Y": "you your yourself du dich dein sie ihr tu toi vous votre tú ti usted ustedes",
    "N": "not no never isn't aren't nicht kein keine nie pas jamais aucun nunca jamás ningún",
    "R": "said says wrote called quoted reported sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
PREFIXES = range(4, 8)
FACTORS = {"I": 0.9, "J": 1.0, "K": 0.6, "n": 0.15, "r": 0.2}
"""Prior factor of each match: insult, targeted insult, threat, negated match, reported match."""
PRIOR_DOCS = 5
DISTANT = {"n", "r"}
"""Matches that the author does not assert. Their priors weigh as much as ``DISTANT_DOCS`` documents."""
DISTANT_DOCS = 20

_CLAUSE = re.compile(r"[^.!?;\n]+")
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_SYMBOL = {word: symbol for symbol, words in WORDS.items() for word in words.split()}
_ALPHABET = "oITYNR"

Table = dict[tuple[int, str], tuple[int, str]]


def after(trigger: str, span: int, rewrite: dict[str, str]) -> Table:
    """A transducer that rewrites symbols which follow ``trigger`` within ``span`` words."""
    symbols = set(_ALPHABET) | set(FACTORS)
    return {
        (left, s): (span if s == trigger else max(left - 1, 0), rewrite.get(s, s) if left else s)
        for left in range(span + 1)
        for s in symbols
    }


def compose(first: Table, second: Table) -> Table:
    """The transducer that feeds the output of ``first`` to ``second``; both start in state 0."""
    number, table, waiting = {(0, 0): 0}, {}, [(0, 0)]
    while waiting:
        a, b = waiting.pop()
        for symbol in _ALPHABET:
            next_a, between = first[a, symbol]
            next_b, out = second[b, between]
            if (next_a, next_b) not in number:
                number[next_a, next_b] = len(number)
                waiting.append((next_a, next_b))
            table[number[a, b], symbol] = (number[next_a, next_b], out)
    return table


def grammar() -> Table:
    """All transducers as one: target, threat, negation, reported speech."""
    machine = after("Y", 4, {"I": "J"})
    machine = compose(machine, after("T", 4, {"Y": "K"}))
    machine = compose(machine, after("N", 3, {"I": "n", "J": "n", "K": "n"}))
    return compose(machine, after("R", 8, {"I": "r", "J": "r", "K": "r"}))


def features(words: Iterable[str]) -> set[str]:
    """Each word, closed by ``$``, and the beginnings of longer ones."""
    return {f for w in words for f in (w + "$", *(w[:k] for k in PREFIXES if len(w) > k))}


@dataclass
class ToxicityModel:
    """Lexicon weights by feature and factors by kind of match; small enough to send with each task."""

    weights: dict[str, float]
    factors: dict[str, float] = field(default_factory=lambda: dict(FACTORS))

    def __post_init__(self) -> None:
        self.table = grammar()
        self.seen: dict[str, float] = {}

    def weight(self, word: str) -> float:
        """The highest weight among the word's features, 0 for a harmless word."""
        found = self.seen.get(word)
        if found is None:
            if len(self.seen) > 500_000:
                self.seen.clear()
            found = self.seen[word] = max((self.weights.get(f, 0.0) for f in features([word])), default=0.0)
        return found

    def clauses(self, text: str | None) -> Iterator[list[tuple[str, float]]]:
        """The kind and lexicon weight of every match of each clause that has one."""
        lowered = (text or "").lower()
        words = set(_WORD.findall(lowered))
        if not any(self.weight(w) or _SYMBOL.get(w) == "T" for w in words):
            return
        for clause in _CLAUSE.findall(lowered):
            state, found = 0, []
            for word in _WORD.findall(clause):
                weight = self.weight(word)
                state, out = self.table[state, "I" if weight else _SYMBOL.get(word, "o")]
                if out in self.factors:
                    found.append((out, weight or 1.0))
            if found:
                yield found

    def matches(self, text: str | None) -> list[tuple[str, float]]:
        """All matches of a text in order."""
        return [match for clause in self.clauses(text) for match in clause]

    def score(self, text: str | None) -> float:
        """The chance that some clause is toxic; 0 without a match, so also for empty texts."""
        harmless, distant = 1.0, 0.0
        for clause in self.clauses(text):
            toxic, kind = max((weight * self.factors[kind], kind) for kind, weight in clause)
            if kind in DISTANT:
                distant = max(distant, toxic)
            else:
                harmless *= 1 - toxic
        return 1 - harmless * (1 - distant)


def explain(docs: list[list[str]], toxic: Counter, clean: Counter, rounds: int = 12) -> dict[str, float]:
    """Weights of the features that explain toxic documents, by a noisy-or fit.

    Each round shares every toxic document among its features by their strength so far. A
    feature stays while its share is large against the documents it appears in, clean ones
    counted four times.
    """
    strength = {f: toxic[f] / (toxic[f] + clean[f] + 1) for f in toxic}
    for _ in range(rounds):
        share: Counter = Counter()
        for found in docs:
            total = sum(strength[f] * toxic[f] for f in found)
            for f in found:
                share[f] += strength[f] * toxic[f] / total
        strength = {f: share[f] / (toxic[f] + 4 * clean[f] + 1) for f in strength}
        strength = {f: s for f, s in strength.items() if s > 0.02}
        docs = [kept for found in docs if (kept := [f for f in found if f in strength])]
    return {f: (toxic[f] + 0.5) / (toxic[f] + clean[f] + 1) for f in strength}


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learns from up to ``max_labelled`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; rows without either are ignored). Repeated
    texts count once, as toxic if any of their labels says so. What reaches the driver is bounded by ``max_labelled``. Known insults
    start with a few documents' credit, so the model also works with few labels or none.
    """
    chosen = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    texts = stored(texts.groupBy("text").agg(F.max("toxic").alias("toxic")), "toxicity-sample")

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"], strict=True):
                (toxic if label else clean).update(features(set(_WORD.findall((text or "").lower()))))
        both = sorted(toxic.keys() | clean.keys())
        if both:
            yield pd.DataFrame({"feature": both, "toxic": [toxic[f] for f in both], "clean": [clean[f] for f in both]})

    counted = texts.mapInPandas(counts, "feature string, toxic long, clean long").groupBy("feature")
    suspects = counted.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    rows = suspects.where("toxic >= 3 AND toxic >= 4 * clean").collect()
    toxic, clean = Counter({r.feature: r.toxic for r in rows}), Counter({r.feature: r.clean for r in rows})
    known = {word + "$" for word in INSULTS.split()}

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = (features(set(_WORD.findall((t or "").lower()))) for t in batch["text"])
            # A known insult explains its document by itself.
            if rows := [sorted(f & toxic.keys()) for f in found if not f & known]:
                yield pd.DataFrame({"found": rows})

    found = [r.found for r in texts.where("toxic = 1").mapInPandas(listed, "found array<string>").collect() if r.found]
    weights = explain(found, toxic, clean)
    weights |= {f: (toxic[f] + PRIOR_DOCS) / (toxic[f] + clean[f] + PRIOR_DOCS + 0.5) for f in known}
    model = ToxicityModel(weights)

    def kinds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [({m[0] for m in model.matches(t)}, int(y)) for t, y in zip(batch["text"], batch["toxic"], strict=True)]
            rows = [(k, y) for kinds, y in found for k in kinds if k not in DISTANT or len(kinds) == 1]
            if rows:
                yield pd.DataFrame(rows, columns=["kind", "toxic"])

    seen = texts.mapInPandas(kinds, "kind string, toxic long").groupBy("kind").agg(F.sum("toxic"), F.count(F.lit(1)))
    for kind, hits, total in seen.collect():
        prior = DISTANT_DOCS if kind in DISTANT else PRIOR_DOCS
        model.factors[kind] = (hits + prior * FACTORS[kind]) / (total + prior)
    return model


def scorer(model: ToxicityModel):
    """A column function that gives a whole text's toxicity, between 0 and 1; NULL scores like an empty text."""
    weights, factors = model.weights, model.factors

    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = ToxicityModel(weights, factors)
        for texts in batches:
            yield texts.map(own.score, na_action=None).astype("float64")

    return run


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with the ``toxicity`` of each text; a column of that name is replaced."""
    return docs.withColumn("toxicity", scorer(model)("text"))
