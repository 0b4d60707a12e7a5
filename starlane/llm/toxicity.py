"""Toxicity by a weighted finite-state grammar over clauses."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlane.llm.tables import sampled_ids, without

#: Symbols that words turn into.
OTHER, END, INSULT, THREAT, TARGET, NEGATION, REPORT = range(7)
TOKEN = re.compile(r"[^\W\d_]+|[.!?;\n]")
#: Words of English, German, French and Spanish for each symbol.  Insults are learned.
WORDS = {
    THREAT: "kill hurt destroy shoot stab beat burn töten umbringen verletzen tuer frapper détruire matar golpear destruir",
    TARGET: "you your yourself du dich dir dein ihr euch toi ton vous votre tú ti usted ustedes",
    NEGATION: "not never isn aren don won nicht kein keine nie jamais nunca jamás",
    REPORT: "said says wrote claimed called quoted reported sagte schrieb behauptete dit écrit déclaré dijo escribió afirmó",
}

#: A transducer maps (state, symbol) to (next state, weight); what it lacks keeps the state at weight 1.  It starts in state 0.
Transducer = dict[tuple[int, int], tuple[int, float]]

#: A negation weakens what follows within two words.
NEGATED: Transducer = {(s, NEGATION): (2, 1.0) for s in range(3)}
NEGATED |= {(2, OTHER): (1, 1.0), (1, OTHER): (0, 1.0), **{(s, x): (0, 0.3) for s in (1, 2) for x in (INSULT, TARGET)}}
#: After an address, insults weigh more.
AIMED: Transducer = {(0, TARGET): (1, 1.0), (1, INSULT): (1, 1.5)}
#: An address alone weighs nothing; after a threat it does.
THREATENED: Transducer = {(0, TARGET): (0, 0.0), (0, THREAT): (1, 1.0), (1, TARGET): (0, 2.0)}
#: Reported speech weighs half to the end of the clause.
REPORTED: Transducer = {(0, REPORT): (1, 1.0), (1, INSULT): (1, 0.5), (1, TARGET): (1, 0.5)}


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One transducer that runs both side by side and multiplies their weights."""
    sizes = [1 + max(max(s, to) for (s, _), (to, _) in t.items()) for t in (first, second)]
    out = {}
    for a in range(sizes[0]):
        for b in range(sizes[1]):
            for symbol in range(REPORT + 1):
                (x, v), (y, w) = first.get((a, symbol), (a, 1.0)), second.get((b, symbol), (b, 1.0))
                out[a * sizes[1] + b, symbol] = x * sizes[1] + y, v * w
    return out


GRAMMAR = compose(compose(NEGATED, AIMED), compose(THREATENED, REPORTED))


def clause_weight(clause: Iterable[int]) -> float:
    """The weights of all insults and addresses of a clause, as the grammar sets them."""
    state, total = 0, 0.0
    for symbol in clause:
        state, weight = GRAMMAR[state, symbol]
        if symbol in (INSULT, TARGET):
            total += weight
    return total


class Symbols(dict):
    """Symbols of words, looked up once each.  A word is an insult if it begins with a stem of ``insults``."""

    def __init__(self, insults: Iterable[str], limit: int = 1_000_000):
        self.stems, self.limit = frozenset(insults), limit
        self.lengths = sorted(set(map(len, self.stems)))
        self.known = {w: symbol for symbol, words in WORDS.items() for w in words.split()} | dict.fromkeys(".!?;\n", END)

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        insult = any(word[:n] in self.stems for n in self.lengths)
        found = self[word] = INSULT if insult else self.known.get(word, OTHER)
        return found


def features(text: str, symbols: Symbols) -> tuple[float, float, float]:
    """A constant, the weight of all matched clauses, and that weight per word, both as logarithms."""
    codes = bytes(map(symbols.__getitem__, TOKEN.findall(text.lower())))
    matched = (c for c in codes.split(bytes([END])) if INSULT in c or THREAT in c)
    total = sum(map(clause_weight, matched))
    words = len(codes) - codes.count(END)
    return 1.0, np.log1p(total), np.log1p(1000 * total / max(words, 20))


class ToxicityModel(NamedTuple):
    insults: list[str]
    weights: np.ndarray


def learn_insults(texts: list[str], toxic: np.ndarray, min_places: int = 8, min_ratio: float = 8.0, stems: range = range(3, 13)) -> list[str]:
    """Word stems that are at least ``min_ratio`` times as frequent in toxic texts.

    A word counts once for each word that it follows.  So copies of one text
    count like one, and so does a word that is repeated over and over.  Of
    stems that begin alike the shortest is found first, and then made as long
    as it can be while it keeps nine tenths of its places in toxic texts.
    """
    places, counts = (set(), set()), (Counter(), Counter())
    for text, label in zip(texts, toxic):
        words = [".", *re.findall(r"[^\W\d_]+", text.lower())]
        places[label].update(zip(words, words[1:]))
    for label in (0, 1):
        for word, n in Counter(word for _, word in places[label]).items():
            counts[label].update({word[:length]: n for length in stems if length <= len(word)})
    size = [max(1, len(p)) for p in places]
    kept: list[str] = []
    for stem in sorted((s for s, n in counts[1].items() if n >= min_places), key=lambda s: (len(s), s)):
        ratio = counts[1][stem] / size[1] / ((counts[0][stem] + 0.5) / size[0])
        if ratio >= min_ratio and not any(stem.startswith(k) for k in kept):
            kept.append(stem)
    alike = {k: [s for s, n in counts[1].items() if n >= 0.9 * counts[1][k] and s.startswith(k)] for k in kept}
    return [max(found, key=len) for found in alike.values()]


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, rows_per_label: int = 2000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> ToxicityModel:
    """Learn insults, and how clause weights turn into a score, from ``labels`` of 0 or 1.

    At most ``rows_per_label`` documents of each label are used, those whose ids
    have the smallest hashes.  They are drawn from the labels alone, so no text
    is read but theirs.  Null labels and texts teach nothing.
    """
    ids = sampled_ids(labels.where(F.col(label_col).isin(0, 1)), id_col, label_col, rows_per_label)
    known = docs.where(F.col(text_col).isNotNull()).join(F.broadcast(ids), F.col(id_col) == F.col("_id"))
    rows = sorted(map(tuple, known.select(text_col, "_group").collect()))
    texts, toxic = [text for text, _ in rows], np.array([label for _, label in rows], int)
    insults = learn_insults(texts, toxic)
    symbols = Symbols(insults)
    x = np.array([features(text, symbols) for text in texts]).reshape(-1, 3)
    weights = np.zeros(3)
    for _ in range(25):  # Newton steps of a logistic regression, held back by a small penalty
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3)
        weights += np.linalg.solve(hessian, x.T @ (toxic - p) - 0.1 * weights)
    return ToxicityModel(insults, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` from 0 to 1, which replaces a column of that name.

    The grammar scores each clause that has an insult or a threat; the model
    turns their sum, and its share of the text, into a score.  Null and empty
    texts score like any text without a match.  Repeated rows score alike.
    """
    kept = without(docs, "toxicity")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols = Symbols(model.insults)
        for batch in batches:
            found = np.array([features(text.as_py() or "", symbols) for text in batch.columns[-1]]).reshape(-1, 3)
            score = 1 / (1 + np.exp(-found @ model.weights))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(score)], [*batch.schema.names[:-1], "toxicity"])

    return kept.select("*", F.col(text_col).cast("string").alias("_text")).mapInArrow(scan, kept.schema.add("toxicity", "double"))
