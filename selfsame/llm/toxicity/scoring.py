"""Scoring documents by the clauses that the grammar matches.

Each word is mapped to its class and run through the composed grammar. The weights of a clause's matches add up to
its weight, those of all clauses to the document's *evidence*, and a logistic curve turns that into a probability.
"""

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from selfsame.llm.batches import map_rows
from selfsame.llm.corpus import sample_labelled_documents, stored, prepare_texts
from selfsame.llm.fitting import minimise, sigmoid
from selfsame.llm.toxicity.grammar import (
    CLAUSE_ENDS,
    HARM,
    INSULT,
    MATCHES,
    WORDS_BY_SYMBOL,
    WORD,
    build_grammar,
)
from selfsame.llm.toxicity.lexicon import learn_toxic_terms
from selfsame.sources.scratch import scratch_scope

# The curve before any label is seen: one insult that is aimed at somebody, or one threat, makes a short text toxic.
DEFAULT_COEFFICIENTS = (-3.0, 1.75, 1.75)

_TOKEN_PATTERN = re.compile(r"""[^\W\d_]+(?:['’][^\W\d_]+)?|["“”„«»,.!?;\n]""")

_SCORES_SCHEMA = """
    doc_id bigint, score double, evidence double, density double,
    clauses array<struct<start: int, end: int, weight: double>>"""


@dataclass(frozen=True)
class ToxicityModel:
    """What labels add to the grammar.

    Attributes:
        insults: The weights of further lower-case words, and of stems that end in ``*``.
        curve: The log-odds without evidence, and their slopes in the logarithms of evidence and of its density.
    """

    insults: Mapping[str, float] = field(default_factory=dict)
    curve: tuple[float, float, float] = DEFAULT_COEFFICIENTS


def score_toxicity(docs: DataFrame, model: ToxicityModel | None = None) -> DataFrame:
    """Score every document, in one pass and without a shuffle of texts.

    Returns ``doc_id``, ``score`` between 0 and 1, ``evidence``, its ``density`` per hundred words and marks, and the
    matched ``clauses`` with their offsets in code points. A null or empty text has no evidence, and scores like any
    other text without. The package's rules for ids, other columns and empty tables apply.
    """
    return map_rows(
        prepare_texts(docs), _Scorer(model or ToxicityModel()).score, _SCORES_SCHEMA
    )


@scratch_scope()
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    max_terms: int = 5_000,
) -> ToxicityModel:
    """Learn insults and the curve from ``labels``, which have ``doc_id`` and ``toxic`` (1 or 0).

    The fit reads a sample of at most ``max_training_rows`` labelled documents, in which copies count once, and
    considers the ``max_terms`` most telling terms. Null labels are skipped. Unless there are both toxic and clean
    examples, the result is the grammar as it is.
    """
    drawn = sample_labelled_documents(
        prepare_texts(docs), labels, "toxic", max_training_rows
    )
    sample = stored(
        drawn.groupBy("text").agg(
            F.min("doc_id").alias("doc_id"), F.max("label").alias("label")
        )
    )
    insults = learn_toxic_terms(sample, max_terms)
    scores = map_rows(
        sample.select("doc_id", "text"),
        _Scorer(ToxicityModel(insults)).score,
        _SCORES_SCHEMA,
    )
    examples = (
        scores.drop("clauses")
        .join(sample.drop("text"), "doc_id")
        .toArrow()
        .sort_by("doc_id")
        .to_pandas()
    )
    if examples["label"].nunique() < 2:
        return ToxicityModel()
    features = np.array(
        [
            _features(*values)
            for values in zip(examples["evidence"], examples["density"])
        ]
    )
    return ToxicityModel(
        insults, _fit_logistic_regression(features, examples["label"].to_numpy())
    )


def _features(evidence: float, density: float) -> tuple[float, float, float]:
    return 1.0, math.log1p(evidence), math.log1p(density)


def _fit_logistic_regression(
    features: np.ndarray, toxic: np.ndarray
) -> tuple[float, float, float]:
    """Logistic regression with a standard normal prior around the default curve."""
    default = np.array(DEFAULT_COEFFICIENTS)

    def objective(curve: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ curve
        shift = curve - default
        loss = np.sum(np.logaddexp(0, log_odds) - toxic * log_odds) + shift @ shift / 2
        return loss, (sigmoid(log_odds) - toxic) @ features + shift

    return tuple(minimise(objective, default).tolist())


class _Scorer:
    """The grammar with a model's words, ready to be sent to the tasks."""

    def __init__(self, model: ToxicityModel):
        self.arcs = build_grammar()
        self.curve = np.array(model.curve)
        self.stems = {
            term[:-1]: weight
            for term, weight in model.insults.items()
            if term.endswith("*")
        }
        self.words = {
            term: (INSULT, weight)
            for term, weight in model.insults.items()
            if not term.endswith("*")
        }
        self.words |= {
            word: (symbol, 1.0)
            for symbol, members in WORDS_BY_SYMBOL.items()
            for word in members
        }
        self.triggers = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for trigger in (
            *self.stems,
            *(
                word
                for word, (symbol, _) in self.words.items()
                if symbol in (INSULT, HARM)
            ),
        ):
            self.triggers.add_word(trigger)
        self.triggers.make_automaton()

    def score(self, doc_id: int, text: str) -> Iterator[tuple]:
        # Every match needs an insult or a verb of harm, and most texts have neither.
        clauses, n_tokens = (
            self._matched_clauses(text)
            if any(self.triggers.iter(text.lower()))
            else ([], 0)
        )
        evidence = math.fsum(weight for _, _, weight in clauses)
        density = 100 * evidence / (100 + n_tokens)
        yield doc_id, float(
            sigmoid(self.curve @ _features(evidence, density))
        ), evidence, density, clauses

    def _matched_clauses(self, text: str) -> tuple[list[tuple[int, int, float]], int]:
        """Start, end and weight of the clauses that have a match, and the number of tokens."""
        clauses = []
        state = 0
        start = 0
        clause_weight = 0.0
        n_tokens = 0
        for token in _TOKEN_PATTERN.finditer(text):
            n_tokens += 1
            symbol, word_weight = self._classify(token[0].lower().replace("’", "'"))
            state, output, arc_weight = self.arcs[state][symbol]
            if output in MATCHES:
                clause_weight += word_weight * arc_weight
            elif output in CLAUSE_ENDS:
                if clause_weight:
                    clauses.append((start, token.end(), clause_weight))
                start, clause_weight = token.end(), 0.0
        if clause_weight:
            clauses.append((start, len(text), clause_weight))
        return clauses, n_tokens

    def _classify(self, word: str) -> tuple[str, float]:
        """The class and weight of a word: its own, or else those of its longest stem."""
        if word in self.words:
            return self.words[word]
        for size in range(self.triggers.longest_prefix(word), 0, -1):
            if word[:size] in self.stems:
                return INSULT, self.stems[word[:size]]
        return WORD, 1.0
