"""Learn an insult lexicon, in any language, from documents labelled toxic or clean.

A *term* is either a word or a stem followed by ``*``, which matches every word with that prefix.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    broadcast,
    col,
    concat,
    count,
    desc,
    explode,
    length,
    lit,
    log,
    lower,
    regexp_extract_all,
    substring,
    when,
)

from selfsame.llm.corpus import stored

STEM_LENGTHS = range(3, 11)

# Terms below this weight are about as common in non-toxic text.
_MIN_WEIGHT = 0.3

# Decay factor applied to a toxic document's weight each time one of its terms is selected.
_UNEXPLAINED = 0.7


def learn_toxic_terms(sample: DataFrame, max_terms: int) -> dict[str, float]:
    """Learn up to ``max_terms`` toxic terms from a materialised sample, with weights between 0 and 1.

    A term is a candidate if its toxic rate (the fraction of its occurrences in toxic documents) is far higher than
    any vocabulary word would reach by chance. Its weight is that rate, rescaled so the corpus base rate maps to 0.
    """
    words = array_distinct(regexp_extract_all(lower("text"), lit(r"\p{L}+"), 0))
    doc_words = sample.select("doc_id", "label", explode(words).alias("word"))
    vocabulary = stored(
        doc_words.groupBy("word").agg(
            F.sum("label").alias("toxic"), count("*").alias("uses")
        )
    )
    vocab_size, toxic_count, total_count = vocabulary.agg(
        count("*"), F.sum("toxic"), F.sum("uses")
    ).first()
    if not toxic_count or toxic_count == total_count:
        return {}

    prior = toxic_count / total_count
    min_gain = math.log(vocab_size)
    rate = (col("toxic") + prior) / (col("uses") + 1)
    gain = col("toxic") * log(rate / prior) + (col("uses") - col("toxic")) * log(
        (1 - rate) / (1 - prior)
    )
    candidates = stored(
        vocabulary.select(
            explode(_word_and_stems(col("word"))).alias("term"), "toxic", "uses"
        )
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("uses").alias("uses"))
        .select(
            "term", ((rate - prior) / (1 - prior)).alias("weight"), gain.alias("gain")
        )
        .where((col("weight") >= _MIN_WEIGHT) & (col("gain") >= min_gain))
        .orderBy(desc("gain"), "term")
        .limit(max_terms)
    )
    term_counts = (
        doc_words.where("label = 1")
        .select("doc_id", explode(_word_and_stems(col("word"))).alias("term"))
        .join(broadcast(candidates), "term", "left_semi")
        .groupBy("term", "doc_id")
        .count()
    )
    return _select_terms_greedily(
        candidates.toArrow().to_pandas(), term_counts.toArrow().to_pandas(), min_gain
    )


def _word_and_stems(word: Column) -> Column:
    stems = (
        when(length(word) >= size, concat(substring(word, 1, size), lit("*")))
        for size in STEM_LENGTHS
    )
    return array_compact(array(word, *stems))


def _select_terms_greedily(
    candidates: pd.DataFrame, term_counts: pd.DataFrame, min_gain: float
) -> dict[str, float]:
    """Repeatedly select the highest-gain term, downweighting documents already covered by selected terms.

    This excludes benign words that a toxic document shares with its near-duplicates. When terms overlap, only one
    is selected, with ties going to the most specific.
    """
    candidates = candidates.assign(letters=candidates["term"].str.rstrip("*"))
    candidates = candidates.sort_values(
        ["letters", "term"], ascending=[False, True], ignore_index=True
    )
    term_counts = term_counts.sort_values(["term", "doc_id"])
    term_idx = pd.Index(candidates["term"]).get_indexer(term_counts["term"])
    doc_ids, doc_idx = np.unique(term_counts["doc_id"], return_inverse=True)
    counts = term_counts["count"].to_numpy()
    unit_gain = candidates["gain"].to_numpy() / np.bincount(
        term_idx, counts, len(candidates)
    )

    selected, doc_weights = {}, np.ones(len(doc_ids))
    for _ in range(len(candidates)):
        gains = unit_gain * np.bincount(
            term_idx, counts * doc_weights[doc_idx], len(candidates)
        )
        best_idx = int(gains.argmax())
        if gains[best_idx] <= min_gain:
            break
        term = candidates["term"][best_idx]
        selected[term] = float(candidates["weight"][best_idx])
        doc_weights[doc_idx[term_idx == best_idx]] *= _UNEXPLAINED
        unit_gain[
            [
                _term_matches(term, other) or _term_matches(other, term)
                for other in candidates["term"]
            ]
        ] = 0
    return selected


def _term_matches(pattern: str, term: str) -> bool:
    return term.startswith(pattern[:-1]) if pattern.endswith("*") else term == pattern
