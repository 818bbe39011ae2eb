"""Rule-based quality filters for documents and, by failure rate, their hosts. No Python code runs on the executors.

Low-quality content tends to span whole sites, and some of their pages pass any rule. However, most hosts have too few
pages for a reliable failure rate, so each rate is shrunk towards a beta prior estimated from all hosts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    get,
    isnotnull,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_parse_url,
    var_samp,
    when,
    zeroifnull,
)

from selfsame.llm.corpus import deduplicate_by_id, stored, stores_result
from selfsame.operators.relational import lookup_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 5

# Failing a base rule rejects the document. Host rules are too noisy for that and only count against the host.
BASE_RULES = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
HOST_RULES = "100 * n_symbols > 10 * word_chars OR 100 * n_dup_lines > 30 * n_lines"

# Minimum and maximum prior strength, as a pseudo-count of documents.
PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


def extract_domain(url: Column | str) -> Column:
    """Return the URL's lowercase host without a leading ``www.``, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


@stores_result
def apply_host_rules(
    docs: DataFrame, host: Column | str = "source", min_pass_ratio: float = 0.5
) -> DataFrame:
    """Return the ``compute_text_metrics`` counts, rule results and filter decisions for each document and its ``host``.

    A host is rejected if its smoothed pass rate is below ``min_pass_ratio`` times the mean across hosts. A document
    is ``kept`` unless it fails a base rule or its host is rejected. Null or empty text has no words and fails.
    Documents with a null host are filtered by the base rules only, and have a null ``host_failure_rate``. The
    package's conventions for ids, extra columns and empty tables apply.

    The text is read once and never shuffled. Skewed hosts are handled by partial aggregation within each task and
    a join whose partitions Spark can split.
    """
    input_df = docs.select("doc_id", "text", host).toDF("doc_id", "text", "host")
    rule_results = stored(
        compute_text_metrics(deduplicate_by_id(input_df))
        .withColumn("base_failed", expr(BASE_RULES))
        .withColumn("rule_failed", col("base_failed") | expr(HOST_RULES))
    )
    host_stats = stored(
        rule_results.filter(isnotnull("host"))
        .groupBy("host")
        .agg(count("*").alias("documents"), count_if("rule_failed").alias("failures"))
    )
    prior_mean, prior_strength = estimate_beta_prior(host_stats)
    smoothed_rate = (col("failures") + prior_mean * prior_strength) / (
        col("documents") + prior_strength
    )
    is_rejected = coalesce(
        1 - col("host_failure_rate") < min_pass_ratio * (1 - prior_mean), lit(False)
    )
    return (
        lookup_join(
            rule_results,
            host_stats.select("host", smoothed_rate.alias("host_failure_rate")),
            ["host"],
        )
        .withColumn("host_rejected", is_rejected)
        .withColumn("kept", ~col("base_failed") & ~col("host_rejected"))
    )


def estimate_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Estimate the beta prior's mean and strength from ``failures`` and ``documents`` by the method of moments.

    Hosts are weighted equally so that a very large one cannot dominate. The prior's variance is the variance of the
    failure rates in excess of sampling noise (Kleinman, 1973).
    """
    rate = col("failures") / col("documents")
    mean, variance, mean_inverse_size = host_stats.agg(
        avg(rate), var_samp(rate), avg(1 / col("documents"))
    ).first()
    min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
    if not variance or mean_inverse_size == 1:
        return mean or 0.0, max_strength
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
        1 - mean_inverse_size
    )
    return mean, (
        min(max(1 / correlation - 1, min_strength), max_strength)
        if correlation > 0
        else max_strength
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Replace the ``text`` column with count metrics.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (non-blank lines),
    ``n_dup_lines`` (non-blank lines that duplicate an earlier one) and ``n_repeat_words`` (words covered by a
    five-word window that occurs more than once).
    """
    text = coalesce("text", lit(""))
    metrics = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_covered_words(col("repeats")),
    }
    # Give each array its own column so it is evaluated once per document, not once per element of the next array.
    return (
        docs.withColumn("words", regexp_extract_all(text, lit(WORD_PATTERN), 0))
        .withColumn(
            "lines", F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        )
        .withColumn("windows", _word_windows(col("words")))
        .withColumn("ordered", _sort_if_repeated(col("windows")))
        .withColumn("repeats", _repeated_starts(col("ordered")))
        .withColumns({name: metric.cast("bigint") for name, metric in metrics.items()})
        .drop("text", "words", "lines", "windows", "ordered", "repeats")
    )


def _word_windows(words: Column) -> Column:
    def build_window(last_word: Column, start: Column) -> Column:
        return concat_ws(
            " ",
            *(get(words, start + offset) for offset in range(WINDOW_WORDS - 1)),
            last_word
        )

    return transform(F.slice(words, WINDOW_WORDS, size(words)), build_window)


def _sort_if_repeated(windows: Column) -> Column:
    """Return sorted (window, start) structs, or null if there are no duplicates, so most texts skip the sort."""
    indexed = transform(
        windows,
        lambda window, start: struct(window.alias("window"), start.alias("start")),
    )
    return when(size(array_distinct(windows)) < size(windows), sort_array(indexed))


def _repeated_starts(sorted_windows: Column) -> Column:
    def is_duplicate(entry: Column, index: Column) -> Column:
        return entry["window"].isin(
            get(sorted_windows, index - 1)["window"],
            get(sorted_windows, index + 1)["window"],
        )

    return sort_array(F.filter(sorted_windows, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the sorted ``starts``, counting overlaps once."""
    increments = transform(
        starts,
        lambda start, index: least(start - get(starts, index - 1), lit(WINDOW_WORDS)),
    )
    return zeroifnull(aggregate(increments, lit(0), lambda acc, x: acc + x))
