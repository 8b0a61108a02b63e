"""Document quality filters based on text metrics and per-host failure rates, using only native Spark expressions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    trim,
    var_samp,
    when,
)

from shelfload.llm.corpus import StepStorage, select_document_texts, exclude_documents

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_WORDS = 8
# Matches a URL through its host: the scheme, optional credentials, then a hostname or bracketed IPv6 address.
_URL_HOST_PATTERN = r"^[a-z][a-z0-9+.-]*+://(?:[^/?#]*@)?(\[[^\]]*+\]|[^/?#:]*+)"

# Clamp the prior's effective sample size (in documents) to this range, regardless of the variance between hosts.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality rule thresholds. The first two are the base rules, which apply to every host."""

    min_words: int = 20
    max_repeat_word_percent: int = 30
    max_symbols_per_100_words: int = 10
    max_duplicate_line_percent: int = 30
    suspect_host_rate: float = 0.3
    blocked_host_rate: float = 0.6


def judge_documents(
    documents: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Return each document's text metrics, `base_failed`, `rule_failed`, host verdict and `kept` flag.

    See `compute_text_metrics` for the metrics. A document that fails a base rule is never kept. The rest
    depend on the host verdict: all are kept for a `trusted` host, only those that pass every rule for a
    `suspect` host, and none for a `blocked` host. The `host` column may contain hostnames or full URLs, which
    are normalized by `extract_host`. A document with a null or empty host has no host verdict, and only the
    base rules apply. Null and empty texts fail because they have no words. Long texts are not truncated.
    Duplicate texts each count toward their host's failure rate.

    Rows with a null id are dropped, duplicate ids count once, and other columns are ignored. Empty input
    produces an empty result.
    """
    steps = StepStorage(documents.sparkSession)
    texts = select_document_texts(
        documents.select("doc_id", "text", extract_host(col(host)).alias("host")),
        "host",
    )
    fails_base = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_word_percent} * n_words"
    fails_strict = (
        f"100 * n_symbols > {rules.max_symbols_per_100_words} * n_words"
        f" OR 100 * n_dup_lines > {rules.max_duplicate_line_percent} * n_lines"
    )
    metrics = steps.store(compute_text_metrics(texts))
    rule_results = metrics.selectExpr(
        "*",
        f"{fails_base} AS base_failed",
        f"{fails_base} OR {fails_strict} AS rule_failed",
    )
    verdicts = steps.store_for_join(
        evaluate_hosts(rule_results, rules).select("host", "host_rate", "host_verdict")
    )
    host_filter = "CASE host_verdict WHEN 'blocked' THEN false WHEN 'suspect' THEN NOT rule_failed ELSE true END"
    result = rule_results.join(verdicts, "host", "left").withColumn(
        "kept", expr(f"NOT base_failed AND {host_filter}")
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return result.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "rule_failed",
        "host",
        "host_rate",
        "host_verdict",
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Return the documents that `judge_documents` marks as `kept`."""
    return exclude_documents(
        documents, judge_documents(documents, rules, host).filter("NOT kept")
    )


def extract_host(url_or_host: Column) -> Column:
    """Extract the lowercase host from a URL or hostname, stripping `www.` and any trailing dot. Return null if empty.

    Other subdomains are preserved, since on a hosting service each belongs to a different publisher.
    """
    normalized = lower(trim(url_or_host.cast("string")))
    host = when(
        normalized.rlike(_URL_HOST_PATTERN),
        regexp_extract(normalized, _URL_HOST_PATTERN, 1),
    ).otherwise(normalized)
    return nullif(regexp_replace(host, r"^www\.|\.$", ""), lit(""))


def evaluate_hosts(
    rule_results: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `documents` and `failures` counts, the smoothed failure rate `host_rate` and `host_verdict` per `host`.

    The rate is the posterior mean under a beta prior fitted to all hosts, so one bad page does not block
    a small host, while a large host stays close to its observed rate.
    """
    counts = [count("*").alias("documents"), count_if("rule_failed").alias("failures")]
    host_stats = rule_results.filter("host IS NOT NULL").groupBy("host").agg(*counts)
    mean, strength = _fit_beta_prior(host_stats)
    rate = (col("failures") + mean * strength) / (col("documents") + strength)
    verdict = when(rate > rules.blocked_host_rate, "blocked").when(
        rate > rules.suspect_host_rate, "suspect"
    )
    return host_stats.withColumns(
        {"host_rate": rate, "host_verdict": verdict.otherwise("trusted")}
    )


def _fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Estimate the prior's mean and strength (alpha + beta) by the method of moments, weighting hosts equally."""
    rate = col("failures") / col("documents")
    mean, variance, sampling_noise = host_stats.agg(
        avg(rate), var_samp(rate), avg(1 / col("documents"))
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    if not variance or sampling_noise == 1:
        return mean or 0.0, max_strength
    # `sampling_noise` is the fraction of the maximum possible variance explained by sampling alone.
    # Any excess reflects real differences between hosts.
    correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    return mean, (
        min(max(1 / correlation - 1, min_strength), max_strength)
        if correlation > 0
        else max_strength
    )


def compute_text_metrics(texts: DataFrame) -> DataFrame:
    """Replace the non-null `text` column with its quality metrics, without a shuffle.

    The metrics are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_lines` (non-blank lines),
    `n_dup_lines` (duplicates of an earlier line) and `n_repeat_words` (words covered by a repeated 8-gram).
    """
    passthrough_cols = [name for name in texts.columns if name != "text"]
    tokenized = texts.select(
        *passthrough_cols,
        regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_count("text", lit(SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
    )
    repeated_windows = "filter(windows, (w, n) -> w.words IN (get(windows, n - 1).words, get(windows, n + 1).words))"
    repeated_positions = f"array_distinct(flatten(transform({repeated_windows}, w -> sequence(w.start, w.start + {_WINDOW_WORDS - 1}))))"
    return _with_sorted_windows(tokenized).selectExpr(
        *passthrough_cols,
        "bigint(size(words)) AS n_words",
        "bigint(length(array_join(words, ''))) AS word_chars",
        "n_symbols",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        f"bigint(size({repeated_positions})) AS n_repeat_words",
    )


def _with_sorted_windows(tokenized: DataFrame) -> DataFrame:
    """Add the sorted sliding `windows` over `words`, or an empty array if their hashes rule out duplicates."""
    hashed = tokenized.withColumn("hashes", col("words"))
    for width in (1, 2, 4):
        combined_hashes = f"zip_with(hashes, slice(hashes, {width + 1}, size(hashes)), (a, b) -> xxhash64(a, b))"
        hashed = hashed.withColumn("hashes", expr(combined_hashes))
    window_words = ", ".join(f"words[n + {offset}]" for offset in range(_WINDOW_WORDS))
    window = f"struct(concat_ws(' ', {window_words}) AS words, n AS start)"
    windows = f"sort_array(transform(sequence(0, size(words) - {_WINDOW_WORDS}), n -> {window}))"
    may_repeat = (
        f"size(words) > {_WINDOW_WORDS} AND size(array_distinct(hashes)) < size(hashes)"
    )
    return hashed.withColumn("windows", expr(f"IF({may_repeat}, {windows}, array())"))
