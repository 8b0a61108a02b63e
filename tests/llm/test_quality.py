"""Tests for quality rules, host verdicts and the quality classifier.

Rules are checked against a Python reference, verdicts against hand-computed values,
and the classifier on held-out documents.
"""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from shelfload.llm import corpus, equivalent_sql, queries
from shelfload.llm.host_rules import extract_host, evaluate_hosts, judge_documents
from shelfload.llm.quality_classifier import (
    dual_coordinate_descent,
    fit_quality_model,
    log_count_ratios,
)
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    collect_column_by_id,
    make_documents,
    generate_text,
    read_sample_texts,
    words_of,
)


def figures_of(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def test_quality_metrics_match_python_reference(spark, data_root):
    nine_words = "a b c d e f g h i"
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 8,
        "x " * 9,
        "a\n \n \na\na \nA\na",
        "<a> #*$%& |",
        generate_text(1, 19),
        generate_text(1, 20),
    ]
    texts += [
        f"{nine_words} {generate_text(2, num_words)} {nine_words}"
        for num_words in (41, 42)
    ] + [generate_text(3, 40_000) + " " + generate_text(3, 50)]
    texts += read_sample_texts(data_root).values()
    results = collect_by_id(judge_documents(make_documents(spark, texts)))
    for doc_id, expected in enumerate(map(figures_of, texts)):
        assert {name: results[doc_id][name] for name in expected} == expected
        assert results[doc_id]["kept"] != expected["base_failed"]


def test_host_verdict_determines_which_documents_are_kept(spark):
    clean, noisy, short = (
        generate_text(1),
        generate_text(2).replace(" ", " # "),
        "too short",
    )
    texts_by_host = {f"good{n}": [clean] * 18 + [noisy, short] for n in range(12)}
    texts_by_host |= {"mixed": [clean, noisy] * 20, "spam": [clean] + [noisy] * 39}
    texts_by_host |= {"tiny": [noisy], None: [noisy] * 30 + [short]}
    pairs = [(host, text) for host, texts in texts_by_host.items() for text in texts]
    results = collect_by_id(
        judge_documents(
            make_documents(
                spark, [text for _, text in pairs], [host for host, _ in pairs]
            )
        )
    )

    verdicts = {row["host"]: row["host_verdict"] for row in results.values()}
    assert [verdicts[host] for host in ("good0", "mixed", "spam", None)] == [
        "trusted",
        "suspect",
        "blocked",
        None,
    ]
    assert verdicts["tiny"] != "blocked"
    kept_pairs = {
        pair
        for n, pair in enumerate(pairs)
        if results[n]["kept"] and pair[0] in ("good0", "mixed", "spam", None)
    }
    assert kept_pairs == {
        ("good0", clean),
        ("good0", noisy),
        ("mixed", clean),
        (None, noisy),
    }


def test_extracts_host_from_urls_and_source_names(spark):
    # These URLs and credentials are synthetic.
    expected_domains = {
        "HTTPS://WWW.Shop.Example./a?b=c@d": "shop.example",
        "ftp://user:pass@word@blog.shop.example:21": "blog.shop.example",
        "http://[::1]:8080/": "[::1]",
        " www.shop.example ": "shop.example",
        "Crawl/2024": "crawl/2024",
        "file:///notes.txt": None,
        "": None,
        None: None,
    }
    documents = make_documents(
        spark, [""] * len(expected_domains), list(expected_domains)
    )
    assert (
        collect_column_by_id(
            documents.withColumn("domain", extract_host(col("source"))),
            "domain",
            "source",
        )
        == expected_domains
    )


def test_urls_on_same_host_share_verdict(spark):
    pages = {f"https://good{n % 6}.example/{n}": generate_text(n) for n in range(60)}
    pages |= {
        f"http://{'www.' * (n % 2)}Spam.example/{n}": "buy now" for n in range(30)
    }
    pages["https://spam.example/about"] = generate_text(99)
    results = collect_by_id(
        judge_documents(make_documents(spark, list(pages.values()), list(pages)))
    )
    assert {
        (row["host"], row["host_verdict"], row["kept"]) for row in results.values()
    } == {
        ("spam.example", "blocked", False),
        *((f"good{n}.example", "trusted", True) for n in range(6)),
    }


@pytest.mark.parametrize("name_length, is_broadcast", [(10, True), (1000, False)])
def test_small_verdict_table_is_broadcast_only_with_short_host_names(
    spark, monkeypatch, name_length, is_broadcast
):
    monkeypatch.setattr(corpus, "BROADCAST_STRING_BYTES", 1000)
    result_df = judge_documents(
        make_documents(
            spark, [generate_text(1), "short"], ["a" * name_length, "b" * name_length]
        )
    )
    assert collect_column_by_id(result_df, "kept") == {0: True, 1: False}
    assert (
        "BroadcastHashJoin" in result_df._jdf.queryExecution().executedPlan().toString()
    ) == is_broadcast


def test_host_rates_shrink_toward_method_of_moments_prior(spark):
    # Rates of 0.2, 0.4 and 0.6 have 1/6 of the maximum possible variance.
    # Sampling noise accounts for 1/10, so the prior weight is 12.5.
    rows = [(str(failures), n < failures) for failures in (2, 4, 6) for n in range(10)]
    rates = collect_column_by_id(
        evaluate_hosts(spark.createDataFrame(rows, "host string, rule_failed boolean")),
        "host_rate",
        "host",
    )
    assert rates == pytest.approx({"2": 7 / 22.5, "4": 0.4, "6": 11 / 22.5})


def test_verdicts_match_sql_for_hosts_of_varying_quality(spark, data_root, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *read_sample_texts(data_root).values()]
    sources = [
        None,
        "",
        *(f"https://www.site{n % 5}.example/{n}" for n in range(len(texts) - 2)),
    ]
    for source, num_noisy in {"mixed": 18, "Spam": 36}.items():
        texts += [
            generate_text(n).replace(" ", " # ") if n < num_noisy else generate_text(n)
            for n in range(40)
        ]
        sources += [source] * 40
    pq.write_table(
        make_documents(spark, texts, sources).toArrow(), tmp_path / "documents.parquet"
    )
    verdicts = queries.quality_verdicts(spark, str(tmp_path)).toArrow()
    assert set(verdicts["host_verdict"].to_pylist()) == {
        None,
        "trusted",
        "suspect",
        "blocked",
    }
    assert_same_rows(verdicts, run_sql(equivalent_sql.QUALITY_VERDICTS_SQL, tmp_path))


def make_labels(spark, labels):
    return spark.createDataFrame(list(labels), "doc_id long, label int")


def test_log_count_ratios_match_hand_computed_values():
    doc_features = [np.array(features) for features in ([0, 1], [0, 1], [1, 2], [1])]
    signs = np.array([1, 1, -1, -1])
    assert log_count_ratios(doc_features, signs, 4) == pytest.approx(
        np.log([3, 1, 1 / 2, 1])
    )


def test_dual_coordinate_descent_minimises_hinge_objective():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(80, 3))
    signs = np.sign(features @ [1, -2, 0] + 0.5 + rng.normal(size=80))
    weights, bias = dual_coordinate_descent(
        [np.arange(3)] * 80, list(features), signs, 3, cost=0.5, tolerance=1e-8
    )

    def objective(params):
        return (
            params @ params / 2
            + 0.5 * np.maximum(1 - signs * (features @ params[:3] + params[3]), 0).sum()
        )

    solution = np.append(weights, bias)
    assert all(
        objective(solution) <= objective(solution + delta)
        for delta in rng.normal(size=(500, 4)) * 0.01
    )


def test_held_out_accuracy(spark, data_root):
    scores = collect_by_id(queries.quality_scores(spark, str(data_root / "sf0.01")))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scores.items()
    )
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in scores.values())
    labels = pq.read_table(data_root / "sf0.01/labels.parquet").to_pylist()
    for quality in (0, 1):
        class_rows = [
            scores[row["doc_id"]] for row in labels if row["quality"] == quality
        ]
        assert (
            np.mean(
                [row["predicted"] == quality for row in class_rows if row["held_out"]]
            )
            >= 0.85
        )


def test_held_out_labels_do_not_leak_into_scores(spark, data_root, tmp_path):
    source_dir = data_root / "sf0.001"
    (tmp_path / "documents.parquet").symlink_to(source_dir / "documents.parquet")
    flip_held_out_expr = (
        "IF(crc32(binary(string(doc_id))) % 5 = 0, 1 - quality, quality) AS quality"
    )
    labels_df = spark.read.parquet(str(source_dir / "labels.parquet"))
    labels_df.selectExpr("doc_id", flip_held_out_expr).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert collect_by_id(queries.quality_scores(spark, str(tmp_path))) == collect_by_id(
        queries.quality_scores(spark, str(source_dir))
    )


def test_score_depends_only_on_full_text(spark):
    texts = [
        generate_text(n) if n % 2 else generate_text(n).upper() for n in range(40)
    ] + EDGE_CASE_TEXTS
    labels_df = make_labels(
        spark,
        [
            *((n, n % 2) for n in range(42)),
            (1, 1),
            (2, None),
            (4, 7),
            (None, 1),
            (999, 0),
        ],
    )
    model = fit_quality_model(
        make_documents(spark, texts), labels_df, sample_rows=35, sample_indicators=7000
    )
    long_text = generate_text(70, 30_000)
    unseen_texts = [
        generate_text(50),
        generate_text(50),
        generate_text(51).upper(),
        long_text,
        long_text + " " + generate_text(52).upper(),
        *EDGE_CASE_TEXTS,
    ]
    scores = collect_column_by_id(
        model.score(make_documents(spark, unseen_texts)), "score"
    )
    assert scores[0] == scores[1] > 0.7 > 0.3 > scores[2]
    assert scores[3] > scores[4]
    assert scores[5] == scores[6] and all(0 <= score <= 1 for score in scores.values())


@pytest.mark.parametrize("labels, share", [([], 1 / 2), ([(0, 1), (1, 1)], 3 / 4)])
def test_scores_fall_back_to_smoothed_prior_without_both_classes(spark, labels, share):
    documents = make_documents(spark, ["a", "b", None])
    scores = collect_column_by_id(
        fit_quality_model(documents, make_labels(spark, labels)).score(documents),
        "score",
    )
    assert scores == pytest.approx(dict.fromkeys(range(3), share))
