"""Test text statistics against a plain Python reference, and learned rules against held-out labels."""

from collections import Counter

import numpy as np
from pyspark.sql.functions import avg, col

from tallyhouse.llm import queries, statements
from tallyhouse.llm.examples import is_held_out, sample_labelled_examples
from tallyhouse.llm.quality.decision_list import (
    Condition,
    Rule,
    first_matching_rule,
    learn_rules,
)
from tallyhouse.llm.quality.filtering import (
    BASE_LIMITS,
    fit_rules,
    evaluate_quality,
    filter_by_quality,
)
from tallyhouse.session import create_small_df
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    fetch_sql_rows,
)
from tests.support import assert_rows

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABELS_SCHEMA = "doc_id bigint, quality int"


def reference_counts(text: str) -> tuple:
    words = text.encode().split()
    lines = [line for line in text.encode().split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(5)
        }
    )
    counts = (
        len(words),
        len(b"".join(words).decode()),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
    )
    return *counts, n_repeated, len(words) < 10 or 100 * n_repeated > 20 * len(words)


def test_edge_case_counts_match_reference(spark):
    boundary_text = f"v w x y z {generate_text(5, 40)} v w x y z"
    edge_cases = [
        "a\na\n a\na \n\n\n \n \na\r\na",
        "x x x x x x",
        boundary_text,
        boundary_text.replace(" ", "", 6),
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(edge_cases, 60),
        *((100 + seed, generate_text(seed, 60, vocabulary=2)) for seed in range(20)),
    ]
    quality_df = evaluate_quality(documents(spark, rows), [])
    assert_rows(
        quality_df.select(BASE_COLUMNS),
        [(doc_id, *reference_counts(text or "")) for doc_id, text in rows],
    )
    outcomes_df = quality_df.select("base_failed", "kept", "rejected_by").distinct()
    assert_rows(outcomes_df, [(True, False, BASE_LIMITS), (False, True, None)])


def test_quality_job_matches_sql(spark, small_extracts):
    quality_df = queries.quality_verdicts(spark, small_extracts)
    assert_rows(
        quality_df.select(BASE_COLUMNS),
        fetch_sql_rows(statements.BASE_QUALITY_COUNTS_SQL, small_extracts),
    )


def test_learn_rules_recovers_conjunction_and_threshold_from_noisy_labels():
    rng = np.random.default_rng(1)
    train_set, test_set = (
        {name: rng.random(4000) for name in ("a", "b", "c", "noise")} for _ in range(2)
    )

    def true_labels(features):
        return (features["a"] > 0.6) & (features["b"] <= 0.5) | (features["c"] > 0.9)

    rules = learn_rules(train_set, true_labels(train_set) ^ (rng.random(4000) < 0.03))
    assert len(rules) <= 6
    assert (
        np.any([rule.holds(test_set) for rule in rules], axis=0)
        == true_labels(test_set)
    ).mean() > 0.985


def test_random_labels_produce_no_rules():
    rng = np.random.default_rng(2)
    assert (
        learn_rules(
            {"a": rng.random(3000), "tied": np.zeros(3000)}, rng.random(3000) < 0.1
        )
        == []
    )


def test_reports_first_matching_rule(spark):
    rules = [
        Rule((Condition("x", True, 1.0), Condition("x", False, 2.0))),
        Rule((Condition("x", True, 0.0),)),
    ]
    matches_df = spark.range(4).select(
        "id", first_matching_rule(rules, {"x": col("id")})
    )
    assert_rows(
        matches_df,
        [(0, None), (1, "x > 0.0"), (2, "x > 1.0 AND x <= 2.0"), (3, "x > 0.0")],
    )


def test_rules_generalize_to_held_out_documents(spark, sample_extracts):
    docs_df, labels_df = (
        queries.table(spark, sample_extracts, name) for name in ("documents", "labels")
    )
    quality_df = evaluate_quality(
        docs_df,
        fit_rules(docs_df, queries.load_training_labels(spark, sample_extracts)),
    )
    held_out_df = quality_df.filter("NOT base_failed").join(
        labels_df.filter(is_held_out(labels_df.doc_id)), "doc_id"
    )
    pass_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.15


def test_filter_preserves_passing_rows_and_all_columns(spark):
    rows = [
        (1, generate_text(1, 30)),
        (1, generate_text(1, 30)),
        (None, generate_text(2, 30)),
        (3, generate_text(3, 30).upper()),
        (4, None),
    ]
    docs_df = documents(spark, rows)
    filtered_df = filter_by_quality(
        docs_df, [Rule((Condition("capital_share", True, 0.5),))]
    )
    assert filtered_df.columns == docs_df.columns
    assert_rows(
        filtered_df.select("doc_id", "text", "counts"),
        [(*row, "counts") for row in rows[:3]],
    )


def test_empty_training_data_produces_no_rules(spark):
    assert (
        fit_rules(documents(spark, []), create_small_df(spark, [(1, 0)], LABELS_SCHEMA))
        == []
    )
    assert (
        fit_rules(
            documents(spark, [(1, generate_text(1, 30))]),
            create_small_df(spark, [], LABELS_SCHEMA),
        )
        == []
    )
    assert_rows(evaluate_quality(documents(spark, []), []), [])


def test_sampling_respects_limit_and_excludes_invalid_or_conflicting_labels(spark):
    docs_df = documents(spark, [(doc_id, "text") for doc_id in (None, *range(6))])
    labels_df = create_small_df(
        spark,
        [(0, 1), (0, 1), (1, 0), (2, None), (3, 0), (3, 1), (4, 7), (None, 1), (5, 1)],
        LABELS_SCHEMA,
    )
    assert_rows(
        sample_labelled_examples(docs_df, labels_df, "quality", 9).select(
            "doc_id", "label"
        ),
        [(0, 1), (1, 0), (5, 1)],
    )
    assert sample_labelled_examples(docs_df, labels_df, "quality", 2).count() == 2
