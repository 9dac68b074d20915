"""Learn quality rules from labelled documents and apply them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct, when

from tallyhouse.llm.examples import sample_labelled_examples
from tallyhouse.llm.quality.decision_list import Rule, first_matching_rule, learn_rules
from tallyhouse.llm.quality.statistics import features, text_counts

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MAX_EXAMPLES = 100_000

BASE_LIMITS = "base limits"


def fit_rules(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> list[Rule]:
    """Learn an ordered list of rules that reject documents whose ``labels.quality`` is 0.

    Training uses the features of at most ``max_examples`` labelled documents, excluding those that
    already fail the base limits. Returns an empty list if there are no low-quality examples.
    """
    examples = sample_labelled_examples(documents, labels, "quality", max_examples)
    counts_df = examples.select("draw", "label", text_counts("text").alias("counts"))
    feature_cols = {
        name: column.alias(name) for name, column in features(counts_df.counts).items()
    }
    training_df = counts_df.filter(~_fails_base_limits(counts_df.counts)).select(
        "draw", "label", *feature_cols.values()
    )
    table = training_df.toArrow().sort_by(
        [(name, "ascending") for name in training_df.columns]
    )
    return learn_rules(
        {name: table[name].to_numpy() for name in feature_cols},
        table["label"].to_numpy() == 0,
    )


def evaluate_quality(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each row's ``doc_id``, text counts, ``base_failed``, ``kept`` and the rule it was ``rejected_by``.

    Null or empty text fails the base limits. Duplicate rows are preserved, and other columns are dropped.
    """
    counts_df = documents.select("doc_id", text_counts("text").alias("counts"))
    rejected_by = _rejection_reason(counts_df.counts, rules)
    return counts_df.select(
        "doc_id",
        "counts.*",
        _fails_base_limits(counts_df.counts).alias("base_failed"),
        rejected_by.isNull().alias("kept"),
        rejected_by.alias("rejected_by"),
    )


def filter_by_quality(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their columns, in one scan without a shuffle."""
    counts_df = documents.select(
        struct("*").alias("row"), text_counts("text").alias("counts")
    )
    return counts_df.filter(_rejection_reason(counts_df.counts, rules).isNull()).select(
        "row.*"
    )


def _fails_base_limits(counts: Column) -> Column:
    return (counts.n_words < MIN_WORDS) | (
        100 * counts.n_repeat_words > MAX_REPEATED_PERCENT * counts.n_words
    )


def _rejection_reason(counts: Column, rules: Sequence[Rule]) -> Column:
    return when(_fails_base_limits(counts), BASE_LIMITS).otherwise(
        first_matching_rule(rules, features(counts))
    )
