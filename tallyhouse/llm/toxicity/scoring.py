"""Fit the k-nearest-neighbour toxicity model and use it to score or filter documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

from tallyhouse.llm.examples import sample_labelled_examples
from tallyhouse.llm.text.arrays import Ragged, lengths_to_offsets
from tallyhouse.llm.text.columns import (
    Columns,
    map_batches,
    make_text_udf,
    iter_text_slices,
    to_valid_utf8_bytes,
)
from tallyhouse.llm.toxicity.calibration import fit_calibration
from tallyhouse.llm.toxicity.index import BlockMaxIndex
from tallyhouse.llm.toxicity.terms import (
    SLICE_BYTES,
    TermSpace,
    Vectors,
    select_terms,
    fit_idf,
)

THRESHOLD = 0.7
NEIGHBOURS = 5

# All model terms and vectors come from the examples, so this caps the data collected to the driver and sent to tasks.
MAX_EXAMPLES = 50_000

# The calibration curve has only two parameters, so this many examples are enough to fit it.
CALIBRATION_EXAMPLES = 5000

# Each neighbour's vote is weighted by 1 / (cosine distance + _VOTE_SMOOTHING)^2.
_VOTE_SMOOTHING = 0.05

_PREDICTION_SCHEMA = "score double, terms array<string>, evidence array<struct<doc_id: bigint, cosine: double, toxic: double>>"


class ToxicityModel:
    """k-NN classifier. Examples with identical vectors form one neighbour that votes with their mean label."""

    def __init__(
        self,
        space: TermSpace,
        examples: Vectors,
        doc_ids: np.ndarray,
        labels: np.ndarray,
        k: int,
        calibration_size: int,
    ) -> None:
        unique_rows, inverse = examples.distinct()
        self.space = space
        self._k = k
        self._doc_ids = doc_ids[unique_rows]
        self._index = BlockMaxIndex(examples.take(unique_rows), len(space.idf))
        self._members = np.bincount(inverse)
        self._shares = np.bincount(inverse, labels) / self._members

        samples = list(zip(inverse[:calibration_size], labels, strict=False))
        votes = {
            sample: self._vote_without(examples[unique_rows[sample[0]]], *sample)
            for sample in set(samples)
        }
        self.calibration = fit_calibration(
            np.array([votes[sample] for sample in samples]), labels[: len(samples)]
        )

    def verdicts(self, texts: Ragged) -> pa.Array:
        """Return the toxicity score, matched terms and nearest neighbours for each text."""
        vectors = self.space.vectors(texts)
        unique_rows, inverse = vectors.distinct()
        results = [self._index.nearest(*vectors[row], self._k) for row in unique_rows]
        scores = self.calibration(
            np.array(
                [
                    _weighted_vote(self._shares[rows], cosines)
                    for rows, cosines in results
                ]
            )
        )

        rows, cosines = map(np.concatenate, zip(*results, strict=True))
        fields = [self._doc_ids[rows], cosines, self._shares[rows]]
        neighbours = pa.StructArray.from_arrays(fields, ["doc_id", "cosine", "toxic"])
        evidence = pa.ListArray.from_arrays(
            lengths_to_offsets([len(rows) for rows, _ in results]), neighbours
        )
        term_ids = vectors.terms.take(unique_rows)
        is_selected = term_ids.values > 0
        terms = pa.ListArray.from_arrays(
            lengths_to_offsets(term_ids.count(is_selected)),
            self.space.terms.take(term_ids.values[is_selected] - 1),
        )
        return pa.StructArray.from_arrays(
            [scores, terms, evidence], ["score", "terms", "evidence"]
        ).take(inverse)

    def _vote_without(
        self, vector: tuple[np.ndarray, np.ndarray], held_out_row: int, label: int
    ) -> float:
        """Return the leave-one-out vote for an indexed example."""
        rows, cosines = self._index.nearest(*vector, self._k + 1)
        is_held_out = rows == held_out_row
        example_counts = self._members[rows] - is_held_out
        top_k = np.flatnonzero(example_counts)[: self._k]
        toxic_counts = self._shares[rows] * self._members[rows] - is_held_out * label
        return _weighted_vote(
            toxic_counts[top_k] / example_counts[top_k], cosines[top_k]
        )


def fit_model(
    documents: DataFrame,
    labels: DataFrame,
    num_neighbours: int = NEIGHBOURS,
    max_examples: int = MAX_EXAMPLES,
    calibration_examples: int = CALIBRATION_EXAMPLES,
) -> ToxicityModel:
    """Fit a model that predicts ``labels.toxic``, using at most ``max_examples`` labelled documents.

    Each term selected from the examples becomes a dimension. Scores are calibrated on the leave-one-out votes
    of at most ``calibration_examples`` examples. Document frequencies are computed over all documents.
    Null labels and examples without words are ignored. If there are no examples, every score is 0.5.
    """
    examples = sample_labelled_examples(documents, labels, "toxic", max_examples)
    space = fit_idf(documents, select_terms(examples))

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, texts in iter_text_slices(batches, SLICE_BYTES):
            vectors = space.vectors(texts)
            weights = Ragged(vectors.weights, vectors.terms.offsets)
            yield batch["doc_id"], batch["label"], batch[
                "draw"
            ], vectors.terms.to_lists(), weights.to_lists()

    schema = "doc_id bigint, label int, draw bigint, terms array<bigint>, weights array<double>"
    vectorized = map_batches(
        examples.withColumn("text", to_valid_utf8_bytes("text")), vectorize, schema
    )
    table = vectorized.filter("size(terms) > 0").toArrow().sort_by("draw")
    terms, weights = (
        Ragged.of_lists(table[name].combine_chunks()) for name in ("terms", "weights")
    )
    doc_ids = table["doc_id"].to_numpy()
    example_labels = table["label"].to_numpy()
    return ToxicityModel(
        space,
        Vectors(terms, weights.values),
        doc_ids,
        example_labels,
        num_neighbours,
        calibration_examples,
    )


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each row independently on its full text and return ``(doc_id, score, terms, evidence)``.

    ``score`` is the estimated probability of label 1. ``terms`` lists the selected terms found in the text,
    and ``evidence`` lists its nearest examples. A null or empty text has neither, and is scored as if no
    neighbour were toxic. Duplicate rows are preserved, and other columns are dropped.
    """
    return documents.select("doc_id", _prediction_column(model)).select(
        "doc_id", "verdict.*"
    )


def filter_non_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns. Runs in one scan without a shuffle."""
    scored = documents.select(struct("*").alias("row"), _prediction_column(model))
    return scored.filter(scored.verdict.score < threshold).select("row.*")


def _prediction_column(model: ToxicityModel) -> Column:
    return make_text_udf(model.verdicts, _PREDICTION_SCHEMA, SLICE_BYTES)(
        to_valid_utf8_bytes("text")
    ).alias("verdict")


def _weighted_vote(toxic_shares: np.ndarray, cosines: np.ndarray) -> float:
    weights = (1 - cosines + _VOTE_SMOOTHING) ** -2
    return float(weights @ toxic_shares / weights.sum()) if len(weights) else 0.0
