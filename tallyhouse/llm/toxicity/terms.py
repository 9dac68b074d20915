"""Feature selection and TF-IDF vectorization for the toxicity model.

Toxicity comes from a few words, which would barely affect cosine similarity over the full vocabulary.
Only terms associated with the toxic label therefore get their own dimension. All out-of-vocabulary words
share dimension 0, so a slur has less weight in a long text than in a short one. Term frequencies are
square-root scaled, so a vector's direction depends on term proportions rather than text length.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ln, when

from tallyhouse.llm.text.arrays import Ragged, run_start_mask, runs
from tallyhouse.llm.text.columns import (
    Columns,
    map_batches,
    iter_text_slices,
    to_valid_utf8_bytes,
)
from tallyhouse.llm.text.words import SPACE, Words, byte_lookup_table

# Each word also yields prefix stems of these lengths, marked with a trailing hyphen, so that rare variants match.
STEM_LENGTHS = (4, 6)

# Non-ASCII quotation marks and other punctuation to trim from words.
TYPOGRAPHIC_MARKS = "¡¿«»‘’‚“”„…–—"

# A term is selected if most texts containing it are toxic and its G statistic is significant at the 0.1% level.
MIN_TOXIC_SHARE = 0.5
MIN_G_STATISTIC = 10.83

# Down-weight the shared out-of-vocabulary dimension, since most words of any text fall into it.
SHARED_WEIGHT = 0.5

SLICE_BYTES = 2**21


@dataclass(frozen=True)
class Vectors:
    """L2-normalized sparse vectors, each stored as a row of sorted ``terms`` with matching ``weights``."""

    terms: Ragged
    weights: np.ndarray

    def __getitem__(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        entries = slice(*self.terms.offsets[row : row + 2])
        return self.terms.values[entries], self.weights[entries]

    def take(self, rows: np.ndarray) -> "Vectors":
        return Vectors(
            self.terms.take(rows),
            Ragged(self.weights, self.terms.offsets).take(rows).values,
        )

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row index of each distinct vector and the inverse indices, like ``np.unique``."""
        entries = np.column_stack([self.terms.values, self.weights]).ravel()
        codes = (
            Ragged(entries, 2 * self.terms.offsets)
            .to_binary()
            .dictionary_encode()
            .indices.to_numpy()
        )
        return np.unique(codes, return_index=True)[1], codes


@dataclass(frozen=True)
class TermSpace:
    """Feature space of selected terms (dimensions 1 and up), with the inverse document frequency of every dimension."""

    terms: pa.Array
    idf: np.ndarray

    def vectors(self, texts: Ragged) -> Vectors:
        """Return L2-normalized ``sqrt(count) * idf`` vectors. A text without words yields an empty vector."""
        dimensions, counts = _count_dimensions(texts, self.terms)
        weights = np.sqrt(counts) * self.idf[dimensions.values]
        row_indices = dimensions.owners()
        return Vectors(
            dimensions,
            weights / np.sqrt(np.bincount(row_indices, weights**2))[row_indices],
        )


def select_terms(examples: DataFrame) -> pa.Array:
    """Return all terms associated with label 1 in the ``(text, label)`` examples, by descending G statistic.

    Examples are deduplicated on ``(text, label)``; otherwise, copies of one toxic text would make all its
    words significant.
    """
    distinct_examples = examples.select(
        to_valid_utf8_bytes("text").alias("text"), "label"
    ).distinct()
    base_rate = distinct_examples.select(avg("label")).first()[0] or 0.0
    if not 0 < base_rate < 1:
        return pa.array([], pa.string())

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, texts in iter_text_slices(batches, SLICE_BYTES):
            words, forms = _tokenize_and_stem(texts)
            encoded = forms.dictionary_encode()
            term_ids, _ = _count_terms(words, encoded.indices)
            toxic_freqs = np.bincount(
                term_ids.values,
                batch["label"].to_numpy()[term_ids.owners()],
                len(encoded.dictionary),
            )
            yield encoded.dictionary, toxic_freqs.astype(np.int64), np.bincount(
                term_ids.values, minlength=len(toxic_freqs)
            )

    by_term = map_batches(
        distinct_examples, count_doc_freqs, "term string, toxic bigint, texts bigint"
    ).groupBy("term")
    toxic_freq = F.sum("toxic")
    doc_freq = F.sum("texts")
    g_statistic = _g_test_term(toxic_freq, doc_freq * base_rate) + _g_test_term(
        doc_freq - toxic_freq, doc_freq * (1 - base_rate)
    )
    scored = by_term.agg(g_statistic.alias("g"), (toxic_freq / doc_freq).alias("share"))
    selected = scored.filter(
        (scored.g >= MIN_G_STATISTIC) & (scored.share > max(MIN_TOXIC_SHARE, base_rate))
    )
    ranked = (
        selected.select("term", "g")
        .toArrow()
        .sort_by([("g", "descending"), ("term", "ascending")])
    )
    return ranked["term"].combine_chunks()


def fit_idf(documents: DataFrame, terms: pa.Array) -> TermSpace:
    """Build a term space with smoothed inverse document frequencies computed over all ``documents``."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        doc_freqs = np.zeros(len(terms) + 2, np.int64)
        for _, texts in iter_text_slices(batches, SLICE_BYTES):
            doc_freqs += np.bincount(
                _count_dimensions(texts, terms)[0].values, minlength=len(doc_freqs)
            )
            doc_freqs[-1] += len(texts)
        yield np.flatnonzero(doc_freqs), doc_freqs[doc_freqs > 0]

    counts = map_batches(
        documents.select(to_valid_utf8_bytes("text").alias("text")),
        count_doc_freqs,
        "dimension int, texts bigint",
    )
    totals = np.zeros(len(terms) + 2)
    for dimension, doc_freq in counts.groupBy("dimension").sum("texts").collect():
        totals[dimension] = doc_freq
    idf = 1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))
    idf[0] *= SHARED_WEIGHT
    return TermSpace(terms, idf)


def _g_test_term(observed: Column, expected: Column) -> Column:
    return when(observed > 0, 2 * observed * ln(observed / expected)).otherwise(0.0)


def _tokenize_and_stem(texts: Ragged) -> tuple[Ragged, pa.Array]:
    """Return the dictionary-encoded words of each text and the string forms of those words.

    The forms are concatenated blocks indexed by word code: the lowercase words, then one block per stem length.
    """
    translation_table = np.where(
        byte_lookup_table(string.punctuation.encode()), SPACE, np.arange(256)
    ).astype(np.uint8)
    words = Words.of(Ragged(translation_table.take(texts.values), texts.offsets))
    encoded = words.spaced().to_binary().dictionary_encode()
    normalized = pc.utf8_lower(
        pc.utf8_trim(encoded.dictionary.cast(pa.string()), " " + TYPOGRAPHIC_MARKS)
    )
    forms = [pc.if_else(pc.equal(normalized, ""), None, normalized)]
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(normalized, 0, length), "-", ""
        )
        forms.append(
            pc.if_else(
                pc.greater_equal(pc.utf8_length(normalized), length), stems, None
            )
        )
    return Ragged(encoded.indices.to_numpy(), words.offsets), pa.concat_arrays(forms)


def _count_dimensions(texts: Ragged, terms: pa.Array) -> tuple[Ragged, np.ndarray]:
    words, forms = _tokenize_and_stem(texts)
    dimensions = (pc.index_in(forms, terms).fill_null(-2).to_numpy() + 1).reshape(
        1 + len(STEM_LENGTHS), -1
    )
    is_word = forms[: dimensions.shape[1]].is_valid().to_numpy(zero_copy_only=False)
    dimensions[0, is_word & (dimensions.max(axis=0) < 0)] = 0
    return _count_terms(words, pa.array(dimensions.ravel()))


def _count_terms(words: Ragged, form_to_term: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return each text's sorted distinct term IDs and their frequencies, ignoring forms mapped to null or -1."""
    term_ids = (
        form_to_term.fill_null(-1)
        .to_numpy()
        .reshape(1 + len(STEM_LENGTHS), -1)
        .take(words.values, axis=1)
    )
    pairs = np.sort((words.owners() << 32 | term_ids)[term_ids >= 0])
    starts, counts = runs(run_start_mask(pairs))
    return (
        Ragged(
            pairs[starts] % 2**32,
            np.searchsorted(pairs[starts], np.arange(len(words) + 1) << 32),
        ),
        counts,
    )
