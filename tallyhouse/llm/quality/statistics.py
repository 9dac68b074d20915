"""Text counts and ratios used as features by the quality rules."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit

from tallyhouse.llm.text.arrays import Ragged, run_start_mask, factorize_rows
from tallyhouse.llm.text.columns import make_text_udf, to_utf8_bytes
from tallyhouse.llm.text.words import Words, between, byte_lookup_table, window_starts

SYMBOLS = b"#*$%&|<>"
SENTENCE_TERMINATORS = b".!?"
REPEAT_WINDOW = 5

COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_short_words",
    "n_capitals",
    "n_digits",
    "n_punctuation",
    "n_sentence_ends",
)

# Feature name -> (numerator, denominator).
RATIO_FEATURES = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "sentence_ends_per_word": ("n_sentence_ends", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def text_counts(text: Column | str) -> Column:
    """Compute a struct of ``COUNT_FIELDS`` over the full text. Counts are exact, and 0 for null or empty text.

    word_chars      code points in words
    n_lines         lines, split at line feeds, that contain a word
    n_dup_lines     non-blank lines that duplicate an earlier line
    n_repeat_words  words in a five-word window that repeats within the text, including its first occurrence
    n_short_words   words of at most three bytes
    """
    return make_text_udf(
        _compute_counts, ", ".join(f"{name} bigint" for name in COUNT_FIELDS)
    )(to_utf8_bytes(text))


def features(counts: Column) -> dict[str, Column]:
    """Return the feature columns available to rules, keyed by name. A ratio with a zero denominator is 0."""
    ratios = {
        name: counts[numerator] / greatest(counts[denominator], lit(1))
        for name, (numerator, denominator) in RATIO_FEATURES.items()
    }
    return {"n_words": counts["n_words"].cast("double"), **ratios}


def _compute_counts(texts: Ragged) -> pa.Array:
    data, words = texts.values, Words.of(texts)
    row_indices = words.starts.owners().astype(np.int32)
    codes = words.codes()
    word_bytes = words.ends - words.starts.values
    line_row_indices, line_codes = _encode_non_blank_lines(words, row_indices)
    n_lines = np.bincount(line_row_indices, minlength=len(texts))
    punct_positions = np.flatnonzero(
        byte_lookup_table(string.punctuation.encode()).take(data)
    )
    punctuation = Ragged(
        data[punct_positions], np.searchsorted(punct_positions, texts.offsets)
    )
    counts = {
        "n_words": words.counts,
        "word_chars": np.bincount(row_indices, word_bytes, len(texts))
        - texts.count(data & 0xC0 == 0x80),
        "n_symbols": punctuation.count(byte_lookup_table(SYMBOLS)[punctuation.values]),
        "n_dup_lines": n_lines
        - _count_distinct_per_text(line_row_indices, line_codes, len(texts)),
        "n_repeat_words": words.starts.count(
            _in_repeated_window(words, row_indices, codes)
        ),
        "n_lines": n_lines,
        "n_distinct_words": _count_distinct_per_text(row_indices, codes, len(texts)),
        "n_short_words": words.starts.count(word_bytes <= 3),
        "n_capitals": texts.count(between(data, "A", "Z")),
        "n_digits": texts.count(between(data, "0", "9")),
        "n_punctuation": punctuation.lengths,
        "n_sentence_ends": words.starts.count(
            byte_lookup_table(SENTENCE_TERMINATORS)[data[words.ends - 1]]
        ),
    }
    return pa.StructArray.from_arrays(
        [counts[name].astype(np.int64) for name in COUNT_FIELDS], COUNT_FIELDS
    )


def _encode_non_blank_lines(
    words: Words, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each non-blank line's row index and dictionary code. Lines share a code if and only if they are equal."""
    texts = words.texts
    newlines = np.flatnonzero(texts.values == ord("\n"))
    starts = np.sort(np.r_[texts.offsets[:-1], newlines + 1])
    ends = np.sort(np.r_[texts.offsets[1:], newlines])
    first_words = np.searchsorted(words.starts.values, starts)
    non_blank = first_words < np.searchsorted(words.starts.values, ends)
    lines = Ragged.gather(texts.values, starts[non_blank], (ends - starts)[non_blank])
    return (
        row_indices[first_words[non_blank]],
        lines.to_binary().dictionary_encode().indices.to_numpy(),
    )


def _count_distinct_per_text(
    row_indices: np.ndarray, codes: np.ndarray, n_texts: int
) -> np.ndarray:
    pairs = np.sort(row_indices.astype(np.int64) << 32 | codes)
    return np.bincount(pairs[run_start_mask(pairs)] >> 32, minlength=n_texts)


def _in_repeated_window(
    words: Words, row_indices: np.ndarray, codes: np.ndarray
) -> np.ndarray:
    starts = window_starts(words.offsets, REPEAT_WINDOW).values
    window_codes = factorize_rows(
        np.column_stack(
            [
                row_indices[starts],
                *(codes[starts + offset] for offset in range(REPEAT_WINDOW)),
            ]
        )
    )
    repeated_starts = starts[np.bincount(window_codes)[window_codes] > 1]
    covered = np.zeros(len(codes), bool)
    covered[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return covered
