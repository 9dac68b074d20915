"""Corpus jobs that run over a folder of tables with production settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    format_string,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from tallyhouse.llm.examples import is_held_out
from tallyhouse.llm.packing.sequences import tokenize_and_chunk, pack
from tallyhouse.llm.quality.filtering import fit_rules, evaluate_quality
from tallyhouse.llm.repeats import substrings, suffix_array
from tallyhouse.llm.simhash.dedup import find_near_duplicates
from tallyhouse.llm.tokens import bpe, merges
from tallyhouse.llm.tokens.pretrained import load_tokenizer
from tallyhouse.llm.tokens.vocabulary import read_ranks
from tallyhouse.llm.toxicity import scoring

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Load the labels, excluding the held-out third."""
    return table(spark, folder, "labels").filter(~is_held_out(col("doc_id")))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Resolve a file name against ``tokenizer_dir``, falling back to the TOKENIZER_DIR environment variable."""
    if not (folder := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"Pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {name}."
        )
    return os.path.join(folder, name)


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning the token count and digests of the ids and decoded text."""
    vocabulary = read_ranks(resolve_tokenizer_path(RANKS_FILE, tokenizer_dir))
    ids = col("ids")
    return bpe.encode(table(spark, folder, "documents"), vocabulary).select(
        "doc_id",
        size(ids).cast("bigint").alias("n_tokens"),
        sha2(array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        sha2(merges.decode(ids, vocabulary), 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position and token id checksum."""
    tokenizer = load_tokenizer(resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir))
    chunks = tokenize_and_chunk(
        table(spark, folder, "documents"), tokenizer, END_OF_DOCUMENT_ID
    )
    return pack(
        chunks.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance <= 4)."""
    components = find_near_duplicates(table(spark, folder, "documents"))
    return components.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics, whether it is kept, and the rule that rejected it, if any."""
    documents = table(spark, folder, "documents")
    quality_df = evaluate_quality(
        documents, fit_rules(documents, table(spark, folder, "labels"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and evidence. A third of the labels is held out for evaluation."""
    documents = table(spark, folder, "documents")
    held_out = is_held_out(col("doc_id"))
    model = scoring.fit_model(documents, load_training_labels(spark, folder))
    predicted = (col("score") >= scoring.THRESHOLD).cast("int")
    return scoring.score(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "terms",
        "evidence",
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 20-word windows, keeping the first occurrence, and return per-document removal statistics."""
    # Matches any whitespace other than a single space between two words.
    whitespace_pattern = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), whitespace_pattern, " ")
    )
    deduplicated = substrings.remove_repeats(
        table(spark, folder, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "document.doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all occurrences of repeated 200-byte windows and return per-document removal statistics."""
    return suffix_array.remove_repeats(table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
