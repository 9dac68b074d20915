"""Corpus pipeline that filters, deduplicates, tokenizes and packs raw documents into training sequences.

Each stage consumes the output of the previous one, and all but the last preserve the input columns.
Training labels are read from ``sf_dir``.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tallyhouse.llm.packing.sequences import (
    assemble_sequences,
    tokenize_and_chunk,
    pack,
)
from tallyhouse.llm.quality.filtering import fit_rules, filter_by_quality
from tallyhouse.llm.queries import (
    END_OF_DOCUMENT_ID,
    TOKENIZER_FILE,
    table,
    resolve_tokenizer_path,
    load_training_labels,
)
from tallyhouse.llm.repeats.substrings import remove_repeats
from tallyhouse.llm.scratch import materialize, workspace
from tallyhouse.llm.simhash.dedup import drop_near_duplicates
from tallyhouse.llm.tokens.pretrained import load_tokenizer
from tallyhouse.llm.toxicity.scoring import fit_model, filter_non_toxic
from tallyhouse.session import session_builder, tune_shuffle_partitions
from tallyhouse.sources.files import StoragePath

# Substring deduplication shuffles more data than it reads, so keep the input bytes per shuffle partition low.
CORPUS_BYTES_PER_PARTITION = 128 * 2**20


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base thresholds or a learned rule, including those with null or empty text."""
    return filter_by_quality(docs, fit_rules(docs, table(spark, sf_dir, "labels")))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. If no label matches any document, nothing is dropped."""
    return filter_non_toxic(docs, fit_model(docs, load_training_labels(spark, sf_dir)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates by SimHash fingerprint, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen earlier in the corpus and update ``n_chars``. Drop documents that lose every word."""
    deduplicated = remove_repeats(docs).filter("n_removed = 0 OR n_removed < n_words")
    updated_columns = {"text": col("text"), "n_chars": length("text").cast("bigint")}
    return deduplicated.select(
        [
            updated_columns.get(name, deduplicated.document[name]).alias(name)
            for name in docs.columns
        ]
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and packed position, as input for ``assemble_sequences``."""
    return pack(
        tokenize_and_chunk(
            docs,
            load_tokenizer(resolve_tokenizer_path(TOKENIZER_FILE)),
            END_OF_DOCUMENT_ID,
        )
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet.

    Each output is deleted once the next is fully written, so the shared directory holds at most two.
    """
    docs = table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with workspace(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.store(stage(spark, docs, sf_dir), replaces=docs)
        return materialize(last_stage(spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the CLI: tune shuffle partitions to the corpus size and write padded training sequences."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, tokenize and pack a corpus."
    )
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    parser.add_argument(
        "--pad-id",
        type=int,
        default=0,
        help="the id that fills a sequence up; default: 0",
    )
    options = parser.parse_args(argv)

    # Validate the tokenizer and output path up front to fail fast, since neither is used until the last stage.
    try:
        load_tokenizer(resolve_tokenizer_path(TOKENIZER_FILE))
    except (OSError, ValueError) as error:
        parser.error(str(error))
    spark = spark or session_builder("corpus-pipeline").getOrCreate()
    if StoragePath(spark, options.output).exists():
        parser.error(f"{options.output} already exists")

    tune_shuffle_partitions(
        spark,
        StoragePath(spark, f"{options.corpus}/documents.parquet").size(),
        CORPUS_BYTES_PER_PARTITION,
    )
    assemble_sequences(run(spark, options.corpus), options.pad_id).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
