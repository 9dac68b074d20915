"""Split documents into token chunks, assign the chunks to sequences and assemble the training rows."""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    element_at,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.packing.planning import Combination, plan
from tallyhouse.llm.scratch import materialize
from tallyhouse.llm.text.arrays import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    iter_row_slices,
)
from tallyhouse.llm.text.columns import (
    Columns,
    map_batches,
    iter_text_slices,
    to_valid_utf8_bytes,
)
from tallyhouse.llm.tokens.pretrained import PretrainedTokenizer
from tallyhouse.llm.tokens.splitting import BLOCK_BYTES
from tallyhouse.session import PARTITIONS_SETTING, create_small_df

CONTEXT_LENGTH = 2048

# Lengths are rounded up into at most this many size buckets to bound the least-squares problem.
MAX_SIZES = 512

# Maximum number of lanes (salt buckets) used to number chunks of the same size in parallel.
_MAX_LANES = 4096


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer: PretrainedTokenizer,
    end_id: int,
    window: int = CONTEXT_LENGTH,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into chunks of ``window`` tokens plus any remainder.

    Returns ``(doc_id, start, length, doc_tokens, ids)``, with ``ids`` encoded as little-endian uint32.
    Null or empty text produces one chunk containing only ``end_id``. Duplicate rows are chunked
    separately, and other columns are dropped.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encode = None
        for rows, texts in iter_text_slices(batches, BLOCK_BYTES):
            encode = encode or tokenizer.encoder()
            encoded = encode(texts)
            token_counts = encoded.lengths + 1
            chunk_counts = -(-token_counts // window)
            doc_indices = np.repeat(np.arange(len(texts)), chunk_counts)
            starts = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * window
            lengths = np.minimum(token_counts[doc_indices] - starts, window)
            ids = Ragged(
                np.insert(encoded.values, encoded.offsets[1:], end_id),
                lengths_to_offsets(lengths),
            )
            yield rows["doc_id"].take(doc_indices), starts, lengths, token_counts[
                doc_indices
            ], ids.to_binary()

    texts_df = documents.select("doc_id", to_valid_utf8_bytes("text").alias("text"))
    return map_batches(
        texts_df,
        chunk_batches,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def pack(
    chunks: DataFrame,
    window: int = CONTEXT_LENGTH,
    depth: int = 3,
    max_sizes: int = MAX_SIZES,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset`` so that no sequence exceeds ``window`` tokens.

    ``chunks`` must have ``doc_id``, ``start`` and a ``length`` from 1 to ``window``. Other columns are
    kept, but existing ``sequence_id`` and ``offset`` columns are replaced. Sequence ids and token positions
    are contiguous from 0. Duplicate rows are packed separately, and empty input gives empty output.

    Only counts per size and lane are collected to the driver. A chunk's rank within its size determines its slot.
    """
    spark = chunks.sparkSession
    bucket_width = next(
        width
        for width in range(-(-window // max_sizes), window + 1)
        if window % width == 0
    )
    num_lanes = min(int(spark.conf.get(PARTITIONS_SETTING)), _MAX_LANES)
    bucketed_df = materialize(chunks.drop("sequence_id", "offset")).select(
        struct("*").alias("piece"),
        ceil(col("length") / bucket_width).alias("size"),
        pmod(xxhash64("doc_id", "start"), lit(num_lanes)).alias("lane"),
    )
    counts = _count_chunks_per_lane(
        bucketed_df, window // bucket_width, num_lanes, window
    )

    # Both broadcast tables are bounded: one row per (size, lane) and one row per size, respectively.
    nonzero = np.nonzero(counts)
    lane_offsets = (counts.cumsum(axis=1) - counts)[nonzero]
    offsets_df = spark.createDataFrame(
        pa.table({"size": nonzero[0] + 1, "lane": nonzero[1], "before": lane_offsets})
    )
    lane_window = Window.partitionBy("size", "lane").orderBy(
        "piece.doc_id", "piece.start", "piece.length"
    )
    ranked_df = bucketed_df.withColumn("rank", row_number().over(lane_window)).join(
        broadcast(offsets_df), ["size", "lane"]
    )
    chunk_index = col("before") + col("rank") - 1
    block = element_at(
        F.filter("blocks", lambda block: block.first_piece <= chunk_index), -1
    )
    slots_df = ranked_df.join(
        broadcast(_build_slot_blocks(spark, plan(counts.sum(axis=1), depth))), "size"
    ).select("piece", chunk_index.alias("number"), block.alias("block"))
    sequence_id = expr(
        "block.first_sequence + (number - block.first_piece) div block.each"
    )
    assigned_df = slots_df.select("piece", sequence_id.alias("sequence_id"))
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        "piece.doc_id", "piece.start", "piece.length"
    )
    end_offset = F.sum("piece.length").over(
        sequence_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return assigned_df.select(
        "piece.*", "sequence_id", (end_offset - col("piece.length")).alias("offset")
    )


def assemble_sequences(
    packed_chunks: DataFrame, pad_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Build ``(sequence_id, doc_ids, lengths, ids)`` training rows from packed chunks with an ``ids`` column.

    ``lengths`` defines the attention boundaries. Sequences are padded to ``window`` unless their
    length is a power of two, in which case they fit a batch of shorter sequences without padding.
    """

    def pad_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for rows in map(
                batch.__getitem__, iter_row_slices(np.arange(len(batch) + 1) * window)
            ):
                chunk_lengths = Ragged.of_lists(rows["length"])
                lengths = np.add.reduceat(
                    chunk_lengths.values, chunk_lengths.offsets[:-1]
                )
                offsets = lengths_to_offsets(
                    np.where(lengths & (lengths - 1), window, lengths)
                )
                ids = np.full(offsets[-1], pad_id, np.int32)
                ids[concat_ranges(offsets[:-1], lengths)] = Ragged.of_binary(
                    rows["ids"].flatten()
                ).values.view("<u4")
                yield rows["sequence_id"], rows["doc_id"], rows["length"], Ragged(
                    ids, offsets
                ).to_lists()

    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    sequences_df = packed_chunks.groupBy("sequence_id").agg(sorted_chunks)
    unpadded_df = sequences_df.select(
        "sequence_id", "pieces.doc_id", "pieces.length", "pieces.ids"
    )
    return map_batches(
        unpadded_df,
        pad_batches,
        "sequence_id bigint, doc_ids array<bigint>, lengths array<bigint>, ids array<int>",
    )


def _count_chunks_per_lane(
    bucketed_df: DataFrame, num_sizes: int, num_lanes: int, window: int
) -> np.ndarray:
    """Return a matrix of chunk counts indexed by ``[size - 1, lane]``."""
    size = when(col("size").between(1, num_sizes), col("size")).alias("size")
    table = bucketed_df.groupBy(size, "lane").count().toArrow()
    if table["size"].null_count:
        raise ValueError(f"Every piece needs a length from 1 to {window}.")
    counts = np.zeros((num_sizes, num_lanes), np.int64)
    counts[table["size"].to_numpy() - 1, table["lane"].to_numpy()] = table[
        "count"
    ].to_numpy()
    return counts


def _build_slot_blocks(
    spark: SparkSession, sequence_counts: Counter[Combination]
) -> DataFrame:
    """Build a lookup table from size to slot blocks: (first chunk index, first sequence id, chunks per sequence)."""
    blocks: dict[int, list[tuple[int, int, int]]] = {}
    assigned_counts: Counter[int] = Counter()
    first_sequence = 0
    for combination, count in sorted(sequence_counts.items(), reverse=True):
        for size, chunks_per_sequence in Counter(combination).items():
            blocks.setdefault(size, []).append(
                (assigned_counts[size], first_sequence, chunks_per_sequence)
            )
            assigned_counts[size] += chunks_per_sequence * count
        first_sequence += count
    schema = "size bigint, blocks array<struct<first_piece: bigint, first_sequence: bigint, each: bigint>>"
    return create_small_df(spark, blocks.items(), schema)
