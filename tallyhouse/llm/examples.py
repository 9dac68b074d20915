"""Select labelled documents for classifier training and evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the holdout set, the third of documents reserved for evaluation."""
    return crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def sample_labelled_examples(
    documents: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``(doc_id, text, label, draw)`` for up to ``max_examples`` ids whose ``label_col`` is 0 or 1.

    The ids with the lowest hash (``draw``) are selected, so the sample is independent of label values
    and row order. Ids with conflicting labels are excluded. The ``max_examples`` limit makes it safe
    to broadcast the sampled ids, which avoids shuffling the text.
    """
    valid_df = (
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .dropna()
    )
    label_range_df = valid_df.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    hashed_df = label_range_df.filter("label = highest").select(
        "doc_id", "label", xxhash64("doc_id").alias("draw")
    )
    sample_df = hashed_df.orderBy("draw", "doc_id").limit(max_examples)
    return documents.select("doc_id", "text").join(broadcast(sample_df), "doc_id")
