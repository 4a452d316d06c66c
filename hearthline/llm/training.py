"""Sampling and fold assignment of labelled examples for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.operators.frames import literal_frame


def assign_fold(doc_id: Column, num_folds: int) -> Column:
    """Return a document's fold: the CRC-32 of its id as a string, modulo `num_folds`. Stable as the corpus grows."""
    return F.crc32(doc_id.cast("string").cast("binary")) % num_folds


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id, text, label`` for at most `max_rows` labelled documents, sampled by id hash.

    Rows with a null id or label are dropped. Duplicate ids are resolved by taking the maximum label and maximum text.
    The sampled ids are broadcast, so only their texts are shuffled.
    """
    sampled_labels = (
        labels.select(
            "doc_id", (F.col(label_col).cast("int") > 0).cast("int").alias("label")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    examples = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return examples.groupBy("doc_id", "label").agg(
        F.coalesce(F.max("text"), F.lit("")).alias("text")
    )


def limit_to_byte_budget(examples: DataFrame, max_bytes: int) -> DataFrame:
    """Limit `sample_labelled_documents` output to whole texts that fit in `max_bytes`, with half the budget per label."""
    doc_sizes = examples.select(
        F.xxhash64("doc_id"), "doc_id", "label", F.octet_length("text")
    ).collect()
    remaining_bytes = [max_bytes // 2] * 2
    selected_rows = []
    for _, doc_id, label, size in sorted(doc_sizes):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_rows.append([doc_id])
    selected_ids = literal_frame(
        examples.sparkSession, selected_rows, examples.select("doc_id").schema
    )
    return examples.join(F.broadcast(selected_ids), "doc_id", "left_semi")
