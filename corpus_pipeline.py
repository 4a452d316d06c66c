"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where `sf_dir` holds the landed ``labels`` and ``benchmark``
tables. All stages except the last preserve the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.llm.decontamination import find_benchmark_items
from hearthline.llm.expressions import pack_row_struct
from hearthline.llm.near_duplicates import drop_near_duplicates
from hearthline.llm.quality import QualityClassifier
from hearthline.llm.queries import (
    QUALITY_THRESHOLD,
    compute_sequence_layout,
    load_training_labels,
)
from hearthline.llm.sanitising import sanitise
from hearthline.runtime.scratch import materialize, release, scratch_scope
from hearthline.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold. Null text is scored as an empty string.

    If the classifier learns no terms from the labelled documents, all documents are kept.
    """
    classifier = QualityClassifier.fit(docs, load_training_labels(spark, sf_dir))
    if not classifier.model.terms:
        return docs
    return (
        classifier.score(_to_text_and_row_struct(docs))
        .filter(F.col("score") >= QUALITY_THRESHOLD)
        .select("row.*")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id from each near-duplicate cluster.

    Documents are linked at 80% five-word shingle similarity. Documents with no words are always kept.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain 80% of a benchmark item's five-word shingles. Rows with null text are kept."""
    annotated_docs = find_benchmark_items(
        _to_text_and_row_struct(docs), read_table(spark, sf_dir, "benchmark")
    )
    return annotated_docs.filter(F.size("benchmark_items") == 0).select("row.*")


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact personal identifiers and words that reveal them, and recompute ``n_chars`` where the text changed."""
    n_chars = F.when(F.size("spans") > 0, F.length("sanitised")).otherwise(
        F.col("row.n_chars")
    )
    row = (
        F.col("row").withField("text", F.col("sanitised")).withField("n_chars", n_chars)
    )
    return (
        sanitise(_to_text_and_row_struct(docs)).select(row.alias("row")).select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence. Null text yields only the end token."""
    return compute_sequence_layout(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", keep_uncontaminated),
    ("personal_data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_input = docs
        with scratch_scope() as keep:
            docs = keep(materialize(stage(spark, stage_input, sf_dir)))
        release(stage_input)
    return docs


def _to_text_and_row_struct(docs: DataFrame) -> DataFrame:
    """Select ``text`` and a struct of all input columns, avoiding name collisions with operator output columns."""
    return docs.select("text", pack_row_struct(docs))
