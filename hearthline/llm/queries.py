"""Corpus operators with production settings, exposed as ``(spark, data_dir)`` queries over the landed tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.llm.decontamination import find_benchmark_items
from hearthline.llm.encoders import TokenizerFile
from hearthline.llm.identifiers import PII_IDENTIFIERS
from hearthline.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from hearthline.llm.neighbours import find_nearest_neighbours
from hearthline.llm.packing import tokenize_and_split, pack_pieces
from hearthline.llm.quality import QualityClassifier
from hearthline.llm.repeated_passages import remove_repeated_passages
from hearthline.llm.sanitising import TERM_KIND, sanitise
from hearthline.llm.tokens import count_tokens
from hearthline.llm.toxicity import ToxicityClassifier
from hearthline.llm.training import assign_fold
from hearthline.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
SEQUENCE_TOKENS = 2048
END_ID = 0

# One of the four folds is held out from training so that classifier accuracy can be evaluated on it.
FOLDS, HELD_OUT_FOLD = 4, 2
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.3

QUERY_ID_STEP = 20
NEIGHBOUR_COUNT = 20


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII and revealing-term spans, with counts by kind and a hash of the PII spans."""

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    return sanitise(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(count_spans(identifier.kind) for identifier in PII_IDENTIFIERS),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span["kind"] != TERM_KIND)), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(TERM_KIND),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, linked by 80% word bigram similarity, and whether it is kept."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=2, percent=80),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier passages of 100 bytes or more, and hash the remainder."""
    lengths = F.transform("removed", lambda span: span["end"] - span["start"])
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        F.aggregate(
            lengths, F.lit(0).cast("long"), lambda total, length: total + length
        ).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and maximum containment score."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_benchmark_items(
        documents, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        (F.size("benchmark_items") > 0).alias("contaminated"),
        F.size("benchmark_items").cast("long").alias("n_items"),
        F.coalesce(F.array_max("benchmark_items.containment"), F.lit(0.0)).alias(
            "containment"
        ),
        F.array_join(F.col("benchmark_items.item_id").cast("array<string>"), ",").alias(
            "item_ids"
        ),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `TOKEN_LIMIT`."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), TokenizerFile.read(TOKENIZER)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into training sequences, aiming for the fewest, and return each chunk's position."""
    return compute_sequence_layout(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is of good quality, and the prediction at `QUALITY_THRESHOLD`."""
    documents = read_table(spark, data_dir, "documents")
    classifier = QualityClassifier.fit(documents, load_training_labels(spark, data_dir))
    return _select_predictions(classifier.score(documents), QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is toxic, and the prediction at `TOXICITY_THRESHOLD`."""
    documents = read_table(spark, data_dir, "documents")
    classifier = ToxicityClassifier.fit(
        documents, load_training_labels(spark, data_dir)
    )
    return _select_predictions(classifier.score(documents), TOXICITY_THRESHOLD)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top `NEIGHBOUR_COUNT` embeddings by inner product for each ``vec_id`` divisible by `QUERY_ID_STEP`."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings,
        embeddings.filter(F.col("vec_id") % QUERY_ID_STEP == 0),
        NEIGHBOUR_COUNT,
    )


def compute_sequence_layout(documents: DataFrame) -> DataFrame:
    """Pack `documents` into sequences, shuffling a checksum of each chunk's token ids instead of the ids."""
    chunks = tokenize_and_split(
        documents, TokenizerFile.read(TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels, excluding the held-out fold."""
    return read_table(spark, data_dir, "labels").filter(~_is_held_out())


def _is_held_out() -> Column:
    return assign_fold(F.col("doc_id"), FOLDS).eqNullSafe(HELD_OUT_FOLD)


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
