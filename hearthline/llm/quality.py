"""Text quality classification with an interpretable model.

Features are language-independent, document-level fractions and ratios. An additive model with pairwise interactions is
fitted on a bounded sample of labelled documents. Scoring takes a single pass and needs no shuffle.
"""

import zlib
from collections import Counter
from dataclasses import dataclass
from math import log1p
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hearthline.llm.additive_model import AdditiveModel, BoostingConfig
from hearthline.llm.batches import apply_text_udf
from hearthline.llm.training import sample_labelled_documents

# Each class defines one feature: the fraction of a text's UTF-8 bytes that belong to it.
BYTE_CLASSES = {
    "lower_case": range(ord("a"), ord("z") + 1),
    "upper_case": range(ord("A"), ord("Z") + 1),
    "digits": b"0123456789",
    "spaces": b" \t",
    "line_breaks": b"\n",
    "full_stops": b".",
    "pauses": b",;:",
    "exclamations": b"!?",
    "brackets_and_quotes": b"()[]{}<>\"'`",
    "separators": b"|/\\_-=~",
    "symbols": b"#$%&*+@^",
    "controls": [*range(9), *range(14, 32), 127],
    "beyond_ascii": range(128, 256),
}
FEATURES = (
    *BYTE_CLASSES,
    "byte_entropy",
    "compressed_share",
    "log_words",
    "bytes_per_word",
    "words_per_line",
    "distinct_words",
    "commonest_word",
    "words_said_twice_in_a_row",
    "words_ending_in_a_letter",
    "repeated_lines",
    "lines_ending_a_sentence",
)

_BYTE_CLASS_MASKS = np.array(
    [np.isin(np.arange(256), list(members)) for members in BYTE_CLASSES.values()], float
)


def extract_text_features(text: bytes) -> list[float]:
    """Compute the feature values of a UTF-8 text, in `FEATURES` order."""
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(
        len(text), 1
    )
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    words = text.split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    word_counts = Counter(words)
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    return [
        *_BYTE_CLASS_MASKS @ byte_freqs,
        -nonzero_freqs @ np.log2(nonzero_freqs),
        min(len(zlib.compress(text, 1, wbits=-15)) / max(len(text), 1), 1),
        log1p(len(words)),
        len(text) / n_words,
        len(words) / n_lines,
        len(word_counts) / n_words,
        (max(word_counts.values(), default=1) - 1) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        sum(
            count
            for word, count in word_counts.items()
            if word[-1] > 127 or word[-1:].isalpha()
        )
        / n_words,
        (len(lines) - len(set(lines))) / n_lines,
        sum(line.endswith((b".", b"?", b"!", b'"')) for line in lines) / n_lines,
    ]


def build_feature_matrix(texts: pa.Array) -> np.ndarray:
    """Build a matrix with one row per text and one column per entry in `FEATURES`."""
    return np.array(
        [
            extract_text_features(text)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
    )


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted quality model."""

    model: AdditiveModel

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_training_rows: int = 20_000,
        boosting_config: BoostingConfig = BoostingConfig(),
    ) -> "QualityClassifier":
        """Train on the ``text`` of up to `max_training_rows` documents to predict `label_col` in `labels` (1 is good).

        Features are computed on the executors, so the text is never collected to the driver. If the sample lacks
        either class, every text gets the same score.
        """

        def make_feature_extractor():
            return lambda texts: pa.array(
                list(build_feature_matrix(texts)), pa.list_(pa.float64())
            )

        sample = sample_labelled_documents(
            documents, labels, label_col, max_training_rows
        )
        features = apply_text_udf(
            make_feature_extractor, "array<double>", "text"
        ).alias("features")
        examples = (
            sample.select("doc_id", "label", features).toArrow().sort_by("doc_id")
        )
        matrix = (
            examples["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(FEATURES))
        )
        return cls(
            AdditiveModel.fit(
                np.asfortranarray(matrix), examples["label"].to_numpy(), boosting_config
            )
        )

    def score(self, documents: DataFrame, output_col: str = "score") -> DataFrame:
        """Add or replace `output_col` with the probability that each ``text`` is of good quality.

        Null text is scored as an empty string. All rows are preserved, and identical texts get identical scores.
        """
        model = self.model

        def make_scorer():
            return lambda texts: pa.array(
                model.probability(build_feature_matrix(texts))
            )

        return documents.withColumn(
            output_col, apply_text_udf(make_scorer, "double", "text")
        )

    def influence(self) -> dict[tuple[str, ...], float]:
        """Return the importance (log-odds range) of each feature and selected interaction, in descending order."""
        importances = {
            tuple(FEATURES[i] for i in term.features): float(np.ptp(term.table))
            for term in self.model.terms
        }
        return dict(sorted(importances.items(), key=lambda item: -item[1]))
