"""Test the quality and toxicity classifiers on held-out examples. All low-quality text and insults are synthetic."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearthline.llm import queries
from hearthline.llm.additive_model import AdditiveModel, BoostingConfig
from hearthline.llm.quality import QualityClassifier
from hearthline.llm.string_kernel import Landmarks, SubsequenceKernel
from hearthline.llm.toxicity import ToxicityClassifier
from hearthline.llm.training import sample_labelled_documents, limit_to_byte_budget
from hearthline.operators.frames import literal_frame
from hearthline.sources.tables import read_table
from tests.builders import index_by_key
from tests.llm.corpora import documents, generate_text

EDGE_CASE_LABELS = [
    (1, 1),
    (2, 0),
    (3, None),
    (4, 1),
    (4, 0),
    (5, 0),
    (None, 1),
    (99, 1),
]


def labels(spark, rows):
    return literal_frame(spark, rows, "doc_id long, quality int").withColumn(
        "toxic", F.col("quality")
    )


def count_holdout_outcomes(spark, data_dir, query, label_col):
    scored_df = (
        query(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    return Counter((row[label_col], row.predicted) for row in scored_df.collect())


def test_quality_is_predicted_on_held_out_documents(spark, data_dir):
    confusion = count_holdout_outcomes(
        spark, data_dir, queries.quality_scores, "quality"
    )
    assert (
        confusion[0, 0] >= 9 * confusion[0, 1]
        and confusion[1, 1] >= 30 * confusion[1, 0]
        and confusion.total() > 50
    )


def test_toxicity_is_predicted_on_held_out_documents(spark, data_dir):
    confusion = count_holdout_outcomes(
        spark, data_dir, queries.toxicity_scores, "toxic"
    )
    assert confusion[1, 1] > confusion[1, 0] and confusion[0, 0] >= 30 * confusion[0, 1]


def test_training_labels_exclude_held_out_documents(spark, data_dir):
    assert (
        queries.load_training_labels(spark, data_dir)
        .filter("crc32(string(doc_id)) % 4 = 2")
        .isEmpty()
    )


def test_learning_interaction_requires_pairwise_term():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 5))
    targets = features[:, 1] * features[:, 3] > 0

    def fit_and_evaluate(num_pairs):
        model = AdditiveModel.fit(
            features[:3000], targets[:3000].astype(int), BoostingConfig(pairs=num_pairs)
        )
        return model, np.mean(
            (model.probability(features[3000:]) > 0.5) == targets[3000:]
        )

    (_, baseline_accuracy), (model, pairwise_accuracy) = fit_and_evaluate(
        0
    ), fit_and_evaluate(1)
    assert (
        baseline_accuracy < 0.6
        and pairwise_accuracy > 0.95
        and model.terms[-1].features == (1, 3)
    )


def test_quality_model_reports_feature_importance(spark):
    texts = [
        generate_text(30, n).upper() if n % 4 == 0 else generate_text(30, n)
        for n in range(200)
    ]
    labels_df = labels(spark, [(n, int(n % 4 > 0)) for n in range(200)])

    importances = QualityClassifier.fit(
        documents(spark, enumerate(texts)), labels_df
    ).influence()

    assert set(list(importances)[:2]) == {("upper_case",), ("lower_case",)}


def test_string_kernel_sums_over_all_gapped_subsequences():
    words = ["banana", "bandana", "a", "nab", "éé"]
    kernel = SubsequenceKernel(length=3, most_gaps=9, decay=0.5, degree=2)

    def extract_features(word):
        weights = Counter()
        for indices in combinations(range(len(word) + 2), 3):
            weights[tuple(f"^{word}$"[index] for index in indices)] += 0.5 ** (
                indices[-1] - indices[0]
            )
        return weights

    vectors = list(map(extract_features, words))
    gram_matrix = np.array(
        [[sum(a[key] * b[key] for key in a) for a in vectors] for b in vectors]
    )
    expected = gram_matrix**2 / np.outer(np.diag(gram_matrix), np.diag(gram_matrix))
    landmarks = Landmarks(words, kernel)
    embeddings = np.vstack(list(landmarks.similarities(words))) @ landmarks.whitening()
    assert embeddings @ embeddings.T == pytest.approx(expected, abs=1e-5)


def test_detects_obfuscated_insults_after_training_on_labelled_sentences(spark):
    insults = ["nincompoop", "blockhead", "dunderhead"]
    texts = [
        f"{generate_text(4, n)} {insults[n % 3] if n % 5 == 0 else 'neighbour'} {generate_text(4, -n)}"
        for n in range(600)
    ]
    classifier = ToxicityClassifier.fit(
        documents(spark, enumerate(texts)),
        labels(spark, [(n, int(n % 5 == 0)) for n in range(600)]),
    )
    obfuscated = [
        "BLOCKHEAD",
        "blockxhead",
        "b.l.o.c.k.h.e.a.d",
        "b l o c k h e a d",
        "nincomp0oop",
        "dunderrhead",
    ]
    benign = ["neighbour", "lock", "compost", "under"]

    scored_df = classifier.score(
        documents(spark, [(0, f"you {word}") for word in obfuscated + benign])
    )

    scores = index_by_key(scored_df, "text", "score")
    assert [
        word for word in obfuscated + benign if scores[f"you {word}"] >= 0.3
    ] == obfuscated


@pytest.mark.parametrize("classifier", [QualityClassifier, ToxicityClassifier])
@pytest.mark.parametrize("known", [[], [(4, 1)], EDGE_CASE_LABELS])
def test_edge_case_rows_and_labels_yield_valid_probabilities(spark, classifier, known):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n.!"),
        (4, "a b"),
        (4, "a b"),
        (None, "é" * 50_000),
        (5, generate_text(20_000, 5)),
    ]
    corpus_df = documents(spark, rows).withColumnRenamed("rank", "score")

    model = classifier.fit(corpus_df, labels(spark, known))

    scored = model.score(corpus_df).orderBy("doc_id").collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert scored[1].score == scored[2].score and scored[4].score == scored[5].score
    assert model.score(documents(spark, [])).collect() == []


def test_training_sample_respects_row_and_byte_limits(spark):
    corpus_df = documents(spark, [(n, "x" * 100) for n in range(300)])
    sample_df = sample_labelled_documents(
        corpus_df, labels(spark, [(n, n % 2) for n in range(900)]), "toxic", 50
    )
    assert sample_df.count() == 50 and Counter(
        row.label for row in limit_to_byte_budget(sample_df, 2000).collect()
    ) == {0: 10, 1: 10}
