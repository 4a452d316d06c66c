"""Toxicity scoring with a string-kernel support vector machine (SVM) that is robust to misspelled and spaced-out insults.

The kernel between two sentences is the sum of the subsequence kernel over their word pairs. With Nystroem landmarks,
a sentence's margin is a sum of per-word contributions, so each distinct word is compared with the landmarks only once.

Labels may apply to sentences or whole documents. Most sentences in a toxic document are clean, so only those containing
a cue (a word far more frequent in toxic texts than in clean ones) are used as positive examples. A logistic regression,
fitted on out-of-fold margins, then calibrates a text's sentence margins into a probability.
"""

import heapq
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.llm.additive_model import sigmoid
from hearthline.llm.batches import concatenated_ranges, apply_text_udf, run_start_mask
from hearthline.llm.sentences import Sentences
from hearthline.llm.shingle_sets import shingle_set, signature
from hearthline.llm.string_kernel import Landmarks, SubsequenceKernel
from hearthline.llm.training import sample_labelled_documents, limit_to_byte_budget
from hearthline.runtime.scratch import materialize, scratch_scope

# Each task clears its word margin cache once it exceeds this many entries.
WORD_CACHE_SIZE = 500_000

# Log-likelihood ratio at which cue confidence is 0.5. Guards against rare words that occur in toxic texts by chance.
CUE_EVIDENCE = 6.0
STEM_LETTERS = 5

# Calibration prior that dominates when examples are scarce: a text's score depends only on its highest sentence margin.
PRIOR_COEFFICIENTS = (0.0, 4.0, 0.0, 0.0)


@dataclass(frozen=True)
class TrainingConfig:
    """Training sample limits and SVM hyperparameters.

    The sample is capped at `rows` labelled texts and `text_bytes` in total. The SVM is trained on at most `sentences`
    sentences per class. `cost` is the penalty for margin violations (the usual C parameter).
    """

    rows: int = 20_000
    text_bytes: int = 12_000_000
    sentences: int = 8_000
    landmarks: int = 384
    cost: float = 1.0
    kernel: SubsequenceKernel = SubsequenceKernel()


@dataclass(frozen=True)
class SentenceMachine:
    """A fitted sentence-level SVM. Its bias is fixed at -1, so a sentence that resembles no landmark scores as clean."""

    landmarks: Landmarks | None
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        sentences: Sentences,
        is_toxic: np.ndarray,
        is_clean: np.ndarray,
        config: TrainingConfig,
    ) -> "SentenceMachine":
        """Fit on sentences from the texts selected by the `is_toxic` and `is_clean` masks."""
        if not (is_toxic[sentences.texts].any() and is_clean[sentences.texts].any()):
            return cls(None, np.zeros(0))
        cue_confidence, clean_counts, cue_ids = _score_cue_words(
            sentences, is_toxic, is_clean, 2 * config.landmarks // 3
        )
        if not cue_ids:
            return cls(None, np.zeros(0))

        def build_landmarks(word_ids: Iterable[int]) -> Landmarks:
            return Landmarks(
                [sentences.vocabulary[word_id] for word_id in dict.fromkeys(word_ids)],
                config.kernel,
            )

        # Mine hard negatives: the SVM must learn to separate cues from the clean words most similar to them.
        clean_ids = np.flatnonzero(clean_counts >= min(clean_counts.max(), 2))
        cue_similarity = np.zeros(len(cue_confidence))
        kernel_blocks = build_landmarks(cue_ids).similarities(
            [sentences.vocabulary[word_id] for word_id in clean_ids]
        )
        cue_similarity[clean_ids] = np.concatenate(
            [(block * cue_confidence[cue_ids]).sum(axis=1) for block in kernel_blocks]
        )
        hard_negatives = clean_ids[
            np.argsort(
                -(cue_similarity * np.log1p(clean_counts))[clean_ids], kind="stable"
            )
        ]
        landmarks = build_landmarks(
            [*cue_ids, *hard_negatives[: config.landmarks - len(cue_ids)].tolist()]
        )
        sentence_ids, signs, costs = _select_training_examples(
            sentences, is_toxic, is_clean, cue_confidence, cue_similarity, config
        )
        whitening = landmarks.whitening()
        features = _sentence_kernel(
            sentences, sentence_ids, landmarks
        ) @ whitening.astype(np.float32)
        return cls(
            landmarks,
            (whitening @ _fit_squared_hinge(features, signs, costs)).astype(np.float32),
        )

    def word_margins(self, words: Sequence[str]) -> np.ndarray:
        """Return each word's contribution to the margin of a sentence containing it."""
        if self.landmarks is None or not words:
            return np.zeros(len(words))
        return np.concatenate(
            [
                (block * self.weights).sum(axis=1)
                for block in self.landmarks.similarities(words)
            ]
        )

    def evidence(self, sentences: Sentences, word_margins: np.ndarray) -> np.ndarray:
        """Return per-text calibration features: constant 1, top two sentence margins, and high-margin sentence density."""
        margins = (
            np.add.reduceat(word_margins[sentences.words], sentences.starts) - 1
        ).clip(-1, 1)
        order = np.lexsort((-margins, sentences.texts))
        text_ids = sentences.texts[order]
        margins = margins[order]
        rank = np.arange(len(text_ids)) - np.searchsorted(text_ids, text_ids)
        top_margins = np.full((sentences.text_count, 2), -1.0)
        top_margins[text_ids[rank < 2], rank[rank < 2]] = margins[rank < 2]
        toxicity_sums = np.bincount(
            text_ids, ((margins + 1) / 2) ** 2, sentences.text_count
        )
        word_counts = np.bincount(
            sentences.texts, sentences.lengths, sentences.text_count
        )
        return np.column_stack(
            [
                np.ones(sentences.text_count),
                top_margins,
                np.log1p(500 * toxicity_sums / (word_counts + 50)),
            ]
        )


@dataclass(frozen=True)
class ToxicityClassifier:
    """A sentence-level SVM with logistic regression calibration."""

    machine: SentenceMachine
    curve: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        config: TrainingConfig = TrainingConfig(),
    ) -> "ToxicityClassifier":
        """Fit a classifier that predicts `label_col` of `labels` from ``text``, on a sample limited by `config`.

        If either class has no words, every text gets the same score.
        """
        with scratch_scope():
            sample = materialize(
                sample_labelled_documents(documents, labels, label_col, config.rows)
            )
            examples = (
                limit_to_byte_budget(sample, config.text_bytes)
                .toArrow()
                .sort_by("doc_id")
            )
            toxic_rate = sample.agg(F.avg("label")).first()[0]
        return cls.from_examples(
            examples.select(["text", "label"]), toxic_rate or 0.0, config
        )

    @classmethod
    def from_examples(
        cls, examples: pa.Table, toxic_rate: float, config: TrainingConfig
    ) -> "ToxicityClassifier":
        """Fit on in-memory ``text, label`` rows, calibrating to the corpus base rate `toxic_rate`."""
        examples = examples.filter(
            pa.array(_flag_first_occurrences(examples), pa.bool_())
        )
        sentences = Sentences.of(examples["text"].combine_chunks())
        is_toxic = examples["label"].to_numpy() > 0
        features = np.empty((len(is_toxic), len(PRIOR_COEFFICIENTS)))
        in_first_fold = (
            np.where(is_toxic, np.cumsum(is_toxic), np.cumsum(~is_toxic)) % 2 == 0
        )
        for is_train in (in_first_fold, ~in_first_fold):
            svm = SentenceMachine.fit(
                sentences, is_toxic & is_train, ~is_toxic & is_train, config
            )
            margins = np.zeros(len(sentences.vocabulary))
            word_ids = np.flatnonzero(
                np.bincount(
                    sentences.words[
                        np.repeat(~is_train[sentences.texts], sentences.lengths)
                    ]
                )
            )
            margins[word_ids] = svm.word_margins(
                [sentences.vocabulary[word_id] for word_id in word_ids]
            )
            features[~is_train] = svm.evidence(sentences, margins)[~is_train]
        sample_weights = np.where(is_toxic, toxic_rate, 1 - toxic_rate) / np.where(
            is_toxic, is_toxic.sum(), (~is_toxic).sum()
        )
        coefficients = _fit_logistic_regression(
            features, is_toxic, len(is_toxic) * sample_weights
        )
        return cls(
            SentenceMachine.fit(sentences, is_toxic, ~is_toxic, config), coefficients
        )

    def score(self, documents: DataFrame, output_col: str = "score") -> DataFrame:
        """Add or replace `output_col` with the probability that each document's full ``text`` is toxic.

        Null or empty text is scored as clean. Preserves all rows and requires no shuffle.
        """
        svm, coefficients = self.machine, self.curve

        def make_scorer():
            margin_cache: dict[str, float] = {}

            def score_batch(texts: pa.Array) -> pa.Array:
                sentences = Sentences.of(texts)
                if len(margin_cache) > WORD_CACHE_SIZE:
                    margin_cache.clear()
                uncached_words = [
                    word for word in sentences.vocabulary if word not in margin_cache
                ]
                margin_cache.update(
                    zip(
                        uncached_words,
                        svm.word_margins(uncached_words).tolist(),
                        strict=True,
                    )
                )
                margins = np.fromiter(
                    map(margin_cache.__getitem__, sentences.vocabulary), float
                )
                return pa.array(
                    sigmoid(
                        (svm.evidence(sentences, margins) * coefficients).sum(axis=1)
                    )
                )

            return score_batch

        return documents.withColumn(
            output_col, apply_text_udf(make_scorer, "double", "text")
        )


def _flag_first_occurrences(examples: pa.Table) -> Iterator[bool]:
    """Flag examples with no earlier same-label near-duplicate. Duplicates would turn all their rare words into cues."""
    seen_bands = set()
    for text, label in zip(
        examples["text"].to_pylist(), examples["label"].to_pylist(), strict=True
    ):
        minhash = signature(shingle_set(text.encode(), 3))
        bands = {(label, band) for band in np.frombuffer(minhash, np.uint64).tolist()}
        yield seen_bands.isdisjoint(bands)
        seen_bands |= bands


def _score_cue_words(
    sentences: Sentences, is_toxic: np.ndarray, is_clean: np.ndarray, max_cues: int
) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Return each word's cue confidence, its document frequency in clean texts, and the top `max_cues` cue word ids."""
    vocab_size = len(sentences.vocabulary)
    pairs = np.sort(
        sentences.words.astype(np.int64) << 32
        | np.repeat(sentences.texts, sentences.lengths)
    )
    word_ids, text_ids = np.divmod(pairs[run_start_mask(pairs)], 1 << 32)
    toxic_counts = np.bincount(word_ids, is_toxic[text_ids], vocab_size)
    clean_counts = np.bincount(word_ids, is_clean[text_ids], vocab_size)
    base_rate = toxic_counts.sum() / (toxic_counts.sum() + clean_counts.sum())

    def compute_confidence(
        toxic_count: np.ndarray, clean_count: np.ndarray
    ) -> np.ndarray:
        toxic_rate = (toxic_count / (toxic_count + clean_count).clip(1)).clip(
            1e-9, 1 - 1e-9
        )
        log_likelihood_ratio = toxic_count * np.log(
            toxic_rate / base_rate
        ) + clean_count * np.log((1 - toxic_rate) / (1 - base_rate))
        return sigmoid(log_likelihood_ratio - CUE_EVIDENCE) * (
            toxic_rate > (1 + base_rate) / 2
        )

    # Each inflected form of an insult is rare, so a word with nonzero confidence inherits its stem's if that is higher.
    stem_ids = (
        pc.utf8_slice_codeunits(sentences.vocabulary, 0, STEM_LETTERS)
        .dictionary_encode()
        .indices.to_numpy()
    )
    word_confidence = compute_confidence(toxic_counts, clean_counts)
    stem_confidence = compute_confidence(
        np.bincount(stem_ids, toxic_counts), np.bincount(stem_ids, clean_counts)
    )[stem_ids]
    confidence = np.maximum(word_confidence, stem_confidence * (word_confidence > 0))

    # Selecting a cue halves the weight of the texts containing it, so one heavily duplicated text cannot supply every cue.
    text_weights = is_toxic.astype(float)
    word_offsets = np.searchsorted(word_ids, np.arange(vocab_size + 1))
    cue_ids = []
    heap = sorted(
        (-confidence[word_id] * toxic_counts[word_id], word_id)
        for word_id in np.flatnonzero(confidence > confidence.max() / 20)
    )
    while heap and len(cue_ids) < max_cues:
        _, word_id = heapq.heappop(heap)
        postings = text_ids[word_offsets[word_id] : word_offsets[word_id + 1]]
        priority = -confidence[word_id] * text_weights[postings].sum()
        if heap and priority > heap[0][0]:
            heapq.heappush(heap, (priority, word_id))
        else:
            cue_ids.append(word_id)
            text_weights[postings] /= 2
    return confidence, clean_counts, cue_ids


def _select_training_examples(
    sentences: Sentences,
    is_toxic: np.ndarray,
    is_clean: np.ndarray,
    cue_confidence: np.ndarray,
    cue_similarity: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the training sentence indices, their +1/-1 labels and their costs.

    Positives are weighted by label confidence. Half of the negatives are hard negatives, those most similar to the cues.
    """
    sentence_confidence = np.maximum.reduceat(
        cue_confidence[sentences.words], sentences.starts
    )
    is_whole_text = np.bincount(sentences.texts)[sentences.texts] == 1
    label_confidence = np.where(
        is_whole_text, 1, sentence_confidence / max(sentence_confidence.max(), 1e-9)
    )
    shuffled_ids = np.random.default_rng(0).permutation(len(label_confidence))
    positives = shuffled_ids[
        (is_toxic[sentences.texts] & (label_confidence > 0.05))[shuffled_ids]
    ][: config.sentences]
    negatives = shuffled_ids[is_clean[sentences.texts][shuffled_ids]]
    half_limit = config.sentences // 2
    hardness = np.maximum.reduceat(cue_similarity[sentences.words], sentences.starts)[
        negatives
    ]
    negatives = np.union1d(
        negatives[:half_limit],
        negatives[np.argsort(-hardness, kind="stable")[:half_limit]],
    )
    signs = np.repeat([1.0, -1.0], [len(positives), len(negatives)])
    costs = config.cost * np.append(
        label_confidence[positives], np.ones(len(negatives))
    )
    return np.append(positives, negatives), signs, costs


def _sentence_kernel(
    sentences: Sentences, sentence_ids: np.ndarray, landmarks: Landmarks
) -> np.ndarray:
    lengths = sentences.lengths[sentence_ids]
    positions = concatenated_ranges(sentences.starts[sentence_ids], lengths)
    word_ids, inverse = np.unique(sentences.words[positions], return_inverse=True)
    word_kernel = np.vstack(
        list(
            landmarks.similarities(
                [sentences.vocabulary[word_id] for word_id in word_ids]
            )
        )
    )
    return np.array(
        [
            word_kernel[indices].sum(axis=0)
            for indices in np.split(inverse, np.cumsum(lengths)[:-1])
        ]
    )


def _fit_squared_hinge(
    features: np.ndarray, signs: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Minimize ``|w|^2 / 2 + sum(costs * max(0, 1 - signs * (features @ w - 1))^2)`` using damped Newton steps."""

    def compute_slack(weights: np.ndarray) -> np.ndarray:
        return (1 - signs * (features @ weights.astype(features.dtype) - 1)).clip(0)

    def compute_loss(weights: np.ndarray) -> float:
        return weights @ weights / 2 + costs @ compute_slack(weights) ** 2

    weights = np.zeros(features.shape[1])
    while True:
        support_mask = compute_slack(weights) > 0
        weighted_features = features[support_mask] * (
            2 * costs[support_mask, None]
        ).astype(features.dtype)
        hessian = np.eye(len(weights)) + weighted_features.T @ features[support_mask]
        newton_weights = np.linalg.pinv(hessian, hermitian=True) @ (
            weighted_features.T @ (signs[support_mask] + 1).astype(features.dtype)
        )
        best_weights = min(
            (
                weights + (newton_weights - weights) / 2**halvings
                for halvings in range(8)
            ),
            key=compute_loss,
        )
        if compute_loss(best_weights) > 0.9999 * compute_loss(weights):
            return best_weights
        weights = best_weights


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit with a unit Gaussian prior around `PRIOR_COEFFICIENTS`. Steps use a Hessian bound, so they cannot overshoot."""
    coefficients = prior = np.array(PRIOR_COEFFICIENTS)
    weighted_features = features.T * sample_weights
    inv_hessian_bound = np.linalg.pinv(
        weighted_features @ features / 4 + np.eye(len(prior))
    )
    while (
        abs(
            step := inv_hessian_bound
            @ (
                weighted_features @ (labels - sigmoid(features @ coefficients))
                + prior
                - coefficients
            )
        ).max()
        > 1e-5
    ):
        coefficients = coefficients + step
    return coefficients
