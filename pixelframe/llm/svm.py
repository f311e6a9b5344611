"""Fit the toxicity model on a bounded sample of labelled texts within a single task.

Labels are per text, and most sentences in a toxic text are harmless, so the model is a
multiple-instance support vector machine (Andrews et al., 2002). Every sentence of a clean text is
labelled clean, and the highest-scoring sentences of a toxic text are labelled toxic. A sentence's
score is its maximum word score. Training alternates between labelling sentences and refitting.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pixelframe.llm.buffers import sum_rows
from pixelframe.llm.sentences import ENCODING, Sentences, tokenize_sentences
from pixelframe.llm.string_kernel import SubsequenceKernel

_N_FITS = 4
_MAX_LANDMARK_LETTERS = 24
_CLEAN_WORDS_PER_FIT = 1500
# An example's weight is proportional to its votes (the number of supporting texts), up to a cap.
_COST_PER_VOTE = 0.5
_MOST_VOTES = 100
_VOTES_OF_A_DISGUISE = 2
# A word starts contributing to its text's toxicity score this far below the decision boundary.
_DOUBT = 0.5
_MIN_SUSPICION_SCORE = 0.2
_CALIBRATION_PENALTY = 0.1
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class KernelSvm:
    """SVM whose word margin is ``bias`` plus the landmark kernels weighted by ``coefficients``.

    ``calibration`` maps a text's margins and length to a probability. Length is capped at
    ``most_words``, so a length effect learned on short texts cannot suppress all long-text scores.
    """

    landmarks: list[str]
    coefficients: list[float]
    bias: float
    calibration: list[float]
    most_words: int

    @classmethod
    def constant(cls, n_toxic: int = 0, n_clean: int = 0) -> KernelSvm:
        """Return a model that predicts the smoothed toxic rate, or 1/3 with no training texts."""
        log_odds = float(np.log((n_toxic + 0.5) / (n_clean + 1)))
        return cls([], [], 0.0, [log_odds, 0.0, 0.0, 0.0], 0)

    def table(self, kernel: SubsequenceKernel) -> np.ndarray:
        """Build the landmark weight table for ``kernel.apply``."""
        return kernel.fold(encode_words(self.landmarks), np.array(self.coefficients))

    def scores(self, sentences: Sentences, margins: np.ndarray) -> np.ndarray:
        """Return each text's toxicity probability, given the margin of each vocabulary word."""
        return _sigmoid(
            _calibration_features(sentences, margins, self.most_words)
            @ self.calibration
        )


def encode_words(words: list[str]) -> pa.Array:
    """Encode words as the UTF-32 Arrow binaries that the kernel expects."""
    return pa.array([word.encode(ENCODING) for word in words], pa.large_binary())


def fit_svm(
    texts: pa.Array, is_toxic: np.ndarray, kernel: SubsequenceKernel, n_landmarks: int
) -> KernelSvm:
    """Fit and calibrate the SVM, falling back to a constant model if either class has no words."""
    sample = _TrainingSample(tokenize_sentences(texts), is_toxic)
    if not (sample.in_toxic.any() and sample.in_clean.any()):
        return KernelSvm.constant(is_toxic.sum(), (~is_toxic).sum())
    words = sample.vocabulary
    prior_scores = sample.suspicion(kernel)
    is_significant = sample.proven_words()

    margins = prior_scores
    pseudo_labels = is_significant
    negatives = _top_k_indices(
        sample.in_clean, _CLEAN_WORDS_PER_FIT, sample.in_clean > 0
    )
    for _ in range(_N_FITS):
        votes = sample.toxic_votes(margins + prior_scores, pseudo_labels)
        positives = _top_k_indices(
            votes + _sigmoid(margins + prior_scores), len(words), votes > 0
        )
        negatives = np.union1d(
            negatives, sample.worst_clean_words(margins, _CLEAN_WORDS_PER_FIT)
        )
        augmented = _augment_with_insertions(
            words.take(_top_k_indices(votes, n_landmarks // 2, is_significant))
        )

        top_positives = positives[: max(n_landmarks // 2, 1)]
        similarity = kernel.matrix(
            words.take(negatives), _as_landmarks(words.take(top_positives))
        )
        hard_negatives = negatives[
            np.argsort(-(similarity**4 @ np.sqrt(votes[top_positives])), kind="stable")
        ]
        landmark_ids = np.union1d(
            top_positives, hard_negatives[: n_landmarks - len(top_positives)]
        )
        landmarks = _as_landmarks(words.take(landmark_ids))

        examples = pa.concat_arrays(
            [words.take(positives), augmented, words.take(negatives)]
        )
        signed_votes = [
            votes[positives],
            [_VOTES_OF_A_DISGUISE] * len(augmented),
            -sample.in_clean[negatives],
        ]
        coefficients, bias = _fit_margins(
            examples, np.concatenate(signed_votes), landmarks, kernel
        )
        margins = kernel.apply(kernel.fold(landmarks, coefficients), words) + bias
        is_candidate = (margins > -_DOUBT) & (prior_scores > _MIN_SUSPICION_SCORE)
        pseudo_labels = is_significant.copy()
        pseudo_labels[_top_k_indices(margins, n_landmarks, is_candidate)] = True

    max_words = int(np.diff(sample.sentences.text_offsets).max())
    calibration = _fit_logistic(
        _calibration_features(sample.sentences, margins, max_words), is_toxic
    )
    landmark_words = [word.decode(ENCODING) for word in landmarks.to_pylist()]
    return KernelSvm(
        landmark_words, coefficients.tolist(), bias, calibration.tolist(), max_words
    )


class _TrainingSample:
    """Tokenized training texts, with each word's document frequency per class."""

    def __init__(self, sentences: Sentences, is_toxic: np.ndarray) -> None:
        self.sentences = sentences
        self.vocabulary = sentences.vocabulary
        text_ids = np.repeat(np.arange(len(is_toxic)), np.diff(sentences.text_offsets))
        self.in_toxic, self.in_clean = (
            self._count_texts(text_ids[class_mask], sentences.words[class_mask])
            for class_mask in (is_toxic[text_ids], ~is_toxic[text_ids])
        )
        self._sentence_texts = text_ids[sentences.sentence_offsets[:-1]]
        self._from_toxic = is_toxic[self._sentence_texts]

    def suspicion(self, kernel: SubsequenceKernel) -> np.ndarray:
        """Compute prior scores: smoothed toxic-to-clean log ratios of words and subsequences."""
        expected = self.in_clean * self.in_toxic.sum() / self.in_clean.sum()
        observed_table = kernel.fold(self.vocabulary, self.in_toxic)
        expected_table = kernel.fold(self.vocabulary, expected)
        total = kernel.apply(
            np.log((observed_table + 0.5) / (expected_table + 0.5)), self.vocabulary
        )
        subsequence_scores = total / np.maximum(
            kernel.apply(np.ones_like(observed_table), self.vocabulary), 1
        )
        return subsequence_scores + np.log((self.in_toxic + 2) / (expected + 2)) / 2

    def proven_words(self) -> np.ndarray:
        """Return a mask of the words that are significantly overrepresented in toxic texts."""
        expected = (self.in_clean + 1) * max(
            self.in_toxic.sum() / self.in_clean.sum(), 1
        )
        observed = np.maximum(self.in_toxic, expected)
        return observed * np.log(observed / expected) - (observed - expected) > np.log(
            len(observed)
        )

    def toxic_votes(self, scores: np.ndarray, pseudo_labels: np.ndarray) -> np.ndarray:
        """Count, per word, the texts in which it scores highest in a sentence labelled toxic.

        In each toxic text, the highest-scoring sentence is labelled toxic, as is any other sentence
        whose top word is flagged in ``pseudo_labels``.
        """
        text_ids = self._sentence_texts[self._from_toxic]
        top_words = self._worst_words(scores)[self._from_toxic]
        is_toxic = pseudo_labels[top_words]
        is_toxic[
            np.lexsort((-scores[top_words], text_ids))[
                np.diff(text_ids, prepend=-1) != 0
            ]
        ] = True
        return self._count_texts(text_ids[is_toxic], top_words[is_toxic])

    def worst_clean_words(self, margins: np.ndarray, k: int) -> np.ndarray:
        """Mine up to ``k`` hard negatives from the highest-margin word of each clean sentence."""
        top_words = self._worst_words(margins)[~self._from_toxic]
        return _top_k_indices(margins, k, np.bincount(top_words) > 0)

    def _worst_words(self, margins: np.ndarray) -> np.ndarray:
        order = np.argsort(margins, kind="stable")
        ranks = np.argsort(order)[self.sentences.words]
        return order[np.maximum.reduceat(ranks, self.sentences.sentence_offsets[:-1])]

    def _count_texts(self, text_ids: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        pairs = np.sort(text_ids << 32 | word_ids)
        distinct = pairs[np.diff(pairs, prepend=-1) != 0]
        return np.bincount(distinct & 0xFFFFFFFF, minlength=len(self.vocabulary))


def _top_k_indices(values: np.ndarray, k: int, mask: np.ndarray) -> np.ndarray:
    indices = np.flatnonzero(mask)
    return indices[np.argsort(-values[indices], kind="stable")[:k]]


def _as_landmarks(words: pa.Array) -> pa.Array:
    """Truncate long words to keep the model small. Any string is a valid landmark."""
    return encode_words(
        [word.decode(ENCODING)[:_MAX_LANDMARK_LETTERS] for word in words.to_pylist()]
    )


def _augment_with_insertions(words: pa.Array) -> pa.Array:
    """Generate a variant with ``*`` at each interior position to widen the margin around a word."""
    decoded = [word.decode(ENCODING) for word in _as_landmarks(words).to_pylist()]
    return encode_words([f"{w[:i]}*{w[i:]}" for w in decoded for i in range(1, len(w))])


def _fit_margins(
    words: pa.Array, votes: np.ndarray, landmarks: pa.Array, kernel: SubsequenceKernel
) -> tuple[np.ndarray, float]:
    """Minimize the squared hinge loss on Nystroem features. Votes are negative for clean words."""
    basis = kernel.nystroem_basis(landmarks)
    features = np.c_[kernel.matrix(words, landmarks) @ basis, np.ones(len(words))]
    costs = _COST_PER_VOTE * np.minimum(np.abs(votes), _MOST_VOTES)

    def squared_hinge_loss(margins: np.ndarray) -> tuple[np.ndarray, ...]:
        slack = np.maximum(1 - margins, 0)
        return costs * slack**2, -2 * costs * slack, 2 * costs * (slack > 0)

    weights = _minimize(
        features * np.sign(votes)[:, None], squared_hinge_loss, penalty=1.0
    )
    return basis @ weights[:-1], float(weights[-1])


def _fit_logistic(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    def log_loss(margins: np.ndarray) -> tuple[np.ndarray, ...]:
        error_prob = _sigmoid(-margins)
        return np.logaddexp(0, -margins), -error_prob, error_prob * (1 - error_prob)

    return _minimize(
        features * np.where(is_toxic, 1, -1)[:, None], log_loss, _CALIBRATION_PENALTY
    )


def _minimize(
    signed_features: np.ndarray, loss: Callable, penalty: float
) -> np.ndarray:
    """Minimize an L2-regularized loss using the damped Newton method.

    ``loss`` returns its value and its first and second derivatives at each row's margin.
    """

    def objective(w: np.ndarray) -> float:
        return loss(signed_features @ w)[0].sum() + penalty * (w @ w) / 2

    weights = np.zeros(signed_features.shape[1])
    for _ in range(_NEWTON_STEPS):
        _, slopes, curvatures = loss(signed_features @ weights)
        gradient = signed_features.T @ slopes + penalty * weights
        active = (
            signed_features[curvatures > 0]
            * np.sqrt(curvatures[curvatures > 0])[:, None]
        )
        step = np.linalg.solve(
            active.T @ active + penalty * np.eye(len(weights)), gradient
        )
        if step @ gradient < 1e-6:
            break
        while objective(weights - step) > objective(weights):
            step /= 2
        weights -= step
    return weights


def _calibration_features(
    sentences: Sentences, margins: np.ndarray, max_words: int
) -> np.ndarray:
    """Build per-text features: intercept, max word evidence, log total evidence and a length term.

    Length enters only as an interaction with evidence, so all texts without evidence get the same
    low score.
    """
    evidence = np.clip(margins + _DOUBT, 0, 1)[sentences.words]
    offsets = sentences.text_offsets
    max_evidence = np.zeros(len(offsets) - 1)
    sizes = np.diff(offsets)
    max_evidence[sizes > 0] = np.maximum.reduceat(evidence, offsets[:-1][sizes > 0])
    total = sum_rows(evidence**2, offsets)
    length_interaction = max_evidence * np.log1p(sizes.clip(max=max_words))
    return np.c_[np.ones(len(sizes)), max_evidence, np.log1p(total), length_interaction]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + np.tanh(values / 2) / 2
