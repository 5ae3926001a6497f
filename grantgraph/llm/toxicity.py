"""Toxicity scoring with subsequence-kernel support vector machines (SVMs) trained on labelled sentences.

A sentence's score is the maximum over its parts, and a document's score is the maximum over its sentences, so training
is multiple-instance learning (Andrews et al. 2002). Parts are words and sliding character windows that span spaces,
with one SVM for each kind. The kernel is robust to inserted characters, as in ``doxlt``, and the windows to inserted
spaces, as in ``do lt``. There is no built-in word list.
"""

import operator
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_lowercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantgraph.llm.arrays import iter_bounded_slices, group_max
from grantgraph.llm.sentence_parts import Windows, Words
from grantgraph.llm.shingles import hashed_shingles
from grantgraph.llm.subsequence_svm import SubsequenceKernel, SubsequenceSvm, fit_svm
from grantgraph.operators.ranking import top_rows
from grantgraph.session import ship_module_with_tasks

ship_module_with_tasks(__name__)

Parts = Words | Windows

# Sigmoid steepness: margins of -1 and 1 map to scores of 0.02 and 0.98.
_STEEPNESS = 4.0
# In a toxic text, a sentence is labelled toxic if its evidence reaches this fraction of the text's maximum.
_ATTRIBUTION_RATIO = 0.7
# The maximum evidence expected by chance in a text is about this factor times the log of its number of parts.
_NOISE_FLOOR_FACTOR = 1.25
# Training continues until every clean part with a margin above this is in the training set.
_SAFE_MARGIN = -0.5
# Minimum batch size for the hard negatives (highest-scoring clean parts) added in each training iteration.
_NEW_CLEAN_PARTS = 600
# Misclassification costs, relative to missing a toxic word. A false positive on one part flags every text containing
# it. Windows are more numerous and less precise than words, so their SVM is more conservative.
_CLEAN_COST = 8
_DISGUISE_COST = 0.07
_WINDOW_COST = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """A pair of SVMs: one for words and one for windows of ``window_chars`` characters."""

    for_words: SubsequenceSvm
    for_windows: SubsequenceSvm
    window_chars: int

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity score of each non-null text."""
        max_margins = np.full(len(texts), -np.inf)
        for parts, svm in zip(
            _extract_parts(texts, self.window_chars),
            (self.for_words, self.for_windows),
            strict=True,
        ):
            max_margins = np.maximum(
                max_margins,
                group_max(parts.margins(svm)[parts.entry], parts.text, len(texts)),
            )
        return 0.5 + 0.5 * np.tanh(_STEEPNESS / 2 * max_margins)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 1500,
    max_chars: int = 3_000_000,
    n_landmarks: int = 800,
    seed: int = 0,
    kernel: SubsequenceKernel = SubsequenceKernel(),
    window_chars: int = 18,
) -> ToxicityModel:
    """Train a model on the texts whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    A text may be one sentence or a whole document, whose label is then attributed to its sentences. Training uses a
    seeded sample of whole texts per class: at most ``max_texts`` texts and ``max_chars`` characters in total, with no
    text longer than a twentieth of that. Near-duplicates in the sample count once. Null ids, labels and texts are
    ignored, and an id with conflicting labels is treated as toxic. If either class has no words, the model classifies
    nothing as toxic.

    A phrase can be learned if it is discriminative within ``window_chars`` characters. Phrases are learned from
    ``n_landmarks`` / 2 toxic sentences. Both SVMs are refitted until no unseen clean part of the sample is near the
    decision boundary.
    """
    labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("max(toxic) = 1 AS toxic"))
    )
    labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    order = [F.xxhash64("doc_id", F.lit(seed)), "doc_id"]
    toxic, clean = (
        top_rows(labels.filter(predicate), [], order, max_texts)
        for predicate in ("toxic", "NOT toxic")
    )
    texts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(toxic.union(clean)), "doc_id")
        .distinct()
    )
    cumulative_chars = F.sum(F.length("text")).over(
        Window.partitionBy("toxic").orderBy("rank", "text")
    )
    texts = texts.filter(F.length("text") <= max_chars // 20).withColumn(
        "so_far", cumulative_chars
    )
    sample = (
        texts.filter(f"so_far <= {max_chars}")
        .toArrow()
        .sort_by([("toxic", "ascending"), ("so_far", "ascending")])
    )
    texts = sample["text"].combine_chunks()
    toxic = sample["toxic"].to_numpy()
    return fit_sentences(texts, toxic, kernel, window_chars, n_landmarks, seed)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, where 0.5 or more means toxic. Uses only ``text``, without truncation.

    A sentence's score does not depend on the length of its text. Null texts and those with no letter or digit score 0.
    """

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [model.scores(batch) for batch in iter_bounded_slices(texts)]
            )
        )

    # Mark the UDF nondeterministic so that a downstream filter on the score does not evaluate it twice.
    return docs.withColumn("toxicity", toxicity.asNondeterministic()("text"))


def fit_sentences(
    texts: pa.Array,
    toxic: np.ndarray,
    kernel: SubsequenceKernel,
    window_chars: int,
    n_landmarks: int,
    seed: int,
) -> ToxicityModel:
    """Infer sentence labels for a sample and fit both SVMs to them.

    A toxic text with no evidence above the noise floor is probably mislabelled. Such texts are used only if there are
    no other toxic texts.
    """
    unique_indices = _deduplicate_similar_texts(texts, toxic)
    (words, windows), toxic = (
        _extract_parts(texts.take(unique_indices), window_chars),
        toxic[unique_indices],
    )
    if toxic[words.text].all() or not toxic[words.text].any():
        return ToxicityModel(
            SubsequenceSvm.untrained(kernel),
            SubsequenceSvm.untrained(kernel),
            window_chars,
        )
    word_evidence = words.evidence(toxic)
    window_evidence = windows.evidence(toxic)
    window_mask = _attribute_labels_to_parts(
        windows, toxic, window_evidence, _estimate_noise_floors(windows, toxic)
    )
    # Do not attribute the label to a word when a phrase explains it far better.
    phrase_evidence = group_max(
        window_evidence[windows.entry[window_mask]],
        windows.text[window_mask],
        len(toxic),
    )
    word_mask = _attribute_labels_to_parts(
        words,
        toxic,
        word_evidence,
        np.maximum(_estimate_noise_floors(words, toxic), phrase_evidence / 2),
    )
    if not word_mask.any() and not window_mask.any():
        word_mask = _attribute_labels_to_parts(
            words, toxic, word_evidence, np.zeros(len(toxic))
        )

    trainer = _Trainer(toxic, kernel, n_landmarks, np.random.default_rng(seed))
    svms = trainer.for_words(words, word_evidence, word_mask), trainer.for_windows(
        windows, window_evidence, window_mask
    )
    return ToxicityModel(*svms, window_chars)


class _ToxicExamples(NamedTuple):
    """Positive examples for one fit: ``strings``, false-negative ``costs``, and ``landmarks`` in priority order."""

    strings: list[str]
    costs: np.ndarray
    landmarks: list[str]


@dataclass(frozen=True)
class _Trainer:
    """Fits an SVM to the parts of the sampled texts. ``toxic`` holds each text's label."""

    toxic: np.ndarray
    kernel: SubsequenceKernel
    n_landmarks: int
    random: np.random.Generator

    def for_words(
        self, words: Words, evidence: np.ndarray, toxic_mask: np.ndarray
    ) -> SubsequenceSvm:
        """Fit the word SVM, representing each toxic sentence by its top-scoring word and three misspellings of it."""
        if not toxic_mask.any():
            return SubsequenceSvm.untrained(self.kernel)

        def get_positives(scores: np.ndarray) -> _ToxicExamples:
            top_entries = _select_most_toxic_parts(words, scores, toxic_mask)
            originals, n_sentences = zip(
                *Counter(words.strings(top_entries)).most_common(), strict=True
            )
            costs = np.outer([1, *[_DISGUISE_COST] * 3], np.sqrt(n_sentences)).ravel()
            return _ToxicExamples(
                [*originals, *(self._disguised(word, 0) for word in originals * 3)],
                costs,
                list(originals),
            )

        return self._fit(words, evidence, get_positives)

    def for_windows(
        self, windows: Windows, evidence: np.ndarray, toxic_mask: np.ndarray
    ) -> SubsequenceSvm:
        """Fit the window SVM, representing each toxic sentence by its top-evidence window and obfuscated copies of it.

        Samples ``n_landmarks`` / 2 such windows. Their most frequent n-grams are also used as landmarks, since they
        capture the toxic terms without the surrounding text.
        """
        if not toxic_mask.any():
            return SubsequenceSvm.untrained(self.kernel)
        top_entries = self.random.permutation(
            _select_most_toxic_parts(windows, evidence, toxic_mask)
        )
        originals = windows.strings(np.resize(top_entries, self.n_landmarks // 2))
        obfuscated = [
            self._disguised(window, insert_prob)
            for insert_prob in (0.2, 1, 1)
            for window in originals
        ]
        costs = np.full(len(originals) + len(obfuscated), _WINDOW_COST)
        ngrams = Counter(
            window[i : i + n]
            for window in originals
            for n in self.kernel.lengths
            for i in range(len(window) + 1 - n)
        )
        top_ngrams = [ngram for ngram, _ in ngrams.most_common(self.n_landmarks // 4)]
        return self._fit(
            windows,
            evidence,
            lambda _: _ToxicExamples(
                originals + obfuscated, costs, top_ngrams + originals
            ),
        )

    def _fit(
        self,
        parts: Parts,
        scores: np.ndarray,
        get_positives: Callable[[np.ndarray], _ToxicExamples],
    ) -> SubsequenceSvm:
        """Fit an SVM, mining hard negatives from clean sentences until no unseen one is near the decision boundary."""
        clean_mask = ~self.toxic[parts.text]
        negatives = np.empty(0, np.int64)
        landmarks = []
        svm = None
        while True:
            candidates = np.setdiff1d(
                _select_most_toxic_parts(parts, scores, clean_mask), negatives
            )
            candidates = candidates[
                np.argsort(-scores[candidates], kind="stable")[
                    : max(_NEW_CLEAN_PARTS, len(negatives) // 2)
                ]
            ]
            if svm and (scores[candidates] < _SAFE_MARGIN).all():
                return svm
            negatives = np.append(negatives, candidates)
            positives = get_positives(scores)
            landmarks = [
                *landmarks,
                *parts.strings(candidates[: self.n_landmarks // 8]),
            ][: self.n_landmarks // 2]

            # Add the empty string as a negative so that text unlike anything in the sample is classified as clean.
            weights = np.append(
                np.sqrt(parts.counts(negatives, clean_mask)), positives.costs.sum()
            )
            svm = fit_svm(
                self.kernel,
                parts.framed([*positives.strings, *parts.strings(negatives), ""]),
                np.append(positives.costs, -_CLEAN_COST * weights),
                parts.framed([*landmarks, *positives.landmarks]).unique()[
                    : self.n_landmarks
                ],
            )
            scores = parts.margins(svm)

    def _disguised(self, text: str, insert_prob: float) -> str:
        """Insert a random character after one position, and after each other one with probability ``insert_prob``."""
        insert_mask = self.random.random(len(text)) < insert_prob
        insert_mask[self.random.integers(max(len(text) - 1, 1))] = True
        insertions = np.where(
            insert_mask,
            self.random.choice(list(ascii_lowercase + digits), len(text)),
            "",
        )
        return "".join(map(operator.add, text, insertions))


def _extract_parts(texts: pa.Array, window_chars: int) -> tuple[Words, Windows]:
    words = Words.of(texts)
    return words.up_to(2 * window_chars), Windows.of(words, window_chars)


def _deduplicate_similar_texts(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """Return the index of one text per label and MinHash, so that duplicates do not inflate their words' evidence."""
    min_hashes = [
        shingles[:1].sum()
        for batch in iter_bounded_slices(texts)
        for shingles in hashed_shingles(batch, 5)
    ]
    return np.unique(
        np.array(min_hashes, np.uint64) ^ toxic.astype(np.uint64), return_index=True
    )[1]


def _estimate_noise_floors(parts: Parts, toxic: np.ndarray) -> np.ndarray:
    return _NOISE_FLOOR_FACTOR * np.log(
        np.bincount(parts.text, minlength=len(toxic)).clip(1)
    )


def _attribute_labels_to_parts(
    parts: Parts, toxic: np.ndarray, evidence: np.ndarray, noise_floors: np.ndarray
) -> np.ndarray:
    """Return a mask of the parts in sentences that explain a text's toxic label with evidence above its noise floor."""
    sentence_evidence = group_max(
        evidence[parts.entry], parts.sentence, parts.sentence[-1] + 1
    )
    text_ids = parts.text[
        np.searchsorted(
            parts.sentence,
            np.arange(len(sentence_evidence), dtype=parts.sentence.dtype),
        )
    ]
    is_near_max = (
        sentence_evidence
        >= _ATTRIBUTION_RATIO
        * group_max(sentence_evidence, text_ids, len(toxic))[text_ids]
    )
    return (
        toxic[text_ids] & is_near_max & (sentence_evidence > noise_floors[text_ids])
    )[parts.sentence]


def _select_most_toxic_parts(
    parts: Parts, scores: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring entry per sentence among the parts selected by ``mask``."""
    entry = parts.entry[mask]
    sentence = parts.sentence[mask]
    is_max = (
        scores[entry] == group_max(scores[entry], sentence, sentence[-1] + 1)[sentence]
    )
    return entry[is_max][np.diff(sentence[is_max], prepend=-1) > 0]
