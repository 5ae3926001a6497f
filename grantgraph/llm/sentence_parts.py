"""Two representations of a sentence for a string kernel: words, and sliding windows that span word boundaries.

Words carry boundary markers, which distinguish an insult from a longer, harmless word. Windows capture phrases, and
insults that are split by spaces or embedded in a longer string. Both ignore case and punctuation.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from grantgraph.llm.arrays import (
    flatten_code_points,
    split_bytes,
    flatten_bytes,
    flatten_words,
    group_max,
    lengths_to_offsets,
    run_indices,
)
from grantgraph.llm.subsequence_svm import (
    FEATURE_BITS,
    SubsequenceKernel,
    SubsequenceSvm,
    hash_ngrams,
)
from grantgraph.session import ship_module_with_tasks

ship_module_with_tasks(__name__)

# Character n-gram lengths used to attribute a text's label to its sentences.
_WORD_RUNS, _WINDOW_RUNS = (4, 5), (5, 9)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts in order, each with its ``vocabulary`` entry, ``text`` and ``sentence`` index."""

    vocabulary: pa.Array
    entry: np.ndarray
    text: np.ndarray
    sentence: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize and normalize non-null texts. Spaced letters, as in ``d o l t``, are merged into one word."""
        tokens, text_ids = flatten_words(texts)
        data, offsets = flatten_bytes(tokens)
        is_single_char = pc.utf8_length(tokens).to_numpy() <= 1 + np.isin(
            data[offsets[1:] - 1], list(b".,!?")
        )
        ends_sentence = np.isin(data[offsets[1:] - 1], list(b".!?")) | (
            np.diff(text_ids, append=-1) != 0
        )
        ends_word = ends_sentence | ~(is_single_char & np.roll(is_single_char, -1))
        raw_words = split_bytes(
            data, np.append(0, offsets[1:][ends_word])
        ).dictionary_encode()
        sentence_ids = (np.cumsum(ends_sentence, dtype=np.int32) - ends_sentence)[
            ends_word
        ]

        normalized = pc.replace_substring_regex(
            pc.utf8_lower(raw_words.dictionary), r"[^\pL\pN]+", ""
        ).dictionary_encode()
        entries = normalized.indices.to_numpy()[raw_words.indices.to_numpy()]
        is_nonempty = (pc.binary_length(normalized.dictionary).to_numpy() > 0)[entries]
        return cls(
            normalized.dictionary,
            entries[is_nonempty],
            text_ids[ends_word][is_nonempty].astype(np.int32),
            sentence_ids[is_nonempty],
        )

    def up_to(self, max_chars: int) -> "Words":
        """Replace tokens longer than ``max_chars`` with the empty string. These non-words are left to ``Windows``."""
        is_word = pc.less_equal(pc.utf8_length(self.vocabulary), max_chars)
        return replace(self, vocabulary=pc.if_else(is_word, self.vocabulary, ""))

    def strings(self, entries: np.ndarray) -> list[str]:
        """Return the words for the given entries."""
        return self.vocabulary.take(entries).to_pylist()

    def counts(self, entries: np.ndarray, selected: np.ndarray) -> np.ndarray:
        """Count the occurrences of each given entry among the ``selected`` words."""
        return np.bincount(self.entry[selected])[entries]

    def framed(self, strings: list[str]) -> pa.Array:
        """Prepare words for the kernel by adding markers that anchor subsequences to word boundaries."""
        return _add_boundary_markers(pa.array(strings, pa.string()))

    def margins(self, svm: SubsequenceSvm) -> np.ndarray:
        """Return the SVM margin of each entry."""
        return svm.margins(_add_boundary_markers(self.vocabulary))

    def evidence(self, is_toxic: np.ndarray) -> np.ndarray:
        """Score each entry by its n-gram that most strongly indicates a toxic text.

        A text is weighted higher if several of its words contain the n-gram, as happens with the stem of an insult.
        """
        entry_ids, ngram_hashes, _ = SubsequenceKernel(_WORD_RUNS, 0).features(
            _add_boundary_markers(self.vocabulary)
        )
        n_ngrams = np.bincount(entry_ids, minlength=len(self.vocabulary))
        ngrams_by_entry = ngram_hashes[np.argsort(entry_ids, kind="stable")]
        ngram_offsets = lengths_to_offsets(n_ngrams)
        doc_freqs = np.zeros((2, 1 << FEATURE_BITS), np.float32)
        entries_by_text = map(
            np.unique, _split_by_text(self.entry, self.text, is_toxic)
        )
        for label, entries in zip(is_toxic.astype(int), entries_by_text, strict=True):
            ngrams, n_words = np.unique(
                ngrams_by_entry[run_indices(ngram_offsets[entries], n_ngrams[entries])],
                return_counts=True,
            )
            doc_freqs[label, ngrams] += 1 + 2 * np.log(n_words)
        return np.maximum(
            group_max(
                _weighted_log_likelihood_ratio(doc_freqs, is_toxic.mean())[
                    ngram_hashes
                ],
                entry_ids,
                len(self.vocabulary),
            ),
            0,
        )


@dataclass(frozen=True)
class Windows:
    """Sliding windows of ``width`` characters, one centred on each character, with ``text`` and ``sentence`` indices.

    ``points`` holds the sentences' code points with spaces removed and half a window of blank padding around each
    sentence. A window's ``entry`` is its start offset in ``points``.
    """

    points: np.ndarray
    width: int
    entry: np.ndarray
    text: np.ndarray
    sentence: np.ndarray

    @classmethod
    def of(cls, words: Words, width: int) -> "Windows":
        """Build the sliding windows over all words."""
        lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.entry]
        sentence_ids = np.repeat(words.sentence, lengths)
        starts = np.arange(len(sentence_ids), dtype=np.int32) + sentence_ids * (
            width // 2
        )
        code_points = np.full(starts.max(initial=0) + width, ord(" "), "<u4")
        code_points[starts + width // 2] = flatten_code_points(
            words.vocabulary.take(words.entry)
        )
        return cls(
            code_points, width, starts, np.repeat(words.text, lengths), sentence_ids
        )

    def strings(self, entries: np.ndarray) -> list[str]:
        """Return the window strings for the given entries."""
        return [
            self.points[start : start + self.width].tobytes().decode("utf-32-le")
            for start in entries
        ]

    def counts(self, entries: np.ndarray, selected: np.ndarray) -> np.ndarray:
        """Count each given entry among the ``selected`` windows. This is always 1, as entries are unique offsets."""
        return np.ones(len(entries))

    def framed(self, strings: list[str]) -> pa.Array:
        """Prepare strings for the kernel by cropping each to its central window."""
        return pa.array(
            [
                string[max(len(string) - self.width, 0) // 2 :][: self.width]
                for string in strings
            ],
            pa.string(),
        )

    def margins(self, svm: SubsequenceSvm) -> np.ndarray:
        """Return the SVM margin of each entry."""
        return svm.sliding_margins(self.points, self.width)

    def evidence(self, is_toxic: np.ndarray) -> np.ndarray:
        """Score each entry by its central n-gram that most strongly indicates a toxic text."""
        scores = np.zeros(len(self.points) - self.width + 1, np.float32)
        for length in (min(length, self.width) for length in _WINDOW_RUNS):
            ngram_hashes = hash_ngrams(
                self.points[self.width // 2 - length // 2 :], length
            )
            doc_freqs = np.zeros((2, 1 << FEATURE_BITS), np.float32)
            for label, ngrams in zip(
                is_toxic.astype(int),
                _split_by_text(ngram_hashes[self.entry], self.text, is_toxic),
                strict=True,
            ):
                doc_freqs[label, ngrams] += 1
            np.maximum(
                scores,
                _weighted_log_likelihood_ratio(doc_freqs, is_toxic.mean())[
                    ngram_hashes[: len(scores)]
                ],
                out=scores,
            )
        return scores


def _add_boundary_markers(words: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise("^", words.cast(pa.string()), "$", "")


def _split_by_text(
    values: np.ndarray, text_ids: np.ndarray, is_toxic: np.ndarray
) -> list[np.ndarray]:
    return np.split(values, np.searchsorted(text_ids, np.arange(1, len(is_toxic))))


def _weighted_log_likelihood_ratio(
    doc_freqs: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the log-likelihood ratio of each n-gram's toxic rate against ``base_rate``, weighted by its toxic rate."""
    toxic_ngrams = np.flatnonzero(doc_freqs[1])
    scores = np.zeros(doc_freqs.shape[1], np.float32)
    n_clean, n_toxic = doc_freqs[:, toxic_ngrams].astype(np.float64)
    toxic_rate = np.clip(n_toxic / (n_clean + n_toxic), base_rate, 1 - 1e-9)
    scores[toxic_ngrams] = toxic_rate * (
        n_toxic * np.log(toxic_rate / base_rate)
        + n_clean * np.log((1 - toxic_rate) / (1 - base_rate))
    )
    return scores
