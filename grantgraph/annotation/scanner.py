"""Executor-side tagging: find the surface forms of a broadcast lexicon in one Arrow batch of texts.

The forms are stored in a trie over token ids. Traversal is vectorized across all tokens in a batch, one
level at a time, so the cost is linear in the length of the texts.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

# Lowercases ASCII letters, maps non-alphanumeric ASCII to spaces, and leaves multibyte characters unchanged.
_FOLD_ASCII = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


class FormScanner:
    """Matches the ``surface_key`` values of a forms table in texts, and attaches the form's row to each match."""

    def __init__(self, forms: pa.Table):
        self.forms = {name: forms[name].combine_chunks() for name in forms.column_names}
        form_tokens = pc.split_pattern(self.forms["surface_key"], " ")
        encoded_tokens = form_tokens.flatten().dictionary_encode()
        self.word_numbers = {
            token: token_id
            for token_id, token in enumerate(encoded_tokens.dictionary.to_pylist())
        }
        self.unknown = len(self.word_numbers)

        # Each trie level holds its (node, token) transitions and the index of the form that each one completes, or -1.
        self.levels = []
        token_ids = encoded_tokens.indices.to_numpy()
        offsets = form_tokens.offsets.to_numpy()
        form_idx = np.arange(len(forms))
        nodes = np.zeros(len(forms), np.int64)
        while len(form_idx):
            token_idx = offsets[form_idx] + len(self.levels)
            transitions, nodes = np.unique(
                self._step(nodes, token_ids[token_idx]), return_inverse=True
            )
            is_terminal = token_idx + 1 == offsets[form_idx + 1]
            terminal_forms = np.full(len(transitions), -1)
            terminal_forms[nodes[is_terminal]] = form_idx[is_terminal]
            self.levels.append((pa.array(transitions), terminal_forms))
            form_idx = form_idx[~is_terminal]
            nodes = nodes[~is_terminal]

    def mentions(self, texts: pa.Array, fields: Sequence[str]) -> pa.Array:
        """Return each text's mentions as structs of ``fields``: any of text, start, end and the forms' columns."""
        padded = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        _, offsets, data = padded.buffers()
        text_starts = np.frombuffer(offsets, np.int32, len(padded) + 1)
        utf8 = np.frombuffer(data, np.uint8, text_starts[-1])
        non_ascii_idx = np.flatnonzero(utf8 > 0x7F)

        starts, ends, token_ids = self._words(utf8, non_ascii_idx)
        text_idx = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, text_starts))
        )
        first, last, form_idx = self._longest_forms(token_ids, text_idx)
        selected = _select_non_overlapping_spans(first, last)
        start, end, form_idx, text_idx = (
            starts[first[selected]],
            ends[last[selected]],
            form_idx[selected],
            text_idx[first[selected]],
        )

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(
                non_ascii_idx[utf8[non_ascii_idx] < 0xC0], byte_offsets
            )

        columns = {
            "text": _slice_strings(data, start, end),
            "start": pa.array(
                to_char_offsets(start) - to_char_offsets(text_starts)[text_idx],
                pa.int32(),
            ),
            "end": pa.array(
                to_char_offsets(end) - to_char_offsets(text_starts)[text_idx],
                pa.int32(),
            ),
        }
        values = [
            columns[name] if name in columns else self.forms[name].take(form_idx)
            for name in fields
        ]
        list_offsets = pa.array(
            np.searchsorted(text_idx, np.arange(len(texts) + 1)), pa.int32()
        )
        return pa.ListArray.from_arrays(
            list_offsets, pa.StructArray.from_arrays(values, list(fields))
        )

    def _step(self, nodes: np.ndarray, token_ids: np.ndarray) -> np.ndarray:
        return nodes.astype(np.int64) * (self.unknown + 1) + token_ids

    def _words(
        self, utf8: np.ndarray, non_ascii_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's start and end byte offsets and its id. ``non_ascii_idx`` indexes the non-ASCII bytes."""
        normalized = np.frombuffer(bytearray(utf8).translate(_FOLD_ASCII), np.uint8)
        characters = np.frombuffer(
            utf8[non_ascii_idx].tobytes().decode().encode("utf-32-le"), "<U1"
        )
        normalized[
            non_ascii_idx[
                ~np.char.isalnum(characters)[np.cumsum(utf8[non_ascii_idx] >= 0xC0) - 1]
            ]
        ] = ord(" ")
        starts, ends = (
            np.flatnonzero(np.diff(normalized != ord(" "), prepend=False))
            .reshape(-1, 2)
            .T.copy()
        )
        encoded_tokens = _slice_strings(
            pa.py_buffer(normalized), starts, ends
        ).dictionary_encode()
        vocab_ids = [
            self.word_numbers.get(token.lower(), self.unknown)
            for token in encoded_tokens.dictionary.to_pylist()
        ]
        return (
            starts,
            ends,
            np.array(vocab_ids, np.int32)[encoded_tokens.indices.to_numpy()],
        )

    def _longest_forms(
        self, token_ids: np.ndarray, text_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first and last token indexes and the form index of the longest match at each start position."""
        lengths = np.zeros(len(token_ids), np.int32)
        form_idx = np.zeros(len(token_ids), np.int32)
        text_idx = np.append(text_idx, -1)
        first = np.flatnonzero(token_ids != self.unknown)
        nodes = np.zeros(len(first), np.int32)
        for depth, (transitions, terminal_forms) in enumerate(self.levels):
            same_text = text_idx[first + depth] == text_idx[first]
            first, nodes = first[same_text], nodes[same_text]
            nodes = (
                pc.index_in(self._step(nodes, token_ids[first + depth]), transitions)
                .fill_null(-1)
                .to_numpy()
            )
            first = first[nodes >= 0]
            nodes = nodes[nodes >= 0]
            is_terminal = terminal_forms[nodes] >= 0
            form_idx[first[is_terminal]], lengths[first[is_terminal]] = (
                terminal_forms[nodes[is_terminal]],
                depth + 1,
            )
        first = np.flatnonzero(lengths)
        return first, first + lengths[first] - 1, form_idx[first]


def get_cached_scanner(broadcast_forms: Broadcast) -> FormScanner:
    """Return the scanner for a broadcast forms table. It is built once per worker and released with the broadcast."""
    if not hasattr(broadcast_forms, "scanner"):
        broadcast_forms.scanner = FormScanner(broadcast_forms.value)
    return broadcast_forms.scanner


def _slice_strings(data: pa.Buffer, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract strings from a buffer. The byte ranges must be ascending and disjoint."""
    offsets = np.zeros(2 * len(starts) + 1, np.int32)
    offsets[1::2], offsets[2::2] = starts, ends
    with_gaps = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), data
    )
    return with_gaps.take(np.arange(1, len(with_gaps), 2))


def _select_non_overlapping_spans(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Greedily select non-overlapping spans from left to right and return their indexes. Spans must be sorted by start."""
    selected, min_start = [], 0
    for index, (start, end) in enumerate(
        zip(first.tolist(), last.tolist(), strict=True)
    ):
        if start >= min_start:
            selected.append(index)
            min_start = end + 1
    return np.array(selected, np.int64)
