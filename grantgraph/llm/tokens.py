"""Encode text with a ``tokenizers`` definition or SentencePiece model, caching token ids per word within a task."""

import json
import re
from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders
from tokenizers.pre_tokenizers import ByteLevel

from grantgraph.llm.arrays import (
    iter_bounded_ranges,
    byte_lengths,
    split_bytes,
    flatten_bytes,
    lengths_to_offsets,
    run_indices,
)
from grantgraph.session import ship_module_with_tasks

ship_module_with_tasks(__name__)

ID = np.dtype("<u4")

# A task clears its word cache once it holds more than this many token ids.
_REMEMBERED_IDS = 2_000_000
_BYTES_PER_CALL = 64 * 1024
# Per-string overhead costs as much as tokenizing a word, so concatenate up to this many uncached words per string.
_JOINED_WORDS = 100
# A byte-level vocabulary maps non-printable bytes, in order, to code points starting at U+0100.
_CODE_POINT_TO_BYTE = dict(
    enumerate(
        (
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        ),
        0x100,
    )
)


def splits_at_spaces(definition: str) -> bool:
    """Return whether a tokenizer encodes each word independently, as plain byte-level BPE does."""
    spec = json.loads(definition)
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model = spec["model"]
    return (
        pre_tokenizer.get("type")
        == (spec.get("decoder") or {}).get("type")
        == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or spec.get("normalizer"))
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            token["lstrip"] or token["rstrip"] for token in spec["added_tokens"]
        )
        and not any(
            re.search(r"[\s.,]", token["content"]) for token in spec["added_tokens"]
        )
    )


class WordwiseEncoder(ABC):
    """Base encoder that splits text at the tokenizer's own word boundaries and caches each word's token ids."""

    def __init__(self) -> None:
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text. Nulls produce no tokens."""
        data, offsets = flatten_bytes(texts.fill_null(""))
        if not len(data):
            return np.empty(0, ID), np.zeros(len(texts), np.int64)
        is_boundary = self._safe_cuts(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        words = split_bytes(data, boundaries).dictionary_encode()
        cache_indices = self._entries(words.dictionary)[words.indices.to_numpy()]
        lengths = self._lengths[cache_indices]
        ids = self._ids[
            run_indices(lengths_to_offsets(self._lengths)[cache_indices], lengths)
        ]
        return ids, np.diff(
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, offsets)]
        )

    @abstractmethod
    def spellings(self) -> pa.Array:
        """Return the byte sequence for each token id."""

    @abstractmethod
    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the byte offsets where splitting is guaranteed not to change the token ids."""

    @abstractmethod
    def _tokenize_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each word."""

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, tokenizing and caching any misses."""
        if len(self._ids) > _REMEMBERED_IDS:
            self._forget()
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[pc.index_in(self._words, words).fill_null(-1).to_numpy()] = (
            np.arange(len(self._words))
        )
        cache_indices = cache_indices[:-1]
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )

        ids, lengths = self._tokenize_words(uncached_words)
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids, self._lengths = np.append(self._ids, ids), np.append(
            self._lengths, lengths
        )
        return cache_indices

    def _forget(self) -> None:
        self._words, self._ids, self._lengths = (
            pa.array([], pa.large_string()),
            np.empty(0, ID),
            np.empty(0, np.int64),
        )


class Encoder(WordwiseEncoder):
    """Encoder matching a ``tokenizers`` definition on whole texts, without added tokens, truncation or padding.

    With ``plain_specials``, special token strings in the input are encoded as ordinary text.
    """

    def __init__(
        self, definition: str, by_word: bool, plain_specials: bool = False
    ) -> None:
        super().__init__()
        self._tokenizer = Tokenizer.from_str(definition)
        self._by_word = by_word
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = plain_specials
        self._token_bytes = byte_lengths(self.spellings()) if by_word else None

    def spellings(self) -> pa.Array:
        """Return the byte sequence for each token id in a byte-level vocabulary."""
        if not isinstance(self._tokenizer.decoder, decoders.ByteLevel):
            raise ValueError(
                "Only the entries of a byte-level vocabulary stand for bytes"
            )
        vocab = self._tokenizer.get_vocab(with_added_tokens=False)
        id_to_bytes = {
            idx: token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
            for token, idx in vocab.items()
        }
        id_to_bytes |= {
            idx: token.content.encode()
            for idx, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        return pa.array(
            [id_to_bytes.get(idx, b"") for idx in range(max(id_to_bytes) + 1)],
            pa.large_binary(),
        )

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        return _word_ends(data) if self._by_word else np.zeros(len(data) + 1, bool)

    def _tokenize_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words concatenated at safe boundaries, then recover per-word token counts from byte offsets."""
        if not self._by_word:
            return _tokenize_in_batches(self._tokenize, words)
        data, offsets = flatten_bytes(words)
        must_split = ~_word_ends(data)[offsets]
        must_split[::_JOINED_WORDS] = True
        ids, _ = _tokenize_in_batches(
            self._tokenize, split_bytes(data, offsets[must_split])
        )
        return ids, np.diff(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _tokenize(self, strings: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]


class SentencePieceEncoder(WordwiseEncoder):
    """Encoder for a SentencePiece model. Input texts must already include the leading space that the model prepends."""

    def __init__(self, model: bytes) -> None:
        super().__init__()
        self._processor = SentencePieceProcessor(model_proto=model)
        self._by_word = not any(
            b" " in piece.lstrip(b" ") for piece in self.spellings().to_pylist()
        )

    def spellings(self) -> pa.Array:
        def id_to_bytes(idx: int) -> bytes:
            piece = self._processor.id_to_piece(idx)
            return (
                bytes.fromhex(piece[3:5])
                if self._processor.is_byte(idx)
                else piece.replace("\u2581", " ").encode()
            )

        return pa.array(
            map(id_to_bytes, range(len(self._processor))), pa.large_binary()
        )

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Mark a boundary before each single space, unless any vocabulary piece spans multiple words."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_space = data == ord(" ")
        is_boundary[1:-2] = (
            self._by_word & is_space[1:-1] & ~is_space[:-2] & ~is_space[2:]
        )
        return is_boundary

    def _tokenize_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _tokenize_in_batches(
            partial(self._processor.encode, num_threads=1),
            pc.utf8_slice_codeunits(words, 1),
        )


def encoder_factory(tokenizer_file: str) -> Callable[[], WordwiseEncoder]:
    """Return an encoder factory for a ``.json`` definition or a SentencePiece model.

    The file is read eagerly, so tasks do not need access to it. Special token strings are encoded as ordinary text.
    """
    content = Path(tokenizer_file).read_bytes()
    if tokenizer_file.endswith(".json"):
        return partial(
            Encoder,
            content.decode(),
            splits_at_spaces(content.decode()),
            plain_specials=True,
        )
    return partial(SentencePieceEncoder, content)


def _tokenize_in_batches(
    tokenize: Callable[[list[str]], list[list[int]]], strings: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    ids, lengths = [], []
    for rows in iter_bounded_ranges(byte_lengths(strings), _BYTES_PER_CALL):
        batch_ids = tokenize(strings[rows].to_pylist())
        ids.append(np.fromiter(chain.from_iterable(batch_ids), ID))
        lengths.append(np.fromiter(map(len, batch_ids), np.int64))
    return np.concatenate(ids), np.concatenate(lengths)


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where a word is guaranteed to end.

    Matches a space or line feed after printable ASCII or U+00C0 to U+07FF, and a period or comma after a-z.
    """
    is_end = np.zeros(len(data) + 1, bool)
    previous = data[1:-1]
    current = data[2:]
    after_word = ((previous > 0x20) & (previous < 0x7F)) | (
        (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    )
    is_end[2:-1] = after_word & ((current == ord(" ")) | (current == ord("\n")))
    is_end[2:-1] |= (
        (previous >= ord("a"))
        & (previous <= ord("z"))
        & ((current == ord(".")) | (current == ord(",")))
    )
    return is_end
