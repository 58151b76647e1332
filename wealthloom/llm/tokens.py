"""Encode texts to token ids with a pretrained vocabulary for the ``tokenizers`` library.

A tokenizer spends nearly all its time on words it has already seen. A byte-level BPE never merges
across certain boundaries, so texts are split there and each distinct chunk is encoded once per
task and cached. The ids are identical to those from encoding the whole text.
"""

import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from wealthloom.llm.arrays import lengths_to_offsets
from wealthloom.llm.texts import to_flat_bytes, from_flat_bytes, iter_slices

FOLDER_VARIABLE = "TOKENIZER_DIR"

_MEMORY_BYTES = 32 * 2**20
_ENCODED_BYTES_AT_ONCE = 2**16
_IDS = pa.large_list(pa.uint32())


def _byte_class(pattern: bytes) -> np.ndarray:
    return np.array(
        [re.match(pattern, bytes([byte])) is not None for byte in range(256)]
    )


_BLANK = _byte_class(rb"[ \t\r\n]")
_LETTER_OR_DIGIT = _byte_class(rb"[0-9A-Za-z]")
_PUNCTUATION = _byte_class(rb"[.,;:!?]")
# Excludes the lead bytes of Unicode whitespace and the bracket that opens a special token.
_STARTS_A_WORD = _byte_class(rb"[^\x00-\x20\xC2\xE1-\xE3<]")
_PLAIN_SPECIAL_TOKEN = re.compile(r"<[\w|/]+>", re.ASCII)


def read_vocabulary(name: str, directory: str | None = None) -> str:
    """Read a tokenizer's JSON file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ[FOLDER_VARIABLE], name).read_text(
        encoding="utf-8"
    )


class Encoder:
    """A per-task tokenizer with a size-bounded cache of encoded chunks."""

    def __init__(self, vocabulary: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _bytes_per_token(self._tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the texts' concatenated token ids and their offsets. A null text has no tokens."""
        data, offsets = to_flat_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._token_bytes is not None:
            is_boundary[:-1] = _safe_split_mask(data, offsets)
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        ids = self._ids_of(from_flat_bytes(data, chunk_offsets))
        id_offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        return (
            ids.flatten().to_numpy(),
            id_offsets[np.searchsorted(chunk_offsets, offsets)],
        )

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        if self._chunks.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._forget()
        num_cached = len(self._chunks)
        dict_array = pa.concat_arrays([self._chunks, chunks]).dictionary_encode()
        self._chunks = dict_array.dictionary
        uncached = self._chunks[num_cached:]
        new_ids = (
            self._encode_anew(uncached[rows])
            for rows in iter_slices(uncached, _ENCODED_BYTES_AT_ONCE)
        )
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(dict_array.indices[num_cached:])

    def _encode_anew(self, chunks: pa.Array) -> pa.Array:
        """Encode uncached chunks.

        To reduce per-call overhead, chunks that start a word are concatenated for encoding, and
        their ids are split again afterwards.
        """
        if self._token_bytes is None:
            return self._encode_each(chunks)
        data, offsets = to_flat_bytes(chunks)
        inner_offsets = offsets[1:-1]
        starts_word = (data[inner_offsets] == ord(" ")) & _STARTS_A_WORD[
            data.take(inner_offsets + 1, mode="clip")
        ]
        split_offsets = inner_offsets[~starts_word | (np.diff(offsets)[1:] == 1)]
        ids = self._encode_each(
            from_flat_bytes(data, np.r_[0, split_offsets, len(data)])
        ).flatten()
        token_offsets = lengths_to_offsets(self._token_bytes[ids.to_numpy()])
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_offsets, offsets), ids
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        strings = texts.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], _IDS)

    def _forget(self) -> None:
        self._chunks, self._ids = pa.array([], pa.large_binary()), pa.array([], _IDS)


def _bytes_per_token(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length, indexed by id, for a plain byte-level BPE.

    Returns None for any other tokenizer, in which case texts are encoded without splitting.
    """
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    model = tokenizer.model
    vocab = tokenizer.get_vocab()
    is_plain_bpe = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(_PLAIN_SPECIAL_TOKEN.fullmatch(token.content) for token in added_tokens)
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and isinstance(model, BPE)
        and not (
            model.continuing_subword_prefix or model.end_of_word_suffix or model.dropout
        )
        and all(byte in vocab for byte in ByteLevel.alphabet())
    )
    return (
        np.bincount(list(vocab.values()), list(map(len, vocab))).astype(int)
        if is_plain_bpe
        else None
    )


def _safe_split_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the byte positions where splitting cannot change the tokenization.

    It is safe to split at the last whitespace byte before a word, after that byte unless it is a
    space, and at punctuation that follows a letter or digit.
    """
    starts_word = np.append(_STARTS_A_WORD.take(data), False)
    starts_word[offsets] = False
    can_split = _BLANK.take(data) & starts_word[1:]
    after_line_break = can_split[:-1] & (data[:-1] != ord(" "))
    can_split[1:] |= after_line_break | (
        _LETTER_OR_DIGIT.take(data[:-1]) & _PUNCTUATION.take(data[1:])
    )
    return can_split
