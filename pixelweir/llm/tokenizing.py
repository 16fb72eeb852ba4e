"""Encode a column of texts with the ``tokenizers`` library inside a Spark task."""

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pixelweir.codecs.vectors import get_data_buffer
from pixelweir.llm import words

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

# BPE options under which a word is not simply a fixed concatenation of its tokens.
_CONTEXT_OPTIONS = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")

MAX_REMEMBERED = 2**20
_PIECE_BATCH_SIZE = 4096


class Encoder:
    """Encodes whole texts to token ids, without adding special tokens."""

    def __init__(self, definition: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        encodings = self.tokenizer.encode_batch_fast(
            words.to_python_strings(texts), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))


class PiecewiseEncoder(Encoder):
    """Produces the same ids as ``Encoder`` for byte-level tokenizers, caching them per word.

    A byte-level tokenizer never merges across the start of a space that precedes a visible
    character, or the start of a line feed that follows one. Texts are split at those boundaries,
    and each piece's ids are kept in a bounded cache. Most words recur, so this is several times
    faster.
    """

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        added_tokens = self.tokenizer.get_added_tokens_decoder()
        added_bytes = {
            token_id: token.content.encode() for token_id, token in added_tokens.items()
        }
        id_to_token = {
            token_id: token for token, token_id in self.tokenizer.get_vocab().items()
        } | added_bytes
        self._token_bytes = np.zeros(max(id_to_token) + 1, np.int64)
        self._token_bytes[list(id_to_token)] = [
            len(token) for token in id_to_token.values()
        ]
        self._starts_word = np.arange(256) > ord(" ")
        self._starts_word[
            [*_UNICODE_SPACE_LEAD_BYTES, *(token[0] for token in added_bytes.values())]
        ] = False
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    @staticmethod
    def suits(definition: str) -> bool:
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        added_tokens_supported = all(
            token["content"].split() == [token["content"]]
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
        return (
            added_tokens_supported
            and config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and model.get("type") == "BPE"
            and not any(map(model.get, _CONTEXT_OPTIONS))
            and sum(len(token) == 1 for token in model["vocab"]) == 256
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        texts = pa.array(words.to_python_strings(texts), pa.string())
        content = get_data_buffer(texts)
        text_offsets = np.cumsum([0, *pc.binary_length(texts).to_numpy()])
        piece_offsets = self._cuts(
            np.frombuffer(content, np.uint8), text_offsets
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(piece_offsets), content]
        pieces = pa.Array.from_buffers(pa.binary(), len(piece_offsets) - 1, buffers)
        dict_encoded = pieces.dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(piece_offsets, text_offsets)), ids.values
        )

    def _recall(self, unique_pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each unique piece, encoding any cache misses.

        The hash table is built on the small set of input pieces and probed with the larger cache.
        """
        input_indices = (
            pc.index_in(self._pieces, unique_pieces)
            .fill_null(len(unique_pieces))
            .to_numpy()
        )
        cache_indices = np.full(len(unique_pieces) + 1, -1)
        cache_indices[input_indices] = np.arange(len(input_indices))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(input_indices) + np.arange(len(misses))

        new_pieces = unique_pieces.take(misses)
        batches = (
            new_pieces[i : i + _PIECE_BATCH_SIZE]
            for i in range(0, len(new_pieces), _PIECE_BATCH_SIZE)
        )
        ids = pa.concat_arrays([self._ids, *map(self._encode_each, batches)])
        if len(input_indices) < MAX_REMEMBERED:
            self._pieces, self._ids = pa.concat_arrays([self._pieces, new_pieces]), ids
        return ids.take(cache_indices[:-1])

    def _cuts(self, content: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(content) + 1, bool)
        spaces = np.flatnonzero(content[:-1] == ord(" "))
        is_boundary[spaces] = self._starts_word[content[spaces + 1]]
        line_ends = np.flatnonzero(content[1:] == ord("\n"))
        is_boundary[line_ends + 1] = (content[line_ends] > ord(" ")) & (
            content[line_ends] <= ord("~")
        )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_each(self, pieces: pa.Array) -> pa.ListArray:
        """Encode all pieces in one call, then split the ids per piece using token byte lengths."""
        (encoding,) = self.tokenizer.encode_batch_fast(
            [pieces.cast(pa.string()).to_pylist()],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = np.array(encoding.ids, np.uint32)
        byte_ends = np.cumsum(pc.binary_length(pieces).to_numpy())
        token_ends = np.searchsorted(np.cumsum(self._token_bytes[ids]), byte_ends) + 1
        return pa.ListArray.from_arrays(np.concatenate([[0], token_ends]), ids)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return a per-process encoder, so that later tasks can reuse its cache."""
    return (PiecewiseEncoder if PiecewiseEncoder.suits(definition) else Encoder)(
        definition
    )
