"""Tokenize text with the ``tokenizers`` library, caching token ids to avoid re-encoding repeated words.

A plain byte-level BPE tokenizer never merges across a space that is followed by a non-whitespace character.
Texts are split at those boundaries and at added tokens, and each distinct piece is encoded once and cached. The ids
are identical to those from encoding the full text. All other tokenizer types encode texts without splitting.
"""

import json
import re
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from daybrief.llm.batches import lengths_to_offsets

# Per-worker cache limits: number of pieces, and maximum size of a cached piece in bytes.
REMEMBERED_PIECES = 800_000
_REMEMBERED_BYTES = 48
# Maximum number of uncached pieces concatenated into one tokenizer call.
_JOINED_PIECES = 256
# UTF-8 leading bytes of all Unicode whitespace characters.
_WHITE_SPACE_LEADS = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"


class Encoder:
    """Encodes texts as packed little-endian token ids: uint16 if the vocabulary fits, otherwise uint32."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        self.id_count = max(vocabulary.values()) + 1
        self.id_type = np.dtype("<u2" if self.id_count <= 1 << 16 else "<u4")

        self._can_cut = _is_plain_byte_level(json.loads(definition))
        added = self.tokenizer.get_added_tokens_decoder()
        self._added = {
            added[token_id].content.encode(): np.array(token_id, self.id_type).tobytes()
            for token_id in added
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._at_added = re.compile(b"(%b)" % b"|".join(map(re.escape, longest_first)))
        # In a byte-level vocabulary, each character of a token represents one byte of text.
        self._token_bytes = np.zeros(self.id_count, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return each text's packed ids without adding special tokens. Invalid UTF-8 is replaced with U+FFFD."""
        texts = [text.decode(errors="replace").encode() for text in texts]
        if not self._can_cut:
            return [self._ids([text]).tobytes() for text in texts]
        split_texts = [
            self._at_added.split(text) if self._added else [text] for text in texts
        ]
        ids_by_part = {b"": b"", **self._added}
        plain_parts = [
            part for parts in split_texts for part in parts if part not in ids_by_part
        ]
        ids_by_part.update(
            zip(plain_parts, self._encode_by_piece(plain_parts), strict=True)
        )
        return [b"".join(map(ids_by_part.get, parts)) for parts in split_texts]

    def _encode_by_piece(self, texts: list[bytes]) -> list[bytes]:
        pieces = _split_into_pieces(texts)
        dict_array = pieces.values.dictionary_encode()
        distinct_pieces = dict_array.dictionary.to_numpy(zero_copy_only=False)
        ids = list(map(self._remembered.get, distinct_pieces))
        cache_misses = [index for index, cached in enumerate(ids) if cached is None]
        for index, encoded in zip(
            cache_misses,
            self._encode_new(distinct_pieces[cache_misses].tolist()),
            strict=True,
        ):
            ids[index] = encoded
        ids_by_text = pa.LargeListArray.from_arrays(
            pieces.offsets, pa.array(ids, pa.binary()).take(dict_array.indices)
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()

    def _encode_new(self, pieces: list[bytes]) -> list[bytes]:
        """Encode and cache new pieces, concatenating them at safe boundaries and splitting the ids by byte length."""
        starts = [
            i
            for i, piece in enumerate(pieces)
            if i % _JOINED_PIECES == 0 or not _starts_at_split_boundary(piece)
        ]
        ids = self._ids(
            [
                b"".join(pieces[start:end])
                for start, end in pairwise([*starts, len(pieces)])
            ]
        )
        bounds = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]),
            lengths_to_offsets(list(map(len, pieces))),
        )
        packed = ids.tobytes()
        encoded = [
            packed[start:end]
            for start, end in pairwise((bounds * ids.itemsize).tolist())
        ]

        # Frequent pieces tend to be cached early, so evict the newest entries first (LIFO).
        if len(self._remembered) > REMEMBERED_PIECES:
            while len(self._remembered) > REMEMBERED_PIECES * 3 // 4:
                self._remembered.popitem()
        self._remembered.update(
            pair
            for pair in zip(pieces, encoded, strict=True)
            if len(pair[0]) <= _REMEMBERED_BYTES
        )
        return encoded

    def _ids(self, texts: list[bytes]) -> np.ndarray:
        """Encode texts one at a time, since an encoding is 50x the text size and a task should use only one core."""
        encodings = (
            self.tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)
            for text in texts
        )
        return np.fromiter(
            chain.from_iterable(encoding.ids for (encoding,) in encodings), self.id_type
        )


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return the process-wide encoder, so that all tasks in the process share its cache."""
    return Encoder(definition)


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added = definition["added_tokens"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and "merges" in model
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        # Added tokens must match in one pass regardless of context, and never be formed by concatenating two pieces.
        and len({token["normalized"] for token in added}) <= 1
        and not any(
            token[option]
            for token in added
            for option in ("single_word", "lstrip", "rstrip")
        )
        and not any(" " in token["content"] for token in added)
    )


def _split_into_pieces(texts: list[bytes]) -> pa.LargeListArray:
    """Split each text into pieces that can be encoded independently. Texts must be non-empty."""
    buffer = b"".join(texts)
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    content = np.frombuffer(buffer, np.uint8)
    spaces = np.flatnonzero(content[:-1] == ord(" "))
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[spaces] = ~np.isin(content[spaces + 1], list(_WHITE_SPACE_LEADS))
    is_boundary[text_offsets[1:] - 1] = False
    is_boundary[text_offsets] = True
    bounds = np.flatnonzero(is_boundary)
    pieces = pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(buffer)],
    )
    return pa.LargeListArray.from_arrays(np.searchsorted(bounds, text_offsets), pieces)


def _starts_at_split_boundary(piece: bytes) -> bool:
    return (
        len(piece) > 1 and piece[0] == ord(" ") and piece[1] not in _WHITE_SPACE_LEADS
    )
