"""Split texts into chunks so that each distinct chunk is tokenized only once."""

import os
import re
import string
from array import array
from collections.abc import Callable, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from starloom.errors import SettingError
from starloom.llm.arrays import expand_ranges, get_lengths, lengths_to_offsets

UNKNOWN, SPACE, BREAK, LETTER, SIGN, VISIBLE = range(6)

# Encoding uses about 20x the text size in memory, so tasks encode this many bytes at a time.
ENCODE_BATCH_BYTES = 2**20

# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# With 16-bit ids the cache takes 60 MB. Longer chunks are rare and are re-encoded each time.
_CACHE_SLOTS = 1_250_000
_CACHED_BYTES = 22
_CACHED_IDS = 12

# Latin letters after an optional space form one pre-token in byte-level BPE, which maps printable
# bytes to themselves and all other bytes to characters starting at U+0100.
_LATIN_WORD = re.compile(rb" ?(?:[A-Za-z]++|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])++")
_UNPRINTABLE = [
    code for code in range(256) if code <= 32 or not chr(code).isprintable()
]
_BYTE_TO_UNICODE = [
    256 + _UNPRINTABLE.index(c) if c in _UNPRINTABLE else c for c in range(256)
]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise SettingError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def build_byte_class_table(beyond_ascii: int) -> bytearray:
    """Build a table mapping each byte to its class. Digits are classified as ``SIGN``."""
    class_table = bytearray([UNKNOWN] * 128 + [beyond_ascii] * 128)
    characters_by_class = {
        SPACE: " ",
        BREAK: "\t\n\v\f\r",
        LETTER: string.ascii_letters,
        SIGN: string.punctuation + string.digits,
    }
    for byte_class, characters in characters_by_class.items():
        for character in characters:
            class_table[ord(character)] = byte_class
    return class_table


class ChunkedTexts(NamedTuple):
    """Dictionary-encoded chunks: ``places`` indexes ``distinct``, and ``bounds`` delimits the texts."""

    distinct: list[bytes]
    places: np.ndarray
    bounds: np.ndarray

    def per_text(self, chunk_values: np.ndarray) -> np.ndarray:
        """Return the sum for each text, given one value per distinct chunk."""
        return np.diff(lengths_to_offsets(chunk_values[self.places])[self.bounds])


def split_texts(
    texts: list[bytes],
    class_table: bytearray,
    is_chunk_start: Callable,
    no_split_markers: Sequence[bytes] = (),
) -> ChunkedTexts:
    """Split texts where ``is_chunk_start`` is true for the previous, current and next byte classes.

    If a text contains any of the ``no_split_markers``, all its bytes are classified as ``UNKNOWN``.
    """
    data = b"".join(texts)
    text_offsets = lengths_to_offsets(get_lengths(texts))
    classes = np.append(
        np.frombuffer(data.translate(class_table), np.uint8), np.uint8(UNKNOWN)
    )
    for marker in filter(data.__contains__, no_split_markers):
        classes[:-1][
            np.repeat([marker in text for text in texts], np.diff(text_offsets))
        ] = UNKNOWN
    next_classes = np.roll(classes, -1)
    next_classes[text_offsets - 1] = UNKNOWN
    start_mask = is_chunk_start(np.roll(classes, 1), classes, next_classes)
    start_mask[text_offsets] = True
    chunk_offsets = np.flatnonzero(start_mask)
    buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(chunk_offsets) - 1, buffers
    ).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    return ChunkedTexts(
        distinct, encoded.indices.to_numpy(), chunk_offsets.searchsorted(text_offsets)
    )


class Encoder:
    """A caching encoder that matches the ``tokenizers`` library's ids, without adding special tokens.

    Byte-level BPE never merges across pre-tokenizer boundaries, so texts are split at guaranteed
    boundaries and the ids of recent chunks are cached. A text is encoded without splitting if it
    contains a special token or the tokenizer is of any other type.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.dtype = np.dtype(
            "<u2" if self._tokenizer.get_vocab_size() <= 2**16 else "<u4"
        )
        self._is_byte_level = _is_plain_byte_level(self._tokenizer)
        self._kinds = (
            _build_split_class_table()
            if self._is_byte_level
            else bytearray([UNKNOWN] * 256)
        )
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added = [token.content.encode() for token in added_tokens]
        key_fields = [("chunk", f"S{_CACHED_BYTES}"), ("length", "u1")]
        value_fields = [("size", "u1"), ("ids", self.dtype, _CACHED_IDS)]
        self._cache = np.zeros(_CACHE_SLOTS, key_fields + value_fields)

    def encode(
        self, texts: list[bytes], separator: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids, with ``separator`` after each text, and the count per text."""
        chunks = split_texts(texts, self._kinds, _is_safe_boundary, self._added)
        id_buffer, offsets, sizes = self._look_up(chunks.distinct)
        ids = id_buffer[expand_ranges(offsets[chunks.places], sizes[chunks.places])]
        counts = chunks.per_text(sizes)
        return np.insert(ids, np.cumsum(counts), separator), counts + 1

    def count(self, texts: list[bytes]) -> int:
        """Return the total number of ids that ``encode`` would produce, including separators."""
        chunks = split_texts(texts, self._kinds, _is_safe_boundary, self._added)
        *_, sizes = self._look_up(chunks.distinct)
        return int(sizes[chunks.places].sum()) + len(texts)

    def _look_up(
        self, chunks: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a buffer of token ids, along with each chunk's offset and size within it.

        The cache is direct-mapped: each chunk hashes to one slot and evicts any entry already there.
        """
        keys = np.array(chunks, self._cache["chunk"].dtype)
        lengths = get_lengths(chunks)
        slots = np.fromiter(map(hash, chunks), np.int64, len(chunks)) % len(self._cache)
        cached = self._cache.take(slots)
        misses = np.flatnonzero(
            (cached["chunk"] != keys) | (cached["length"] != lengths)
        )
        new_ids, new_sizes = self._tokenize(
            [chunks[index] for index in misses.tolist()]
        )

        id_buffer = np.concatenate([cached["ids"].ravel(), new_ids])
        offsets = np.arange(len(chunks)) * _CACHED_IDS
        sizes = cached["size"].astype(np.int64)
        offsets[misses], sizes[misses] = (
            cached["ids"].size + lengths_to_offsets(new_sizes)[:-1],
            new_sizes,
        )

        cacheable = misses[
            (lengths[misses] <= _CACHED_BYTES) & (new_sizes <= _CACHED_IDS)
        ]
        entries = np.empty(len(cacheable), self._cache.dtype)
        for name, values in ("chunk", keys), ("length", lengths), ("size", sizes):
            entries[name] = values[cacheable]
        entries["ids"] = id_buffer.take(
            offsets[cacheable, None] + np.arange(_CACHED_IDS), mode="clip"
        )
        self._cache.put(slots[cacheable], entries)
        return id_buffer, offsets, sizes

    def _tokenize(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize chunks, bypassing pre-tokenization for those known to be a single word."""
        ids = array("I")
        sizes = array("I")
        tokenize_word = self._tokenizer.model.tokenize
        for chunk in chunks:
            if self._is_byte_level and _LATIN_WORD.fullmatch(chunk):
                chunk_ids = [
                    token.id
                    for token in tokenize_word(
                        chunk.decode("latin-1").translate(_BYTE_TO_UNICODE)
                    )
                ]
            else:
                text = chunk.decode(errors="replace")
                chunk_ids = self._tokenizer.encode_batch_fast(
                    [text], add_special_tokens=False
                )[0].ids
            ids.fromlist(chunk_ids)
            sizes.append(len(chunk_ids))
        return np.array(ids, self.dtype), np.array(sizes, np.int64)


@lru_cache(maxsize=1)
def task_encoder(tokenizer_json: str) -> Encoder:
    """Return the encoder shared by a Python worker's tasks, limited by default to the task's core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(tokenizer_json)


def _is_safe_boundary(
    before: np.ndarray, own: np.ndarray, after: np.ndarray
) -> np.ndarray:
    """Flag the last whitespace before a visible character, and punctuation or a digit after a letter."""
    is_whitespace = (own == SPACE) | (own == BREAK)
    return is_whitespace & (after >= LETTER) | (own == SIGN) & (before == LETTER)


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    uses_byte_level_regex = (
        isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex
    )
    return (
        uses_byte_level_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
    )


def _build_split_class_table() -> bytearray:
    class_table = build_byte_class_table(beyond_ascii=VISIBLE)
    for lead_byte in _UNICODE_SPACE_LEAD_BYTES:
        class_table[lead_byte] = UNKNOWN
    return class_table
