"""Tokenize texts into token ids, stored as little-endian unsigned 32-bit integers."""

import json
import string
import struct
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from paytally.llm.tasks import utf8_buffer, utf8_values

BYTES_PER_TOKEN_ID = 4
# These limits cap each worker's cache at about 100 MB. Uncached words are re-encoded each time.
MAX_CACHED_WORDS = 650_000
MAX_CACHED_WORD_BYTES = 32

# Preprocessing steps of a word-level tokenizer: lowercase, then split into pre-tokens and drop whitespace.
_PRETOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_LEVEL_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _PRETOKENIZER_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Printable Latin characters, which behave the same in every Unicode version. Excludes "<", which starts special tokens.
_PLAIN_WORD_REGEX = regex.compile(
    r"[\x21-\x3B\x3D-\x7E\xA1-\N{LATIN SMALL LETTER LONG S}]+"
)
_PRETOKENIZER_REGEX = regex.compile(_PRETOKENIZER_PATTERN)
# Byte-level vocabularies map unprintable bytes to code points starting at 256.
_UNPRINTABLE_BYTES = {
    byte: 256 + index
    for index, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}
# Pre-tokens always split between a letter and a `_SIGN` (digit or punctuation), except the apostrophe, as in 's.
_SPACE, _LETTER, _SIGN = 1, 2, 4
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[list(string.whitespace.encode())] = _SPACE
_BYTE_CLASSES[list(string.ascii_letters.encode())] = _LETTER
_BYTE_CLASSES[list((string.digits + string.punctuation).replace("'", "").encode())] = (
    _SIGN
)
_COMBINING_MARK_LEAD_BYTE = 0xCC


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition in the `tokenizers` JSON format, and its end-of-document token id."""

    definition: str = field(repr=False)
    end_id: int

    @classmethod
    def from_file(cls, path: str | Path, end_id: int) -> "Vocabulary":
        """Read the definition from a local file. Spark sends it to the executors, so they do not need the file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)


def serialize_token_ids(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def document_encoder(vocabulary: Vocabulary) -> Callable[[pa.Array], list[bytes]]:
    """Return a function that encodes each text as token ids followed by `end_id`. Cached per worker across tasks.

    With a word-level tokenizer, a text's ids are the concatenated ids of its words, so caching them per word gives the
    same result several times faster.
    """
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    end_token = serialize_token_ids([vocabulary.end_id])
    if not _is_word_level(json.loads(vocabulary.definition)):
        return lambda texts: [
            _encode(tokenizer, text.decode(errors="replace")) + end_token
            for text in utf8_values(texts)
        ]
    cache = _WordTokenCache(tokenizer)

    def encode_by_word(texts: pa.Array) -> list[bytes]:
        words, word_offsets = _split_into_words(texts)
        dict_encoded = words.dictionary_encode()
        word_tokens = map(
            cache.__getitem__, dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        ids, offsets = utf8_buffer(
            pa.array(list(word_tokens), pa.large_binary()).take(dict_encoded.indices)
        )
        return [
            ids[start:stop].tobytes() + end_token
            for start, stop in pairwise(offsets[word_offsets].tolist())
        ]

    return encode_by_word


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts and their offsets: the index of each text's first word, then the total word count.

    To reduce the number of distinct words, ASCII letters are lowercased and split from ASCII digits and punctuation,
    as the tokenizer would do. This is left to the tokenizer where a combining accent may follow an uppercase letter,
    and in texts that may contain a special token.
    """
    data, offsets = utf8_buffer(texts)
    classes = _BYTE_CLASSES[data]
    in_plain_text = np.repeat(
        np.diff(np.searchsorted(np.flatnonzero(data == ord("<")), offsets)) == 0,
        np.diff(offsets),
    )
    lowercase_mask = in_plain_text & (classes == _LETTER)
    lowercase_mask[:-1] &= data[1:] < _COMBINING_MARK_LEAD_BYTE
    data = data | lowercase_mask.view(np.uint8) * np.uint8(ord("a") - ord("A"))

    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = (classes[:-1] == _SPACE) | (
        in_plain_text[1:] & (classes[:-1] + classes[1:] == _LETTER + _SIGN)
    )
    is_boundary[offsets] = True
    non_space = classes != _SPACE
    word_starts = np.append(
        np.flatnonzero(is_boundary[:-1][non_space]), np.count_nonzero(non_space)
    )
    buffers = [None, pa.py_buffer(word_starts), pa.py_buffer(data[non_space])]
    words = pa.Array.from_buffers(pa.large_binary(), len(word_starts) - 1, buffers)
    return words, np.searchsorted(np.flatnonzero(is_boundary[:-1] & non_space), offsets)


class _WordTokenCache(dict):
    """Cache of token ids for the first words seen, which in shuffled text are mostly the frequent ones.

    Preprocessing dominates the cost of tokenizing a new word. Plain words are therefore split here into pre-tokens,
    which are often cached already, and only uncached pre-tokens are passed to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if word.isalpha() and word.islower():
            ids = self._ids_of_piece(text)
        elif not _PLAIN_WORD_REGEX.fullmatch(text):
            ids = _encode(self._tokenizer, text)
        elif (pretokens := _PRETOKENIZER_REGEX.findall(text.lower())) == [text]:
            ids = self._ids_of_piece(
                word.decode("latin-1").translate(_UNPRINTABLE_BYTES)
            )
        else:
            ids = b"".join([self[pretoken.encode()] for pretoken in pretokens])
        if len(self) < MAX_CACHED_WORDS and len(word) <= MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids

    def _ids_of_piece(self, pretoken: str) -> bytes:
        return serialize_token_ids([token.id for token in self._merge(pretoken)])


def _encode(tokenizer: Tokenizer, text: str) -> bytes:
    return serialize_token_ids(tokenizer.encode(text, add_special_tokens=False).ids)


def _is_word_level(definition: dict) -> bool:
    normalizers = (definition.get("normalizer") or {}).get("normalizers", [])
    pretokenizers = (definition.get("pre_tokenizer") or {}).get("pretokenizers", [])
    return normalizers + pretokenizers == _WORD_LEVEL_STEPS and all(
        regex.fullmatch(r"<\S+", token["content"])
        for token in definition.get("added_tokens", [])
    )
