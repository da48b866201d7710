"""Text normalization for the language and toxicity models: lowercase words separated by single spaces."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from paytally.llm.tasks import utf8_buffer

_SPACE = ord(" ")
_ASCII_LETTER_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)
_NON_ASCII_NON_LETTER_PATTERN = r"[^\x00-\x7F\p{L}\p{M}]"


def normalize_to_letters(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace each run of characters other than letters and combining marks with one space."""
    # Nearly all such characters are ASCII, and a lookup table replaces those much faster than a regex would.
    data, offsets = utf8_buffer(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_NON_LETTER_PATTERN, " "
        )
    )
    data = _ASCII_LETTER_TABLE[data]
    is_space = data == _SPACE
    is_extra_space = np.zeros(len(data) + 1, bool)
    is_extra_space[1:-1] = is_space[1:] & is_space[:-1]
    is_extra_space[offsets] = False
    offsets = offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets)
    return pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(data[~is_extra_space[:-1]])
    )
