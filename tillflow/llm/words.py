"""Split batches of texts into words, represented as offsets and hashes."""

import re
import unicodedata
from collections.abc import Callable

import numpy as np

from tillflow.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_slices,
    get_lengths,
    mix,
    offsets,
    concat_ranges,
    find_true_runs,
)


def _build_byte_mask(pattern: bytes) -> bytes:
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


# Masks of the bytes allowed in a word: anything but ASCII whitespace, or only letters, digits and non-ASCII bytes.
NON_WHITESPACE = _build_byte_mask(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _build_byte_mask(rb"[0-9A-Za-z\x80-\xFF]")

_SPACE, _NEWLINE = ord(" "), ord("\n")


class Words:
    """Flattened words of a batch of UTF-8 texts; text `i` spans word indices `bounds[i]` to `bounds[i + 1]`."""

    def __init__(self, texts: list[bytes], byte_mask: bytes, lower: bool = True):
        data = b" ".join([*texts, b" " * 8])
        self.data = data.lower() if lower else data
        self.starts, self.ends = find_true_runs(
            np.frombuffer(self.data.translate(byte_mask), bool)
        )
        self.text_starts = offsets(get_lengths(texts) + 1)
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return hash_slices(self.data, self.starts, self.ends - self.starts)

    def remaining(self) -> np.ndarray:
        """Return, for each word, the number of words left in its text, including itself."""
        return -concat_ranges(-self.counts, self.counts)

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, word_idx, side="right") - 1

    def spelled(self, word_idx: np.ndarray | slice) -> list[str]:
        spans = zip(self.starts[word_idx].tolist(), self.ends[word_idx].tolist())
        return [self.data[start:end].decode(errors="replace") for start, end in spans]


def shingle_hashes(hashes: np.ndarray, remaining: np.ndarray, size: int) -> np.ndarray:
    """Hash the `size`-word shingle starting at each word, truncated at the end of its text."""
    shingles = hashes.copy()
    for shift in range(1, size):
        shingles *= GOLDEN_RATIO_64
        shingles[:-shift] += hashes[shift:] * (remaining[:-shift] > shift)
    return mix(shingles)


class Characters:
    """Flattened code points of a batch of texts, with a newline after each text."""

    def __init__(self, texts: list[str]):
        self.joined = "\n".join([*texts, ""])
        self.points = np.frombuffer(self.joined.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        self.text_starts = offsets(get_lengths(texts) + 1)
        self._present = np.flatnonzero(np.bincount(self.points))

    def mapped(
        self, convert: Callable[[str], int], dtype: type = np.uint8
    ) -> np.ndarray:
        """Map every character through `convert`, calling it once per distinct character."""
        lookup = np.zeros(self._present.max(initial=0) + 1, dtype)
        lookup[self._present] = [
            convert(chr(code_point)) for code_point in self._present
        ]
        return lookup.take(self.points)


def is_letter(character: str) -> bool:
    """Return whether the character is a Unicode letter or combining mark."""
    return unicodedata.category(character)[0] in "LM"


def normalize_to_letters(texts: list[str]) -> list[bytes]:
    """Lowercase each text, collapse each run of non-letters to one space, and encode it as UTF-8."""
    characters = Characters(texts)
    code_points = characters.mapped(
        lambda char: ord(char.lower()[0]) if is_letter(char) else _SPACE, np.uint32
    )
    code_points[characters.text_starts[1:] - 1] = _NEWLINE
    is_space = code_points == _SPACE
    collapsed = code_points[~(is_space & np.roll(is_space, 1))]
    return collapsed.tobytes().decode("utf-32-le").encode().split(b"\n")[:-1]


def decode_utf8(texts: list[bytes]) -> list[str]:
    """Decode UTF-8 texts, replacing invalid bytes (which Spark does not reject) with U+FFFD."""
    return [text.decode(errors="replace") for text in texts]
