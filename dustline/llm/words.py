"""Word tokenization for batches of UTF-8 texts, with words represented as byte spans."""

import string
from dataclasses import dataclass

import numpy as np

from dustline.llm.hashing import hash_spans
from dustline.llm.ragged import Ragged, cut, runs


def byte_class(characters: str) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode("ascii")))


NOT_SPACE = ~byte_class(string.whitespace)
LETTER_OR_DIGIT = byte_class(string.ascii_letters + string.digits) | (
    np.arange(256) >= 0x80
)


def byte_class_mask(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Look up each byte in ``table``. Equivalent to ``table[data]``, but several times faster."""
    return np.frombuffer(data.tobytes().translate(table.tobytes()), table.dtype)


def lower_ascii(texts: Ragged) -> Ragged:
    return Ragged(np.frombuffer(texts.values.tobytes().lower(), np.uint8), texts.bounds)


@dataclass(frozen=True)
class Words:
    """Word spans for a batch. Word ``i`` is ``data[starts[i]:stops[i]]``; ``bounds`` delimits each text's words."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: Ragged, word_byte_class: np.ndarray = NOT_SPACE) -> "Words":
        starts, stops = runs(
            byte_class_mask(texts.values, word_byte_class), texts.bounds
        )
        return cls(texts.values, starts, stops, np.searchsorted(starts, texts.bounds))

    def hashes(self) -> Ragged:
        return Ragged(hash_spans(self.data, self.starts, self.stops), self.bounds)

    def only(self, mask: np.ndarray) -> "Words":
        indices = np.flatnonzero(mask)
        return Words(
            self.data,
            self.starts[indices],
            self.stops[indices],
            np.searchsorted(indices, self.bounds),
        )

    def single_spaced(self) -> "Words":
        """Copy the words to a new buffer, with one space between words and no separator between texts."""
        has_separator = Ragged(self.starts, self.bounds).window_starts(2)
        joined = cut(self.data, self.starts, self.stops + has_separator)
        stops = joined.bounds[1:] - has_separator
        joined.values[stops[has_separator]] = ord(" ")
        return Words(joined.values, joined.starts, stops, self.bounds)

    def joined(self) -> Ragged:
        """Join each text's words with single spaces."""
        normalized = self.single_spaced()
        return Ragged(
            normalized.data,
            np.append(normalized.starts, len(normalized.data))[normalized.bounds],
        )
