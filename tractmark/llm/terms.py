"""Tokenize texts into terms (lowercased alphanumeric runs) with their character offsets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tractmark.llm.batches import split_at_offsets, flatten
from tractmark.llm.identifiers import Mention


class Terms:
    """The terms of a batch of texts in order, each with its offsets and an ``index`` into ``distinct``."""

    def __init__(self, texts: pa.Array):
        data, offsets = flatten(texts)
        characters = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<U1")
        char_to_byte = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        self._text_starts = np.searchsorted(char_to_byte, offsets)
        in_term = np.strings.isalnum(characters)
        continues_term = np.zeros(len(characters) + 1, bool)
        continues_term[1:-1] = in_term[:-1] & in_term[1:]
        continues_term[self._text_starts] = False
        self._starts = np.flatnonzero(in_term & ~continues_term[:-1])
        self._ends = np.flatnonzero(in_term & ~continues_term[1:]) + 1
        boundaries = char_to_byte[
            np.append(0, np.column_stack([self._starts, self._ends]))
        ]
        raw_terms = (
            split_at_offsets(data, boundaries)
            .take(np.arange(1, len(boundaries), 2))
            .dictionary_encode()
        )
        lowercased = pc.utf8_lower(
            raw_terms.dictionary.cast(pa.string())
        ).dictionary_encode()
        self.distinct = lowercased.dictionary
        self.index = lowercased.indices.take(raw_terms.indices).to_numpy()
        self._firsts = np.searchsorted(self._starts, self._text_starts)

    def of_text(self, row: int) -> range:
        return range(*self._firsts[row : row + 2])

    def overlapping(self, row: int, mention: Mention) -> range:
        start, end = self._text_starts[row] + (mention.start, mention.end)
        return range(
            self._ends.searchsorted(start, "right"), self._starts.searchsorted(end)
        )

    def places(
        self, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index of each term at ``positions``, and its start and end offsets in that text."""
        rows = np.searchsorted(self._firsts, positions, "right") - 1
        text_starts = self._text_starts[rows]
        return (
            rows,
            self._starts[positions] - text_starts,
            self._ends[positions] - text_starts,
        )
