"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for unsigned 32-bit integers.

Level 0 stores the lowest ``width`` bits of every value, level 1 the next bits of the values that
need more, and so on. Each level has:

* ``chunks``: this level's bits of each value, bit-packed with the least significant bit first;
* ``more``: a continuation bitmap in 64-bit words, with one bit per chunk that is set if the value
  continues in the next level;
* ``ranks``: for each 512-bit block of ``more``, the number of set bits before it, as 32-bit integers.

All data is little-endian, and ``more`` and ``ranks`` are empty in the last level. A value's index in
the next level is the rank of its continuation bit (the number of set bits before it), so random
access takes constant time per level.
"""

import numpy as np

LEVEL_TYPE = "struct<width: int, chunks: binary, more: binary, ranks: binary>"

_WORDS_PER_RANK_BLOCK = 8
_BITS_PER_CONTINUATION = 1 + 32 / (64 * _WORDS_PER_RANK_BLOCK)


def encode_levels(values: np.ndarray) -> list[dict]:
    """Encode ``values`` into levels, using the bit widths that minimize the encoded size."""
    values, levels = values.astype("<u4"), []
    for width in _optimal_widths(values):
        bits = np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, 32)[
            :, :width
        ]
        # Pad so that the decoder can load a full 64-bit word at the last chunk.
        chunks = np.packbits(bits.ravel(), bitorder="little").tobytes() + bytes(7)
        has_more = values >= 2**width
        values = values.compress(has_more) >> width
        levels.append(
            {
                "width": width,
                "chunks": chunks,
                **_build_rank_bitmap(has_more if len(values) else has_more[:0]),
            }
        )
    return levels


def decode_at(levels: list[dict], indices: np.ndarray) -> np.ndarray:
    """Decode only the values at the given indices."""
    values = np.zeros(len(indices), "<u4")
    pending = np.arange(len(indices))
    shift = 0
    for level in levels:
        values[pending] |= _chunks_at(level, indices) << shift
        if level["more"]:
            has_more = (
                np.frombuffer(level["more"], np.uint8)[indices >> 3] >> (indices & 7)
                & 1
                == 1
            )
            pending = pending[has_more]
            indices = _rank(level, indices[has_more])
            shift += level["width"]
    return values


def decode_all(levels: list[dict], count: int) -> np.ndarray:
    """Decode all ``count`` values. Sequential decoding does not need the rank index."""
    level, *higher_levels = levels
    values = _chunks_at(level, np.arange(count))
    if higher_levels:
        has_more = np.unpackbits(
            np.frombuffer(level["more"], np.uint8), bitorder="little"
        ).view(bool)
        indices = np.flatnonzero(has_more)
        values[indices] |= decode_all(higher_levels, len(indices)) << level["width"]
    return values


def _optimal_widths(values: np.ndarray) -> list[int]:
    """Find the level widths that minimize size, by dynamic programming over each level's start bit."""
    n_bits = max(int(values.max(initial=0)).bit_length(), 1)
    best: dict[int, tuple[float, list[int]]] = {}
    for low in reversed(range(n_bits)):
        count = np.count_nonzero(values >= 2**low) if low else len(values)
        splits = [
            (
                count * (high - low + _BITS_PER_CONTINUATION) + cost,
                [high - low, *widths],
            )
            for high, (cost, widths) in best.items()
        ]
        best[low] = min([(count * (n_bits - low), [n_bits - low]), *splits])
    return best[0][1]


def _build_rank_bitmap(bits: np.ndarray) -> dict:
    padded = np.pad(bits, (0, -len(bits) % (64 * _WORDS_PER_RANK_BLOCK)))
    words = np.packbits(padded, bitorder="little").view("<u8")
    counts = np.bitwise_count(words).reshape(-1, _WORDS_PER_RANK_BLOCK).sum(axis=1)
    return {
        "more": words.tobytes(),
        "ranks": (np.cumsum(counts) - counts).astype("<u4").tobytes(),
    }


def _rank(level: dict, indices: np.ndarray) -> np.ndarray:
    block, bit = np.divmod(indices, 64 * _WORDS_PER_RANK_BLOCK)
    words = np.frombuffer(level["more"], "<u8").reshape(-1, _WORDS_PER_RANK_BLOCK)[
        block
    ]
    mask_widths = np.clip(bit[:, None] - 64 * np.arange(_WORDS_PER_RANK_BLOCK), 0, 64)
    masks = np.array([2**width - 1 for width in range(65)], np.uint64)[mask_widths]
    return np.frombuffer(level["ranks"], "<u4")[block] + np.bitwise_count(
        words & masks
    ).sum(1, np.int64)


def _chunks_at(level: dict, indices: np.ndarray) -> np.ndarray:
    word_at_byte = np.ndarray(
        len(level["chunks"]) - 7, "<i8", level["chunks"], strides=1
    )
    bit_offsets = indices * level["width"]
    return (word_at_byte[bit_offsets >> 3] >> (bit_offsets & 7)).astype(
        "<u4"
    ) & 2 ** level["width"] - 1
