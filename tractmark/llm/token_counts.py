"""Exact token counts for every prefix of a text, for downstream truncation and token budgeting.

Truncating a text changes its last tokens, so prefix counts cannot be derived from the full encoding,
and a longer prefix may have fewer tokens. The counts are computed by dynamic programming: a prefix
encodes as a shorter prefix plus one token, the only token ending there that BPE would not merge with
the preceding token. Runtime is linear in the text length, except within a run of combining marks
that normalisation has to reorder.
"""

import json
import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, zip_longest
from operator import sub
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tractmark.llm.batches import (
    as_bytes,
    split_at_offsets,
    flatten,
    limit_arrow_batch_size,
    lengths_to_offsets,
    apply_text_udf,
)
from tractmark.llm.prefix_sweep import PrefixSweep
from tractmark.llm.tokenizer import LOOKUP_BYTES, SharedTokenizer, WordwiseTool

_MAX_CACHED_PAIRS = 200_000
# A sweep's iteration count is set by its longest word, so longer words are faster to process individually.
_MAX_SWEPT_CHARS = 32
# Longer than any contraction, so this much trailing context determines how the following text is split.
_CONTEXT_CHARS = 8


def with_prefix_counts(documents: DataFrame, tokenizer: SharedTokenizer) -> DataFrame:
    """Add ``prefix_tokens``, the token counts of the first 1, 2, ... characters of ``text``.

    No special tokens are added; special token strings in the text are counted as the tokenizer encodes
    them. Once the column is stored, the other functions in this module can query it without a tokenizer.
    The array is empty for null or empty text and is never truncated. All rows and other columns are
    preserved, including duplicate rows, and an existing ``prefix_tokens`` column is overwritten.
    Empty input returns an empty DataFrame.
    """

    def count_prefix_tokens(texts: pa.Array) -> pa.Array:
        deltas, offsets = flatten(tokenizer.tool(PrefixCounter).of_texts(texts))
        offsets = (offsets // 2).astype(np.int32)
        totals = np.cumulative_sum(
            deltas.view(np.int16), dtype=np.int32, include_initial=True
        )
        base_totals = np.repeat(totals[offsets[:-1]], np.diff(offsets))
        return pa.ListArray.from_arrays(offsets, totals[1:] - base_totals)

    limit_arrow_batch_size(documents.sparkSession)
    counts = apply_text_udf(
        count_prefix_tokens, "array<int>", F.col("text"), slice_bytes=LOOKUP_BYTES
    )
    return documents.withColumn("prefix_tokens", counts)


def prefix_token_count(n_chars: Column | int | None = None) -> Column:
    """Return the token count of the first ``n_chars`` characters (the full text if None or too large)."""
    length = F.least(F.size("prefix_tokens"), F.lit(n_chars).cast("int"))
    return F.coalesce(F.get("prefix_tokens", length - 1), F.lit(0))


def max_prefix_chars(max_tokens: Column | int) -> Column:
    """Return the length of the longest prefix with at most ``max_tokens`` tokens, or 0 if none fits."""
    lengths = F.transform(
        "prefix_tokens", lambda count, index: F.when(count <= max_tokens, index + 1)
    )
    max_length = F.coalesce(F.array_max(lengths), F.lit(0))
    return F.when(
        prefix_token_count() <= max_tokens, F.size("prefix_tokens")
    ).otherwise(max_length)


def truncate_to_tokens(max_tokens: Column | int) -> Column:
    """Return the longest prefix of ``text`` that encodes to at most ``max_tokens`` tokens."""
    return F.substring("text", 1, max_prefix_chars(max_tokens))


class _Table(NamedTuple):
    """DP table holding the last token and the mid-word and end-of-word counts for each prefix of a piece."""

    last_tokens: list[str]
    inner_counts: list[int]
    counts: list[int]

    def between(self, min_length: int, max_length: int) -> "_Table":
        return self._make(column[min_length : max_length + 1] for column in self)


class PrefixCounter(WordwiseTool):
    """Computes the token count delta for each character as a 16-bit integer."""

    def __init__(self, definition: str):
        super().__init__(definition)
        suffix = self.tokenizer.model.end_of_word_suffix
        self._special = re.compile(
            f"({'|'.join(map(re.escape, self.specials)) or '(?!)'})"
        )
        self._inner = _TokenPairCache(self.tokenizer, "")
        self._final = _TokenPairCache(self.tokenizer, suffix) if suffix else None
        self._piece = ""
        self._table = _Table([""], [0], [0])
        self._sweep = PrefixSweep.of_model(json.loads(self.tokenizer.to_str())["model"])
        char_symbols = (
            self.symbols.get(code, "") for code in range(max(self.symbols) + 1)
        )
        self._symbols_by_code = pa.array(
            [symbols.encode("utf-16-le") for symbols in char_symbols]
        )

    def of_words(self, words: list[str]) -> list[bytes]:
        short_words = [
            word
            for word in filter(self.is_plain, words)
            if len(word) <= _MAX_SWEPT_CHARS
        ]
        deltas = dict(zip(short_words, self._swept(short_words))) if self._sweep else {}
        # Sort so that each word shares most of its prefixes with the previous word.
        for word in sorted(word for word in words if word not in deltas):
            counts = self._of_word(word)
            deltas[word] = array("h", map(sub, counts[1:], counts)).tobytes()
        return [deltas[word] for word in words]

    def _swept(self, plain_words: list[str]) -> list[bytes]:
        code_points = np.frombuffer("".join(plain_words).encode("utf-16-le"), np.uint16)
        symbols, char_offsets = flatten(self._symbols_by_code.take(code_points))
        char_offsets = char_offsets // 2
        word_offsets = lengths_to_offsets(list(map(len, plain_words)))
        deltas = self._sweep.steps(symbols.view(np.uint16), char_offsets[word_offsets])
        deltas = np.diff(lengths_to_offsets(deltas)[char_offsets]).astype(np.int16)
        return as_bytes(split_at_offsets(deltas.view(np.uint8), 2 * word_offsets))

    def _of_word(self, word: str) -> list[int]:
        """Return token counts by prefix length, from 0. A partial special token counts as ordinary text."""
        if self.is_plain(word):
            symbols = [self.symbols[ord(char)] for char in word]
            counts = self._of_piece("".join(symbols))
            return [
                counts[length] for length in accumulate(map(len, symbols), initial=0)
            ]
        parts = self._special.split(word)
        if len(parts) == 1:
            return self._of_ordinary(word)
        counts = [0]
        for text, special_token in zip_longest(parts[::2], parts[1::2], fillvalue=""):
            base_count, part_counts = counts.pop(), self._of_ordinary(
                text + special_token[:-1]
            )
            counts += [base_count + count for count in part_counts]
            if special_token:
                counts.append(base_count + part_counts[len(text)] + 1)
        return counts

    def _of_ordinary(self, text: str) -> list[int]:
        normalized = self.normalize(text)
        counts, starts, totals, long_pieces = [0], [0], [0], {}

        def recount_prefix(length: int, tail: str = "") -> int:
            piece_index = bisect_left(starts, length) - 1
            if piece_index in long_pieces:
                symbols, offsets, table = long_pieces[piece_index]
                if (
                    _CONTEXT_CHARS
                    <= (n_chars := length - starts[piece_index])
                    < len(offsets)
                ):
                    ending = normalized[length - _CONTEXT_CHARS : length] + tail
                    n_bytes = offsets[n_chars - _CONTEXT_CHARS]
                    return totals[piece_index] + self._with_other_ending(
                        symbols, table, n_bytes, ending
                    )
            piece_index = max(piece_index - 1, 0)
            pieces = self.split(normalized[starts[piece_index] : length] + tail)
            return totals[piece_index] + sum(
                self._of_piece(symbols)[-1] for symbols, _ in pieces
            )

        total = 0
        for symbols, (start, end) in self.split(normalized):
            starts.append(start)
            totals.append(total)
            piece_counts = self._of_piece(symbols)
            char_ends = accumulate(map(len, map(str.encode, normalized[start:end])))
            counts += [total] * (start + 1 - len(counts)) + [
                total + piece_counts[pos] for pos in char_ends
            ]
            total = counts[-1]
            if len(symbols) > self._inner.longest:
                offsets = list(
                    accumulate(
                        map(len, map(str.encode, normalized[start:end])), initial=0
                    )
                )
                long_pieces[len(starts) - 1] = (
                    symbols,
                    offsets,
                    self._table.between(0, len(symbols)),
                )
            # Truncation changes the split: a partial contraction is split up, and trailing whitespace is not.
            if normalized[start] == "'" and end - start > 2:
                counts[start + 2] = recount_prefix(start + 2)
            elif start and normalized[start].isspace():
                counts[start + 1] = recount_prefix(start + 1)
        counts += [total] * (len(normalized) + 1 - len(counts))
        if len(normalized) == len(text) and normalized[1:] in (
            text[1:],
            text[1:].lower(),
        ):
            return counts
        return [0] + [
            (
                counts[length + len(tail)]
                if normalized.startswith(tail, length)
                else recount_prefix(length, tail)
            )
            for length, tail in self._normal_prefixes(text, normalized)
        ]

    def _normal_prefixes(self, text: str, normalized: str) -> Iterator[tuple[int, str]]:
        """Yield ``(length, tail)`` for each prefix, which normalises to ``normalized[:length] + tail``."""
        length, pending, tail = 0, "", ""
        for char in text:
            normalized_char = self.normalize(char)
            combined = self.normalize(pending + char)
            if combined == tail + normalized_char and normalized.startswith(
                tail, length
            ):
                length = length + len(tail)
                pending = char
                tail = normalized_char
            elif combined != tail:
                pending, tail = pending + char, combined
            yield length, tail

    def _of_piece(self, symbols: str) -> list[int]:
        """Return token counts for each byte prefix of a pre-tokenised piece. The next call reuses the list."""
        n_reusable = 1
        for previous_symbol, symbol in zip(self._piece, symbols):
            if previous_symbol != symbol:
                break
            n_reusable += 1
        last_tokens, inner_counts, counts = self._table
        del last_tokens[n_reusable:], inner_counts[n_reusable:], counts[n_reusable:]
        self._piece = symbols
        return self._complete(self._table, symbols)

    def _with_other_ending(
        self, symbols: str, table: _Table, n_bytes: int, ending: str
    ) -> int:
        """Count tokens in a piece's first ``n_bytes`` plus ``ending``, looking back at most one token."""
        (continuation, _), *remaining_pieces = self.split(ending)
        start = max(n_bytes - self._inner.longest, 0)
        piece_count = self._complete(
            table.between(start, n_bytes), symbols[start:n_bytes] + continuation
        )[-1]
        return piece_count + sum(
            self._of_piece(piece)[-1] for piece, _ in remaining_pieces
        )

    def _complete(self, table: _Table, symbols: str) -> list[int]:
        last_tokens, inner_counts, counts = table
        for end in range(len(counts), len(symbols) + 1):
            start = self._inner.start(symbols, end, last_tokens)
            final_start = (
                start
                if self._final is None
                else self._final.start(symbols, end, last_tokens)
            )
            last_tokens.append(symbols[start:end])
            inner_counts.append(inner_counts[start] + 1)
            counts.append(inner_counts[final_start] + 1)
        return counts


class _TokenPairCache(dict):
    """Caches whether BPE leaves a token pair unmerged, with ``suffix`` appended to the second token."""

    def __init__(self, tokenizer: Tokenizer, suffix: str):
        vocabulary = tokenizer.get_vocab()
        self._tokens = {
            token.removesuffix(suffix) for token in vocabulary if token.endswith(suffix)
        }
        self._model = tokenizer.model
        self._suffix = suffix
        self.longest = max(map(len, self._tokens))

    def start(self, symbols: str, end: int, last_tokens: list[str]) -> int:
        """Find the start of the last token of ``symbols[:end]``, given each shorter prefix's last token."""
        start = end - 1 - len(last_tokens[-1])
        next_start = end - 1
        while not (
            (token := symbols[start:end]) in self._tokens
            and self[last_tokens[start], token]
        ):
            start, next_start = next_start, next_start - 1
        return start

    def __missing__(self, pair: tuple[str, str]) -> bool:
        if len(self) >= _MAX_CACHED_PAIRS:
            self.clear()
        first, second = pair
        # The model drops an unknown trailing symbol, and the end-of-word suffix along with it.
        tokens = self._model.tokenize(first + second + ("" if self._suffix else "\0"))
        self[pair] = [token.value for token in tokens] == [
            *filter(None, [first]),
            second + self._suffix,
        ]
        return self[pair]
