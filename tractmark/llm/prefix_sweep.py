"""Vectorised dynamic programming for the BPE token counts of prefixes of many short words, one symbol per step.

Words with a common prefix share a row until they diverge. For each recent position in its prefix, a row stores
the last token and the token count up to that position, and the vocabulary trie node for the symbols after it.
"""

import numpy as np
import pandas as pd

_ALPHABET_SIZE = 256
_NO_TOKEN = 0
_NO_SPELLING = -1


class PrefixSweep:
    """An array-based BPE model. Token ids follow merge order."""

    def __init__(self, tokens: list[str], merge_pairs: np.ndarray, suffix: str):
        self._n_unmerged = len(tokens) - len(merge_pairs)
        self._merges = pd.Index(_pack_pair(*merge_pairs.T))
        self._left, self._right = np.pad(
            merge_pairs, ((self._n_unmerged, 0), (0, 0))
        ).T.copy()

        trie_nodes = {"": 0}
        trie_edges = [(_NO_SPELLING, 0)]
        texts = [token.removesuffix(suffix) for token in tokens]
        for prefix in sorted(
            {text[:end] for text in texts for end in range(1, len(text) + 1)}, key=len
        ):
            trie_nodes[prefix] = len(trie_nodes)
            trie_edges.append((trie_nodes[prefix[:-1]], ord(prefix[-1])))
        self._extensions = pd.Index(_pack_pair(*np.array(trie_edges).T))
        token_nodes = np.array([trie_nodes[text] for text in texts])
        is_reachable = self._can_occur()

        def build_token_lookup(token_mask: np.ndarray) -> np.ndarray:
            # The extra last entry maps _NO_SPELLING (index -1) to _NO_TOKEN.
            token_ids = np.full(len(trie_nodes) + 1, _NO_TOKEN, np.int32)
            token_ids[token_nodes[token_mask]] = np.flatnonzero(token_mask)
            return token_ids

        ends_word = np.array([token != text for token, text in zip(tokens, texts)])
        self._inner = build_token_lookup(is_reachable & ~ends_word)
        self._final = build_token_lookup(is_reachable & ends_word) if suffix else None

    @classmethod
    def of_model(cls, model: dict) -> "PrefixSweep | None":
        """Build a sweep, or return None unless every byte is a token and each merge makes a new token from earlier ones."""
        suffix = model["end_of_word_suffix"] or ""
        merges = model["merges"]
        base_tokens = [
            "",
            *(
                token
                for token in model["vocab"]
                if len(token.removesuffix(suffix)) == 1
            ),
        ]
        if len(base_tokens) != 1 + _ALPHABET_SIZE * (2 if suffix else 1):
            return None
        token_ids = {token: token_id for token_id, token in enumerate(base_tokens)}
        for left, right in merges:
            if (
                left not in token_ids
                or right not in token_ids
                or left + right in token_ids
            ):
                return None
            token_ids[left + right] = len(token_ids)
        merge_pairs = np.array(
            [token_ids[part] for merge in merges for part in merge], np.int32
        )
        return cls(list(token_ids), merge_pairs.reshape(-1, 2), suffix)

    def steps(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the change in a word's token count at each symbol, for concatenated words delimited by ``offsets``."""
        deltas = np.zeros(len(symbols), np.int16)
        positions, ends = offsets[:-1], offsets[1:]
        word_rows = np.zeros(len(positions), np.int64)
        counts = np.zeros(1, np.int32)
        table = np.zeros((3, 1, 1), np.int32)
        while (is_active := positions < ends).any():
            positions = positions[is_active]
            ends = ends[is_active]
            word_rows, prefixes = pd.factorize(
                _pack_pair(word_rows[is_active], symbols[positions])
            )
            parents, new_symbols = np.divmod(prefixes, 2**32)
            trie_nodes, last_tokens, inner_counts = table = _extend_parent_rows(
                table, parents
            )
            starts, rows = np.nonzero(trie_nodes[:-1] != _NO_SPELLING)
            next_nodes = self._extensions.get_indexer(
                _pack_pair(trie_nodes[starts, rows], new_symbols[rows])
            )
            trie_nodes[starts, rows] = next_nodes

            previous_tokens = last_tokens[starts, rows]
            totals = inner_counts[starts, rows] + 1
            valid = self._stay_apart(previous_tokens, self._inner[next_nodes])
            last_tokens[-1, rows[valid]], inner_counts[-1, rows[valid]] = (
                self._inner[next_nodes[valid]],
                totals[valid],
            )
            if self._final is not None:
                valid = self._stay_apart(previous_tokens, self._final[next_nodes])
            previous_counts = counts[parents]
            counts = np.zeros(len(parents), np.int32)
            counts[rows[valid]] = totals[valid]
            deltas[positions] = (counts - previous_counts)[word_rows]
            table = table[:, starts[next_nodes != _NO_SPELLING][0] :]
            positions = positions + 1
        return deltas

    def _stay_apart(
        self, left: np.ndarray, right: np.ndarray, merge_limit: np.ndarray | int = 2**30
    ) -> np.ndarray:
        """Return the indexes where ``right`` is a token that no merge before ``merge_limit`` joins with ``left``.

        Undoes the merges that produced the two tokens, latest first, and checks that the parts adjacent to the
        boundary have no merge that would have been applied earlier. Ties go to the leftmost merge.
        """
        is_compatible = right != _NO_TOKEN
        indexes = np.flatnonzero(is_compatible)
        left = left[indexes]
        right = right[indexes]
        merge_limit = np.broadcast_to(merge_limit, len(is_compatible))[indexes]
        while len(indexes):
            rank = self._merges.get_indexer(_pack_pair(left, right))
            is_merged = (rank >= 0) & (rank + self._n_unmerged < merge_limit)
            is_compatible[indexes[is_merged]] = False
            pending = np.flatnonzero(
                ~is_merged & (np.maximum(left, right) >= self._n_unmerged)
            )
            indexes = indexes[pending]
            left = left[pending]
            right = right[pending]
            left_is_later = left > right
            merge_limit = np.maximum(left, right + 1)
            left = np.where(left_is_later, self._right[left], left)
            right = np.where(left_is_later, right, self._left[right])
        return np.flatnonzero(is_compatible)

    def _can_occur(self) -> np.ndarray:
        """Return a mask of tokens whose own symbols merge back into them. No other token can appear in an encoding."""
        merged_ids = np.arange(self._n_unmerged, len(self._left))
        is_reachable = np.arange(len(self._left)) < self._n_unmerged
        for token in merged_ids[
            self._stay_apart(
                self._left[merged_ids], self._right[merged_ids], merged_ids
            )
        ].tolist():
            is_reachable[token] = (
                is_reachable[self._left[token]] and is_reachable[self._right[token]]
            )
        return is_reachable


def _pack_pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first.astype(np.int64) << 32 | second


def _extend_parent_rows(table: np.ndarray, parents: np.ndarray) -> np.ndarray:
    """Copy the parent rows and append one position, initialised to the trie root."""
    return np.pad(table, ((0, 0), (0, 1), (0, 0))).take(parents, axis=2)
