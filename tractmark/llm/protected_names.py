"""Dictionary matching for protected entities that patterns cannot detect, such as people, diseases and places."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tractmark.llm.identifiers import Mention
from tractmark.llm.terms import Terms

# Per-entry overhead added to the text size, so that the size limit also bounds lists of very short names.
_ENTRY_BYTES = 64
# Trie key for the kind and entity of the name ending at a node. Terms are never empty, so it cannot collide.
_TERMINAL_KEY = ""


class ProtectedNames:
    """A broadcast dictionary built from the ``name``, ``entity`` and ``kind`` columns of ``names``.

    Names of the same entity are synonyms; a name with a null entity is its own entity. Matching is
    term by term, ignoring case, punctuation and line breaks. Rows with no kind or no terms are
    ignored. If several rows have the same terms, the first in kind and entity order is used.
    Raises ``ValueError`` if the list exceeds ``max_bytes``.
    """

    def __init__(self, names: DataFrame, max_bytes: int = 16 * 2**20):
        valid_names = names.selectExpr(
            "name", "kind", "string(entity) AS entity"
        ).dropna(subset=["name", "kind"])
        size_expr = f"zeroifnull(sum(octet_length(concat_ws('', name, kind, entity)) + {_ENTRY_BYTES}))"
        if valid_names.selectExpr(size_expr).first()[0] > max_bytes:
            raise ValueError(
                "there are too many protected names to send to every executor"
            )
        sorted_names = valid_names.toArrow().sort_by(
            [("kind", "ascending"), ("entity", "ascending")]
        )
        self._tree = names.sparkSession.sparkContext.broadcast(
            _build_name_trie(sorted_names)
        )

    def find(self, texts: pa.Array) -> Iterator[tuple[int, Mention]]:
        """Yield the row index and mention for each non-overlapping, leftmost-longest name match."""
        terms = Terms(texts)
        trie = self._tree.value
        match_end = 0
        vocabulary = terms.distinct.to_pylist()
        candidate_starts = np.flatnonzero(
            np.array([term in trie for term in vocabulary], bool)[terms.index]
        )
        for match_start, row in zip(
            candidate_starts.tolist(), terms.places(candidate_starts)[0].tolist()
        ):
            if match_start < match_end:
                continue
            node, match = trie, None
            for position in range(match_start, terms.of_text(row).stop):
                if (node := node.get(vocabulary[terms.index[position]])) is None:
                    break
                if _TERMINAL_KEY in node:
                    match = node[_TERMINAL_KEY]
                    match_end = position + 1
            if match:
                _, starts, ends = terms.places(np.array([match_start, match_end - 1]))
                yield row, Mention(match[0], int(starts[0]), int(ends[1]), match[1])


def _build_name_trie(names: pa.Table) -> dict:
    """Build a trie of nested dictionaries keyed by term, storing the kind and entity at each terminal node."""
    terms = Terms(names["name"].combine_chunks())
    trie = {}
    term_strings = terms.distinct.take(terms.index).to_pylist()
    for row, (kind, entity) in enumerate(
        zip(names["kind"].to_pylist(), names["entity"].to_pylist())
    ):
        node = trie
        name_terms = [term_strings[position] for position in terms.of_text(row)]
        for term in name_terms:
            node = node.setdefault(term, {})
        if name_terms:
            node.setdefault(
                _TERMINAL_KEY,
                (kind, " ".join(name_terms) if entity is None else entity),
            )
    return trie
