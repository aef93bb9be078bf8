"""Run a byte-level BPE tokenizer on the executors, caching the result for each distinct word."""

import json
import os
import re
import string
from array import array
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tractmark.llm.batches import as_bytes, split_at_offsets, flatten
from tractmark.sources.files import SharedPath

Tool = TypeVar("Tool")

# Larger lookup batches have a higher share of duplicate words.
LOOKUP_BYTES = 4 * 2**20

_MAX_DEFINITION_CHARS = 64 * 2**20
_WORD_CACHE_BYTES = 88 * 2**20
_BYTES_PER_CACHE_ENTRY = 130
# The code points of the Latin, Greek and Cyrillic alphabets, whose letters never combine.
_PLAIN_LETTERS = range(0x500)

# Split pattern used by tokenizers that drop whitespace and add an end-of-word suffix.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalizer and pre-tokenizer steps that never depend on context across a word boundary.
_SUPPORTED_STEPS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False},
]


def tokenizer_path(name: str) -> str:
    """Return the path to ``name`` in the folder set by the ``TOKENIZER_DIR`` environment variable."""
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


class SharedTokenizer:
    """Loads a ``tokenizers`` JSON file from a local path or URL and broadcasts it.

    Truncation and padding are disabled. Raises ``ValueError`` unless the tokenizer is plain byte-level
    BPE, because splitting text at word boundaries could otherwise change its tokens.
    """

    def __init__(self, spark: SparkSession, path: str):
        raw_json = (
            SharedPath(spark, path).read_text()
            if "://" in path
            else Path(path).read_text("utf-8")
        )
        if len(raw_json) > _MAX_DEFINITION_CHARS:
            raise ValueError(f"{path} is too large to send to every executor")
        definition = json.loads(raw_json) | {"truncation": None, "padding": None}
        if not _is_supported(definition):
            raise ValueError(
                f"{path} is not a byte-level BPE tokenizer of a supported kind"
            )
        self._shared = spark.sparkContext.broadcast(
            {"definition": json.dumps(definition)}
        )

    def definition(self) -> dict:
        return json.loads(self._shared.value["definition"])

    def tool(self, factory: Callable[[str], Tool]) -> Tool:
        """Return ``factory(definition)``, built once per Python worker so its caches persist across tasks."""
        worker_cache = self._shared.value
        if factory.__name__ not in worker_cache:
            worker_cache[factory.__name__] = factory(worker_cache["definition"])
        return worker_cache[factory.__name__]


class WordwiseTool:
    """Base class for per-word tokenizer computations that caches the results for recent words.

    A word starts at whitespace that follows non-whitespace, or at punctuation that follows an ASCII
    letter or digit. No token crosses these boundaries, unless the tokenizer does not split at all.
    A plain word consists of letters, optionally preceded by one space or a line feed that the tokenizer
    drops. It is normalised per character and never split, so the model receives the concatenated
    ``symbols`` of its characters.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.specials = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self._splits = (
            len(self.tokenizer.pre_tokenizer.pre_tokenize_str("two words")) > 1
        )
        self._starts_word = _word_start_table("".join(self.specials))
        multibyte_spaces = re.findall(r"\s", "".join(map(chr, range(0x80, 0x3001))))
        self._wide_space_endings = [
            int.from_bytes(space.encode()[-2:]) for space in multibyte_spaces
        ]
        normalizer = self.tokenizer.normalizer
        self.normalize = normalizer.normalize_str if normalizer else str
        self.split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        letters = "".join(
            c
            for c in map(chr, _PLAIN_LETTERS)
            if c.isalpha() and self.normalize(c).isalpha()
        )
        leading_chars = " " if self.split(self.normalize("\n")) else " \n"
        self.is_plain = re.compile(f"[{leading_chars}]?[{letters}]+").fullmatch
        self.symbols = {
            ord(c): "".join(dict(self.split(self.normalize(c))))
            for c in leading_chars + letters
        }
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def of_words(self, words: list[str]) -> list[bytes]:
        raise NotImplementedError

    def of_texts(self, texts: pa.Array) -> pa.Array:
        """Return the concatenated per-word results for each text."""
        data, offsets = flatten(texts)
        starts = self.word_starts(data, offsets) if self._splits else np.unique(offsets)
        words = split_at_offsets(data, starts).dictionary_encode()
        results = pa.array(self._recall(as_bytes(words.dictionary)), pa.large_binary())
        result_data, result_offsets = flatten(results.take(words.indices))
        return split_at_offsets(
            result_data, result_offsets[np.searchsorted(starts, offsets)]
        )

    def word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the word start offsets in concatenated texts, including each text's start and end."""
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = self._starts_word.take(byte_pairs)
        after_multibyte = np.flatnonzero(is_start[2:-1] & (data[1:-1] >= 0x80))
        is_start[after_multibyte + 2] = ~np.isin(
            byte_pairs[after_multibyte], self._wide_space_endings
        )
        is_start[offsets] = True
        return np.flatnonzero(is_start)

    def _recall(self, words: list[bytes]) -> list[bytes]:
        results = list(map(self._known.get, words))
        misses = [index for index, result in enumerate(results) if result is None]
        new_words = [words[index] for index in misses]
        new_results = self.of_words([word.decode() for word in new_words])
        for index, result in zip(misses, new_results):
            results[index] = result
        if self._known_bytes > _WORD_CACHE_BYTES:
            self._known, self._known_bytes, new_words, new_results = (
                {},
                0,
                words,
                results,
            )
        self._known.update(zip(new_words, new_results))
        self._known_bytes += sum(
            map(len, new_words + new_results)
        ) + _BYTES_PER_CACHE_ENTRY * len(new_words)
        return results


class Encoder(WordwiseTool):
    """Encodes texts to token ids packed as ``id_type``, without adding special tokens."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self.id_type = np.dtype(
            np.uint16 if max(self.tokenizer.get_vocab().values()) < 2**16 else np.uint32
        )

    def of_words(self, words: list[str]) -> list[bytes]:
        tokenize = self.tokenizer.model.tokenize
        type_code = self.id_type.char

        def encode_word(word: str) -> list[int]:
            if self.is_plain(word):
                return [token.id for token in tokenize(word.translate(self.symbols))]
            return self.tokenizer.encode(word, add_special_tokens=False).ids

        return [array(type_code, encode_word(word)).tobytes() for word in words]

    def unpack(self, packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        data, offsets = flatten(packed)
        return data.view(self.id_type), offsets // self.id_type.itemsize


def _word_start_table(no_split_chars: str) -> np.ndarray:
    """Build a lookup table, indexed by byte pair, of whether a word starts at the second byte."""

    def to_byte_mask(chars: str) -> np.ndarray:
        return np.isin(np.arange(256), list(chars.encode()))

    is_space = to_byte_mask(string.whitespace)
    is_alnum = to_byte_mask(string.ascii_letters + string.digits)
    table = np.outer(~is_space, is_space) | np.outer(
        is_alnum, to_byte_mask(string.punctuation)
    )
    return (table & ~to_byte_mask(no_split_chars)).ravel()


def _is_supported(definition: dict) -> bool:
    steps = []
    for stage, sequence_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        if step := definition.get(stage):
            steps += step.get(sequence_key, [step])
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    matching_rules = (
        "single_word",
        "lstrip",
        "rstrip",
        *["normalized"] * bool(definition.get("normalizer")),
    )
    return (
        model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "unk_token", "continuing_subword_prefix", "ignore_merges"),
            )
        )
        and any(step["type"] == "ByteLevel" for step in steps)
        and all(
            any(step | supported == step for supported in _SUPPORTED_STEPS)
            for step in steps
        )
        and not any(token[rule] for token in added_tokens for rule in matching_rules)
        and not any(
            a is not b and a["content"] in b["content"]
            for a in added_tokens
            for b in added_tokens
        )
    )
