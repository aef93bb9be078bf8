"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re
import time
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import collect_as_dict, frame, collect_sorted_rows
from tests.llm.corpus import documents
from tractmark.llm import queries
from tractmark.llm.identifiers import IDENTIFIER_KINDS, find_mentions
from tractmark.llm.protected_names import ProtectedNames
from tractmark.llm.sanitise import revealing_terms, sanitised_text, with_private_spans

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [*"a.@+- (1é", "255.", "256", "0.", "4111 1111 ", "1111-1111", "x@y.z"]
FILLER_WORDS = [f"word{letter}" for letter in "abcdefghijklmnopqrstuvwxyzé"]


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, match: str) -> bool:
        digits = [int(character) for character in match if character.isdigit()]
        luhn = sum(digits[::-2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
        )
        return {
            "email": lambda: True,
            "ip": lambda: max(map(int, match.split("."))) <= 255,
            "card": lambda: 16 <= len(digits) <= 19 and luhn % 10 == 0,
            "phone": lambda: 8 <= len(digits) <= 15,
        }[kind]()

    matches = (
        (kind, match)
        for kind in REFERENCE_PATTERNS
        for match in re.finditer(REFERENCE_PATTERNS[kind], text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def reference_disclosures(
    texts: list[str], window: int, min_support: int
) -> dict[str, float]:
    term_counts = Counter()
    cooccurrences = Counter()
    contexts = defaultdict(set)
    window_totals = Counter()
    for text in texts:
        matches = list(re.finditer(r"[^\W_]+", text))
        terms, entity_positions = [match[0].lower() for match in matches], set()
        term_counts.update(terms)
        for _, start, end in reference_spans(text):
            in_span = [
                pos
                for pos, match in enumerate(matches)
                if match.end() > start and match.start() < end
            ]
            in_window = (
                pos
                for pos in range(len(terms))
                if in_span[0] - window <= pos <= in_span[-1] + window
            )
            entity_positions |= {(text[start:end], pos) for pos in in_window}
        for entity, pos in entity_positions:
            window_totals[entity] += 1
            cooccurrences[entity, terms[pos]] += 1
            contexts[entity, terms[pos]].add(
                (terms[max(pos - 1, 0)], terms[min(pos + 1, len(terms) - 1)])
            )
    disclosures = defaultdict(list)
    for (entity, term), term_contexts in contexts.items():
        if len(term_contexts) >= min_support:
            prior = window_totals[entity] / term_counts.total()
            posterior = len(term_contexts) / (
                len(term_contexts) + term_counts[term] - cooccurrences[entity, term]
            )
            disclosures[term].append(math.log(posterior / prior) / -math.log(prior))
    return {term: max(values) for term, values in disclosures.items()}


def embed_in_filler(rng: random.Random, *terms: str) -> str:
    return " ".join(
        word
        for term in ("", *terms)
        for word in (term, *rng.choices(FILLER_WORDS, k=2))
    ).strip()


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(3)
    identifying = [
        embed_in_filler(rng, "Zoë", "02139", "z.q@example.org", "oboist")
        for _ in range(6)
    ]
    frequent_ip = [
        embed_in_filler(rng, "10.0.0.1", rng.choice(FILLER_WORDS)) for _ in range(150)
    ]
    background = [
        embed_in_filler(rng, f"021{i % 20 + 40}", "pianist", *FILLER_WORDS)
        for i in range(300)
    ]
    duplicates = ["Only once near +1 (555) 010-9999, quaintly."] * 9
    return [
        *identifying,
        "Ask ZOË 😀 about it.",
        *frequent_ip,
        *background,
        *duplicates,
    ]


@settings(max_examples=1_500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30))
def test_mentions_match_reference_patterns(fragments):
    text = "".join(fragments)
    assert [
        mention[:3] for mention in find_mentions(pa.array([text])).get(0, [])
    ] == reference_spans(text)


def test_long_character_runs_are_scanned_in_linear_time():
    text = " ".join(
        [
            "a" * 300_000,
            "7" * 300_000,
            "0" * 9_000 + "1.2.3.4",
            "+1" + "(" * 300_000,
            "a@b.c",
        ]
    )
    start_time = time.perf_counter()
    assert [mention.value for mention in find_mentions(pa.array([text]))[0]] == [
        "a@b.c",
        "1.2.3.4",
    ]
    assert time.perf_counter() - start_time < 5


def test_disclosure_scores_match_brute_force(spark, texts):
    terms_df = revealing_terms(
        documents(spark, list(enumerate(texts))), threshold=-100, window=4
    )
    actual = {
        term: score
        for term, score in collect_as_dict(terms_df, "term", "disclosure").items()
        if "*" not in term
    }
    assert actual == pytest.approx(
        reference_disclosures(texts, window=4, min_support=2)
    )


def test_revealing_terms_are_generalised_or_removed_and_clean_texts_are_unchanged(
    spark, texts
):
    taxonomy = [
        ("Oboist", ["reed player", "musician"]),
        ("pianist", ["musician"]),
        (None, None),
    ]
    taxonomy = frame(spark, taxonomy, "term string, broader array<string>")
    annotated_df = with_private_spans(
        documents(spark, list(enumerate(texts))), taxonomy=taxonomy
    )
    sanitised = dict(annotated_df.select("doc_id", sanitised_text()).collect())

    replacements = {
        "Zoë": "",
        "02139": "021**",
        "z.q@example.org": "[EMAIL]",
        "oboist": "musician",
    }
    assert sanitised[0] == " ".join(
        replacements.get(word, word) for word in texts[0].split()
    )
    assert sanitised[6] == "Ask  😀 about it."
    assert sanitised[7] == texts[7].replace("10.0.0.1", "[IP]")
    assert [sanitised[doc_id] for doc_id in range(157, 457)] == texts[157:457]
    assert sanitised[457] == "Only once near [PHONE], quaintly."


def make_protected_names(spark, *rows: tuple, **limits: int) -> ProtectedNames:
    return ProtectedNames(
        frame(spark, list(rows), "name string, kind string, entity string"), **limits
    )


def test_protected_names_match_leftmost_longest_reference_regex(spark):
    rng = random.Random(8)
    names = ["a b é a", "b b b", "é a", "a b", "ab", "é"]
    edge_cases = [
        (None, "x", "x"),
        ("b", None, "x"),
        ("?", "x", None),
        ("AB", "y", None),
    ]
    protected = make_protected_names(
        spark, *((name, "x", None) for name in names), *edge_cases
    )
    texts = [
        "".join(rng.choices([*"abéAÉ", " ", " ", "-", "\n😀"], k=rng.randint(0, 40)))
        for _ in range(900)
    ]
    pattern = re.compile(
        rf"\b(?:{'|'.join(names)})\b".replace(" ", r"\W+"), re.IGNORECASE
    )
    expected = [
        (row, "x", *match.span())
        for row, text in enumerate(texts)
        for match in pattern.finditer(text)
    ]
    assert (
        [(row, *mention[:3]) for row, mention in protected.find(pa.array(texts))]
        == expected
        != []
    )
    assert not list(make_protected_names(spark).find(pa.array(texts)))
    with pytest.raises(ValueError, match="too many"):
        make_protected_names(spark, ("a" * 200, "x", None), max_bytes=200)


def test_term_support_is_aggregated_across_entity_aliases(spark):
    rng = random.Random(4)
    texts = [embed_in_filler(rng, name, "Zolvex") for name in ("grey\nFever", "GFV")]
    texts += [
        embed_in_filler(rng, "fever", "grey", "aspirin", *FILLER_WORDS)
        for _ in range(100)
    ]
    input_df = documents(spark, [*enumerate(texts), (200, None), (201, "")])
    drugs = [("zolvex", ["drug"]), ("aspirin", ["drug"])]
    taxonomy = frame(spark, drugs, "term string, broader array<string>")

    def sanitise_texts(entity: str | None) -> list[str]:
        protected = make_protected_names(
            spark, ("Grey fever", "disease", entity), ("gfv", "disease", entity)
        )
        annotated_df = with_private_spans(
            input_df, taxonomy=taxonomy, protected=protected
        )
        return [
            text
            for _, text in collect_sorted_rows(
                annotated_df.select("doc_id", sanitised_text())
            )
        ]

    masked = [re.sub("grey\nFever|GFV", "[DISEASE]", text) for text in texts]
    assert sanitise_texts(None) == [*masked, None, ""]
    assert sanitise_texts("D17") == [
        *(text.replace("Zolvex", "drug") for text in masked),
        None,
        "",
    ]


def test_edge_case_rows_are_sanitised_and_columns_are_preserved(spark):
    long_text = "é " * 1_500_000 + "a@b.c"
    overlapping = "😀 +1 10.20.30.40 or 4111-1111-1111-1111"
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, overlapping),
        (4, overlapping),
        (4, "?"),
        (None, "a@b.c"),
    ]
    input_df = documents(spark, rows).withColumnRenamed("item", "spans")
    annotated_df = with_private_spans(input_df, min_support=3)
    assert annotated_df.columns == input_df.columns
    assert collect_sorted_rows(
        annotated_df.select("doc_id", sanitised_text(), "spans.start")
    ) == [
        (1, None, []),
        (2, "", []),
        (3, long_text.replace("a@b.c", "[EMAIL]"), [3_000_000]),
        (4, "?", []),
        *[(4, "😀 [PHONE] or [CARD]", [2, 5, 20])] * 2,
        (None, "[EMAIL]", [0]),
    ]
    assert with_private_spans(input_df.limit(0)).isEmpty()


def test_personal_data_query_matches_reference_patterns(spark, data_dir, duck):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, data_dir).collect()
    }
    for doc_id, text in duck.sql("SELECT doc_id, text FROM documents").fetchall():
        spans, row = reference_spans(text or ""), rows_by_id.pop(doc_id)
        serialised = ",".join(":".join(map(str, span)) for span in spans)
        assert [row[f"n_{kind}"] for kind in IDENTIFIER_KINDS] == [
            sum(span[0] == kind for span in spans) for kind in IDENTIFIER_KINDS
        ]
        assert row.base_sha256 == hashlib.sha256(
            serialised.encode()
        ).hexdigest() and row.spans.startswith(serialised)
    assert not rows_by_id
