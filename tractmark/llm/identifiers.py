"""Detection of direct personal identifiers (PII): email addresses, IP addresses, card and phone numbers."""

import re
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc


class Mention(NamedTuple):
    """An identifier found in a text. Offsets are in code points, and ``value`` is the normalized form."""

    kind: str
    start: int
    end: int
    value: str


def _normalize_email(text: str) -> str | None:
    return text.lower() if "@" in text else None


def _normalize_ip(text: str) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return (
        ".".join(octets)
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        else None
    )


def _normalize_card(text: str) -> str | None:
    digits = re.sub("[^0-9]", "", text)
    if not 16 <= len(digits) <= 19:
        return None
    luhn_sum = sum(
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(reversed(digits))
    )
    return digits if luhn_sum % 10 == 0 else None


def _normalize_phone(text: str) -> str | None:
    digits = re.sub("[^0-9]", "", text)
    return digits if 8 <= len(digits) <= 15 else None


# Per kind: a prefilter regex that matches every text with a mention, the full pattern, and a validating normalizer.
# No pattern is retried inside a run of characters it has already failed on, so matching is linear-time on any input.
_RULES: dict[str, tuple[str, str, Callable[[str], str | None]]] = {
    "email": (
        r"@[A-Za-z0-9-]+\.",
        r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++)?",
        _normalize_email,
    ),
    "ip": (
        r"\.[0-9]+\.[0-9]+\.[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _normalize_ip,
    ),
    "card": (r"[0-9]([ -]?[0-9]){15}", r"[0-9](?:[ -]?[0-9])++", _normalize_card),
    "phone": (r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _normalize_phone),
}
IDENTIFIER_KINDS = tuple(_RULES)


def find_mentions(texts: pa.Array) -> dict[int, list[Mention]]:
    """Return the mentions in each text, keyed by row index. Texts without mentions are omitted.

    Matches are leftmost and do not overlap within a kind. A match that fails validation is discarded entirely.
    """
    mentions: dict[int, list[Mention]] = {}
    for kind, (prefilter, pattern, normalize) in _RULES.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter)
        ).to_pylist():
            for match in re.finditer(pattern, texts[row].as_py()):
                if value := normalize(match[0]):
                    mentions.setdefault(row, []).append(
                        Mention(kind, *match.span(), value)
                    )
    return mentions
