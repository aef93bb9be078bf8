"""CSV dialects for spreadsheet and database exports: delimiter, encoding and decimal mark."""

import codecs
import string
from dataclasses import dataclass

from tractmark.functions.basics import Sql, quoted
from tractmark.sources.errors import InputError

_ALLOWED_DELIMITERS = set(string.punctuation + "\t") - set('".')
_ASCII = bytes(range(128))
_BEYOND_ASCII = bytes(range(128, 256))
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


@dataclass(frozen=True)
class Dialect:
    """CSV format options. Raises :class:`InputError` if the format cannot be read in blocks.

    ``encoding`` must be UTF-8 or a single-byte, ASCII-compatible code page such as ``cp1252``. These
    are splittable: a task can find line boundaries without reading from the start of the file.
    """

    delimiter: str = ","
    encoding: str = "UTF-8"
    decimal_mark: str = "."

    def __post_init__(self) -> None:
        if self.delimiter not in _ALLOWED_DELIMITERS:
            raise InputError(f"{self.delimiter!r} cannot separate fields")
        if self.decimal_mark not in (".", ","):
            raise InputError(f"{self.decimal_mark!r} is no decimal mark")
        try:
            characters = (_ASCII + _BEYOND_ASCII).decode(self.encoding, "replace")
        except LookupError:
            raise InputError(f"{self.encoding!r} is no known encoding") from None
        if len(characters) != 256 or not characters.startswith(_ASCII.decode()):
            raise InputError(
                f"{self.encoding} is neither UTF-8 nor a one-byte code page that extends ASCII"
            )

    @property
    def separator(self) -> str:
        """Regex matching the delimiter."""
        return rf"\x{ord(self.delimiter):02X}"

    @property
    def field(self) -> str:
        """Regex matching a field. A quote opens a value only at its start and is otherwise literal."""
        return rf'(?: *+"[^"]*+(?:""[^"]*+)*+"| *+(?!"))[^{self.separator}]*+'

    @property
    def quotes_closed(self) -> str:
        """Regex matching text that does not end inside a quoted value."""
        return rf"^{self.field}(?:{self.separator}{self.field})*+\z"

    def decoded(self, raw: Sql) -> Sql:
        """Return SQL that decodes ``raw``, replacing invalid bytes with U+FFFD."""
        if self._is_utf8:
            return f"make_valid_utf8({raw})"
        latin1_chars = _BEYOND_ASCII.decode("latin-1")
        target_chars = _BEYOND_ASCII.decode(self.encoding, "replace")
        return f"translate(decode(binary({raw}), 'ISO-8859-1'), {quoted(latin1_chars)}, {quoted(target_chars)})"

    def is_garbled(self, raw: Sql) -> Sql:
        """Return SQL that checks whether ``raw`` contains bytes that are invalid in this encoding."""
        if self._is_utf8:
            return f"NOT is_valid_utf8({raw})"
        return f"contains({self.decoded(raw)}, {quoted(_REPLACEMENT_CHAR)})"

    def with_decimal_point(self, number: Sql) -> Sql:
        return (
            number
            if self.decimal_mark == "."
            else f"replace({number}, {quoted(self.decimal_mark)}, '.')"
        )

    @property
    def _is_utf8(self) -> bool:
        return codecs.lookup(self.encoding).name.startswith("utf-8")


DEFAULT_DIALECT = Dialect()
