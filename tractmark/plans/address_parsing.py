"""Parse single-line US addresses into standard postal components.

Components are extracted sequentially, starting with the most reliable patterns.
The remaining text becomes the street name, so only the country is ever discarded.
"""

from pyspark.sql import DataFrame

from tractmark.functions.addresses import (
    DIRECTIONS,
    HOUSE_NUMBER_PATTERN,
    PO_BOX_PATTERN,
    STATES,
    STREET_SUFFIXES,
    UNIT_TYPES,
    abbreviate,
    any_spelling,
)
from tractmark.functions.basics import Sql, aliased_columns, quoted, with_columns
from tractmark.functions.text import normalize_spaces

_DIRECTION, _SUFFIX, _UNIT, _STATE = map(
    any_spelling, (DIRECTIONS, STREET_SUFFIXES, UNIT_TYPES, STATES)
)
_UNIT_NUMBER = r"[^ ,0-9]{0,2}[0-9][^ ,]*|[A-Z]"
# Both words of "Cove Rd" belong to the street, but in "St St Louis" the second word belongs to the city.
_STREET_END = rf"{_SUFFIX}\b(?:(?<! ST| AVE| RD| DR| LN| BLVD) {_SUFFIX}\b)?+(?: (?:[NS][EW]?|[EW])\b)?+"
_STREET_LINE = rf"(?>.*?BOX [0-9]++|\S+ \S.*? {_STREET_END}(?:,? {_UNIT}(?: |(?<=#))(?:{_UNIT_NUMBER})\b)?+)"
_ZIP = r"[0-9]{3,5}(?:-[0-9]{4})?"
_STATE_AND_ZIP = rf"{_STATE}(?:, {_ZIP})?$"
# CT and NE also abbreviate Court and Northeast, so they only match before a ZIP code from that state.
_STATE_CODE_BEFORE_ZIP = (
    rf"(?!CT, (?!06)|NE, (?!6[89]))(?:{'|'.join(STATES.values())}), {_ZIP}"
)
_BEFORE_CITY = rf"(?:.*, |{_STREET_LINE} |(?=[^0-9]*+{_ZIP}$))"
_NUMBERED_TOWN = rf"(?:(?<=, )[0-9]++ (?!.*\b{_SUFFIX}$))?"

# (pattern, replacement) pairs that drop the country and insert missing commas before ZIP code, state and city.
_PUNCTUATION_REPLACEMENTS = (
    (r"(?:,? (?:USA|UNITED STATES(?: OF AMERICA)?)|(?:, |(?<=[0-9]{4}) )US)$", ""),
    (r"(?<!,|BOX|APT|UNIT|STE|SUITE|#) ([0-9]{5}(?:-[0-9]{4})?)$", ", $1"),
    # Without a trailing ZIP code, CT and NE are treated as Court and Northeast.
    (
        rf"^({_BEFORE_CITY}(?!{_STATE_AND_ZIP})[^,]+?) (?!CT$|NE$)({_STATE_AND_ZIP})",
        "$1, $2",
    ),
    (
        rf"^({_STREET_LINE}) (?!(?:&|@|AT|AND) )([A-Z][^,0-9]*+, {_STATE_AND_ZIP})",
        "$1, $2",
    ),
    # With no street suffix, the state is only detected before a ZIP code, and the city after a name like Broadway.
    (rf"(?<!,) ({_STATE_CODE_BEFORE_ZIP})$", ", $1"),
    (
        rf"^(\S+ (?:{_DIRECTION} )?\S+WAY) (?![^,]*\b{_SUFFIX}\b)([A-Z][^,0-9]*+, {_STATE_AND_ZIP})",
        "$1, $2",
    ),
)

# Patterns in the order they are applied, each with the output columns for its capture groups.
_EXTRACTION_STEPS = (
    (r"(?:^|, |(?<=, [A-Z]{2}) )([0-9]{3,5})(?:-([0-9]{4}))?$", ("zip5", "zip4")),
    (rf"(?:^|, )([A-Z]{{2}}|{_STATE})$", ("state_abbr",)),
    (
        rf"(?:, (?!{_UNIT} [A-Z]$)|^(?!.* {_SUFFIX}$))({_NUMBERED_TOWN}[^,0-9]++)$",
        ("city",),
    ),
    (rf",? ({_UNIT})(?: |(?<=#))({_UNIT_NUMBER})(?=,|$)", ("unit_type", "unit_number")),
    (rf"(?:,? )?{PO_BOX_PATTERN} ?([0-9][^ ,]*)", ("po_box",)),
    (r'(?:, | (?=["(]))(.+)$', ("remark",)),
    (rf"^({HOUSE_NUMBER_PATTERN}(?: [0-9]/[0-9])?)(?: |$)", ("house_number",)),
    (r" (?:&|@|AT|AND) (.+)$", ("cross_street",)),
    (rf"^({_DIRECTION}) (?!{_SUFFIX}(?: {_DIRECTION})?$)", ("predirectional",)),
    (rf" ({_DIRECTION})$", ("postdirectional",)),
    (rf" ({_SUFFIX})$", ("street_suffix",)),
)

_ADDRESS_KIND_EXPR = """CASE
    WHEN po_box IS NOT NULL THEN 'po_box'
    WHEN cross_street IS NOT NULL THEN 'intersection'
    WHEN rest != '' AND house_number IS NOT NULL THEN 'street_address'
    WHEN rest != '' THEN 'street'
    WHEN coalesce(city, state_abbr, zip5) IS NOT NULL THEN 'locality'
    ELSE 'missing'
END"""


def address_components(locations: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse ``location_source_value`` into uppercase components with standard abbreviations.

    ``address_kind`` holds the address type. Three- and four-digit ZIP codes are left-padded to restore
    leading zeros stripped by spreadsheets. ``passthrough_cols`` are included unchanged.
    """
    normalized = f"regexp_replace({normalize_spaces('upper(location_source_value)')}, ' ?,[ ,]*', ', ')"
    address_expr = f"trim(BOTH ', ' FROM replace({normalized}, '.'))"
    for pattern, replacement in _PUNCTUATION_REPLACEMENTS:
        address_expr = (
            f"regexp_replace({address_expr}, {quoted(pattern)}, {quoted(replacement)})"
        )
    parsed = locations.select(
        "location_id", *passthrough_cols, *aliased_columns(rest=address_expr)
    )
    for pattern, components in _EXTRACTION_STEPS:
        parsed = _extract_components(parsed, pattern, components)
    components = aliased_columns(
        address_kind=_ADDRESS_KIND_EXPR,
        house_number="house_number",
        predirectional=abbreviate("predirectional", DIRECTIONS),
        street_name="nullif(trim(rest), '')",
        street_suffix=abbreviate("street_suffix", STREET_SUFFIXES),
        postdirectional=abbreviate("postdirectional", DIRECTIONS),
        cross_street="cross_street",
        unit_type=abbreviate("unit_type", UNIT_TYPES),
        unit_number="unit_number",
        po_box="po_box",
        remark="remark",
        city="city",
        state_abbr=abbreviate("state_abbr", STATES),
        zip5="lpad(zip5, 5, '0')",
        zip4="zip4",
    )
    return parsed.select("location_id", *passthrough_cols, *components)


def _extract_components(
    parsed: DataFrame, pattern: str, components: tuple[str, ...]
) -> DataFrame:
    """Extract capture groups and remove the match from ``rest``. Non-matching rows are searched only once."""
    first, *others = components

    def extract_group(group: int) -> Sql:
        return f"nullif(regexp_extract(rest, {quoted(pattern)}, {group}), '')"

    return with_columns(
        with_columns(parsed, **{first: extract_group(1)}),
        rest=f"if({first} IS NULL, rest, regexp_replace(rest, {quoted(pattern)}, ''))",
        **{
            name: f"if({first} IS NULL, NULL, {extract_group(group)})"
            for group, name in enumerate(others, 2)
        },
    )
