"""SQL expressions and USPS lookup tables for validating and normalizing US addresses."""

from collections.abc import Mapping

from tractmark.functions.basics import Sql, decoded, quoted
from tractmark.functions.text import normalize_spaces

# Matches PO box variants after periods have been removed.
PO_BOX_PATTERN = r"(?i)(?<![A-Z0-9])(?:PO BOX|P O BOX|POBOX|POST OFFICE BOX)(?![A-Z])"
# Digits, optionally followed by one letter or by a hyphen and digits.
HOUSE_NUMBER_PATTERN = r"[0-9]++(?:[A-Za-z]|-[0-9]++)?"

# Standard abbreviations from USPS Publication 28, keyed by the full word.
DIRECTIONS = {
    "NORTH": "N",
    "NORTHEAST": "NE",
    "EAST": "E",
    "SOUTHEAST": "SE",
    "SOUTH": "S",
    "SOUTHWEST": "SW",
    "WEST": "W",
    "NORTHWEST": "NW",
}
STREET_SUFFIXES = {
    "ALLEY": "ALY",
    "ANNEX": "ANX",
    "ARCADE": "ARC",
    "AVENUE": "AVE",
    "BEND": "BND",
    "BLUFF": "BLF",
    "BOULEVARD": "BLVD",
    "BYPASS": "BYP",
    "CAUSEWAY": "CSWY",
    "CIRCLE": "CIR",
    "COMMONS": "CMNS",
    "COURT": "CT",
    "COVE": "CV",
    "CRESCENT": "CRES",
    "CROSSING": "XING",
    "DRIVE": "DR",
    "ESTATES": "ESTS",
    "EXPRESSWAY": "EXPY",
    "EXTENSION": "EXT",
    "FREEWAY": "FWY",
    "GATEWAY": "GTWY",
    "GLEN": "GLN",
    "GROVE": "GRV",
    "HEIGHTS": "HTS",
    "HIGHWAY": "HWY",
    "HOLLOW": "HOLW",
    "JUNCTION": "JCT",
    "KNOLL": "KNL",
    "LANDING": "LNDG",
    "LANE": "LN",
    "LOOP": "LOOP",
    "MALL": "MALL",
    "MANOR": "MNR",
    "MEWS": "MEWS",
    "MOTORWAY": "MTWY",
    "OVAL": "OVAL",
    "OVERPASS": "OPAS",
    "PARKWAY": "PKWY",
    "PASS": "PASS",
    "PASSAGE": "PSGE",
    "PATH": "PATH",
    "PIKE": "PIKE",
    "PLACE": "PL",
    "PLAZA": "PLZ",
    "POINT": "PT",
    "RIDGE": "RDG",
    "ROAD": "RD",
    "ROUTE": "RTE",
    "ROW": "ROW",
    "RUN": "RUN",
    "SKYWAY": "SKWY",
    "SPUR": "SPUR",
    "SQUARE": "SQ",
    "STREET": "ST",
    "TERRACE": "TER",
    "THROUGHWAY": "TRWY",
    "TRACE": "TRCE",
    "TRAIL": "TRL",
    "TURNPIKE": "TPKE",
    "VIADUCT": "VIA",
    "WALK": "WALK",
    "WAY": "WAY",
}
# The remaining Publication 28 suffixes, each followed by its abbreviation. In a single-line address
# they are more often part of a name, so they are only used for street comparison.
_RARE_STREET_SUFFIXES_TEXT = """
    BAYOU BYU, BEACH BCH, BLUFFS BLFS, BOTTOM BTM, BRANCH BR, BRIDGE BRG, BROOK BRK, BROOKS BRKS, BURG BG,
    BURGS BGS, CAMP CP, CANYON CYN, CAPE CPE, CENTER CTR, CENTERS CTRS, CIRCLES CIRS, CLIFF CLF, CLIFFS CLFS,
    CLUB CLB, COMMON CMN, CORNER COR, CORNERS CORS, COURSE CRSE, COURTS CTS, COVES CVS, CREEK CRK, CREST CRST,
    CROSSROAD XRD, CROSSROADS XRDS, CURVE CURV, DALE DL, DAM DM, DIVIDE DV, DRIVES DRS, ESTATE EST,
    EXTENSIONS EXTS, FALLS FLS, FERRY FRY, FIELD FLD, FIELDS FLDS, FLAT FLT, FLATS FLTS, FORD FRD, FORDS FRDS,
    FOREST FRST, FORGE FRG, FORGES FRGS, FORK FRK, FORKS FRKS, FORT FT, GARDEN GDN, GARDENS GDNS, GLENS GLNS,
    GREEN GRN, GREENS GRNS, GROVES GRVS, HARBOR HBR, HARBORS HBRS, HAVEN HVN, HILL HL, HILLS HLS, INLET INLT,
    ISLAND IS, ISLANDS ISS, JUNCTIONS JCTS, KEY KY, KEYS KYS, KNOLLS KNLS, LAKE LK, LAKES LKS, LIGHT LGT,
    LIGHTS LGTS, LOAF LF, LOCK LCK, LOCKS LCKS, LODGE LDG, MANORS MNRS, MEADOW MDW, MEADOWS MDWS, MILL ML,
    MILLS MLS, MISSION MSN, MOUNT MT, MOUNTAIN MTN, MOUNTAINS MTNS, NECK NCK, ORCHARD ORCH, PARKS PARK,
    PARKWAYS PKWY, PINE PNE, PINES PNES, PLAIN PLN, PLAINS PLNS, POINTS PTS, PORT PRT, PORTS PRTS, PRAIRIE PR,
    RADIAL RADL, RANCH RNCH, RAPID RPD, RAPIDS RPDS, REST RST, RIDGES RDGS, RIVER RIV, ROADS RDS, SHOAL SHL,
    SHOALS SHLS, SHORE SHR, SHORES SHRS, SPRING SPG, SPRINGS SPGS, SPURS SPUR, SQUARES SQS, STATION STA,
    STRAVENUE STRA, STREAM STRM, STREETS STS, SUMMIT SMT, TRACK TRAK, TRAFFICWAY TRFY, TRAILER TRLR,
    TUNNEL TUNL, UNDERPASS UPAS, UNION UN, UNIONS UNS, VALLEY VLY, VALLEYS VLYS, VIEW VW, VIEWS VWS,
    VILLAGE VLG, VILLAGES VLGS, VILLE VL, VISTA VIS, WALKS WALK, WELL WL, WELLS WLS
"""
RARE_STREET_SUFFIXES = dict(
    pair.split() for pair in _RARE_STREET_SUFFIXES_TEXT.split(",")
)
UNIT_TYPES = {
    "#": "#",
    "APARTMENT": "APT",
    "BUILDING": "BLDG",
    "DEPARTMENT": "DEPT",
    "FLOOR": "FL",
    "LOT": "LOT",
    "ROOM": "RM",
    "SPACE": "SPC",
    "SUITE": "STE",
    "TRAILER": "TRLR",
    "UNIT": "UNIT",
}
STATES = {
    "ALABAMA": "AL",
    "ALASKA": "AK",
    "AMERICAN SAMOA": "AS",
    "ARIZONA": "AZ",
    "ARKANSAS": "AR",
    "CALIFORNIA": "CA",
    "COLORADO": "CO",
    "CONNECTICUT": "CT",
    "DELAWARE": "DE",
    "DISTRICT OF COLUMBIA": "DC",
    "FLORIDA": "FL",
    "GEORGIA": "GA",
    "GUAM": "GU",
    "HAWAII": "HI",
    "IDAHO": "ID",
    "ILLINOIS": "IL",
    "INDIANA": "IN",
    "IOWA": "IA",
    "KANSAS": "KS",
    "KENTUCKY": "KY",
    "LOUISIANA": "LA",
    "MAINE": "ME",
    "MARYLAND": "MD",
    "MASSACHUSETTS": "MA",
    "MICHIGAN": "MI",
    "MINNESOTA": "MN",
    "MISSISSIPPI": "MS",
    "MISSOURI": "MO",
    "MONTANA": "MT",
    "NEBRASKA": "NE",
    "NEVADA": "NV",
    "NEW HAMPSHIRE": "NH",
    "NEW JERSEY": "NJ",
    "NEW MEXICO": "NM",
    "NEW YORK": "NY",
    "NORTH CAROLINA": "NC",
    "NORTH DAKOTA": "ND",
    "NORTHERN MARIANA ISLANDS": "MP",
    "OHIO": "OH",
    "OKLAHOMA": "OK",
    "OREGON": "OR",
    "PENNSYLVANIA": "PA",
    "PUERTO RICO": "PR",
    "RHODE ISLAND": "RI",
    "SOUTH CAROLINA": "SC",
    "SOUTH DAKOTA": "SD",
    "TENNESSEE": "TN",
    "TEXAS": "TX",
    "UTAH": "UT",
    "VERMONT": "VT",
    "VIRGIN ISLANDS": "VI",
    "VIRGINIA": "VA",
    "WASHINGTON": "WA",
    "WEST VIRGINIA": "WV",
    "WISCONSIN": "WI",
    "WYOMING": "WY",
}


def address_flag(street_line: Sql) -> Sql:
    """Return 'ok' if the street line can be geocoded to a building, otherwise a reason code."""
    normalized = normalize_spaces(street_line)
    without_periods = normalize_spaces(f"replace({street_line}, '.')")
    return f"""CASE
        WHEN coalesce(trim({street_line}), '') = '' THEN 'missing'
        WHEN {without_periods} RLIKE {quoted(PO_BOX_PATTERN)} THEN 'po_box'
        WHEN {normalized} RLIKE {quoted(f"^{HOUSE_NUMBER_PATTERN} ")} THEN 'ok'
        ELSE 'no_house_number'
    END"""


def address_key(address: Sql) -> Sql:
    """Build a match key that ignores case and spaces; null for a blank address."""
    return f"nullif(upper(replace({address}, ' ')), '')"


def any_spelling(abbreviations: Mapping[str, str]) -> str:
    """Build a regex that matches any full word or abbreviation in ``abbreviations``."""
    words = dict.fromkeys([*abbreviations, *abbreviations.values()])
    return f"(?:{'|'.join(words)})"


def abbreviate(word: Sql, abbreviations: Mapping[str, str]) -> Sql:
    """Return the standard abbreviation of an uppercase word, or the word itself if it has none."""
    return f"coalesce({decoded(word, abbreviations)}, {word})"
