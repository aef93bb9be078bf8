"""SQL expressions that classify locations by territory, rurality, tribal land and map region."""

from tractmark.functions.basics import Sql, decoded, is_one_of

# Postal abbreviations of the 50 states and the District of Columbia.
STATES_AND_DC = """
    AK AL AR AZ CA CO CT DC DE FL GA HI IA ID IL IN KS KY LA MA MD ME MI MN MO MS
    MT NC ND NE NH NJ NM NV NY OH OK OR PA RI SC SD TN TX UT VA VT WA WI WV WY
""".split()

# Primary rural-urban commuting area (RUCA) codes, mapped to (class, description).
RUCA_CODES = {
    "1": ("urban", "Core of a metropolitan area"),
    "2": ("urban", "Strong commuting into a metropolitan core"),
    "3": ("urban", "Weak commuting into a metropolitan core"),
    "4": ("nonurban", "Core of a micropolitan area"),
    "5": ("nonurban", "Strong commuting into a micropolitan core"),
    "6": ("nonurban", "Weak commuting into a micropolitan core"),
    "7": ("nonurban", "Core of a small town"),
    "8": ("nonurban", "Strong commuting into a small town"),
    "9": ("nonurban", "Weak commuting into a small town"),
    "10": ("nonurban", "Rural, with most commuting outside towns"),
    "99": ("nonurban", "Unpopulated, so without a code"),
}

TERRITORY, TRIBAL = "territory", "tribal"
URBAN = "urban nontribal"
NONURBAN = "nonurban nontribal"


def state_territory(state_abbr: Sql) -> Sql:
    """Classify an exact state or DC code as 'state or DC' and anything else, including null, as 'territory'."""
    return f"if({is_one_of(state_abbr, STATES_AND_DC)}, 'state or DC', '{TERRITORY}')"


def ruca_urban(code: Sql) -> Sql:
    """Map a RUCA code to 'urban' or 'nonurban'; null for a missing or unknown code."""
    return decoded(
        code, {key: urban_class for key, (urban_class, _) in RUCA_CODES.items()}
    )


def ruca_description(code: Sql) -> Sql:
    return decoded(
        code, {key: description for key, (_, description) in RUCA_CODES.items()}
    )


def location_class(state_or_territory: Sql, tribal: Sql, urban: Sql) -> Sql:
    """Classify a location in order of precedence: territory, tribal land, rurality. Null if none applies."""
    return f"""CASE
        WHEN {state_or_territory} = '{TERRITORY}' THEN '{TERRITORY}'
        WHEN {tribal} = '{TRIBAL}' THEN '{TRIBAL}'
        WHEN {urban} = 'urban' THEN '{URBAN}'
        WHEN {urban} = 'nonurban' THEN '{NONURBAN}'
    END"""


def state_fips(geoid: Sql) -> Sql:
    """Extract the state FIPS code, the first two digits of a county or tract GEOID."""
    return f"left({geoid}, 2)"


def map_pane(tract_geoid: Sql) -> Sql:
    """Return the map pane for a tract. Outlying areas have state FIPS codes of 60 and above."""
    state_code = f"try_cast({state_fips(tract_geoid)} AS INT)"
    return f"""CASE
        WHEN {state_code} = 2 THEN 'Alaska'
        WHEN {state_code} = 15 THEN 'Hawaii'
        WHEN {state_code} = 60 THEN 'American Samoa'
        WHEN {state_code} IN (72, 78) THEN 'Puerto Rico & USVI'
        WHEN {state_code} > 60 THEN 'Guam & Northern Marianas'
        ELSE 'Continental US'
    END"""
