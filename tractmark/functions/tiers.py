"""Confidence tiers and bands that map each geocoder's confidence measure to a common scale.

The expressions read the candidate columns ``geocoder``, ``postgis_rating``, ``degauss_precision``
and ``result_count``.
"""

from dataclasses import dataclass

from tractmark.functions.basics import Sql, decoded

PERFECT_RATING = 1
RANGE_MATCH = 2
GOOD_RATING = 3
NOMINATIM_MATCH = 4
STREET_MATCH = 5
POOR_RATING = 6
NO_TIER = 999

TIER_LABELS = {
    PERFECT_RATING: "PostGIS, perfect rating",
    RANGE_MATCH: "DeGAUSS, range match",
    GOOD_RATING: "PostGIS, rating within the limit",
    NOMINATIM_MATCH: "Nominatim",
    STREET_MATCH: "DeGAUSS, street match",
    POOR_RATING: "PostGIS, rating above the limit",
    NO_TIER: "Not acceptable",
}


@dataclass(frozen=True)
class TierRules:
    """Rules for ranking candidates. A lower tier means higher confidence."""

    rating_limit: int = 20
    use_nominatim: bool = True
    single_results_only: bool = True
    tier_above_limit: int = NO_TIER

    def tier(self) -> Sql:
        """Build the tier expression for a candidate row. A null rating or precision matches no rule."""
        tier_by_geocoder = f"""CASE geocoder
            WHEN 'postgis' THEN CASE
                WHEN postgis_rating = 0 THEN {PERFECT_RATING}
                WHEN postgis_rating <= {self.rating_limit} THEN {GOOD_RATING}
                WHEN postgis_rating > {self.rating_limit} THEN {self.tier_above_limit}
            END
            WHEN 'degauss' THEN CASE degauss_precision
                WHEN 'range' THEN {RANGE_MATCH}
                WHEN 'street' THEN {STREET_MATCH}
            END
            WHEN 'nominatim' THEN {NOMINATIM_MATCH if self.use_nominatim else NO_TIER}
        END"""
        tier = f"coalesce({tier_by_geocoder}, {NO_TIER})"
        return (
            f"if(result_count > 1, {NO_TIER}, {tier})"
            if self.single_results_only
            else tier
        )


STANDARD_RULES = TierRules()
TWO_GEOCODER_RULES = TierRules(rating_limit=10, use_nominatim=False)
ALL_RESULTS_RULES = TierRules(
    rating_limit=10, single_results_only=False, tier_above_limit=POOR_RATING
)


def tier_label(tier: Sql) -> Sql:
    return decoded(
        f"string({tier})", {str(number): label for number, label in TIER_LABELS.items()}
    )


def evaluation_tier() -> Sql:
    """Return a single result's standard tier, or ``NO_TIER`` if its tract cannot be evaluated.

    Null for responses with multiple results.
    """
    single_result_tier = (
        f"if(gc_tract_correct IS NULL, {NO_TIER}, {STANDARD_RULES.tier()})"
    )
    return f"if(result_count = 1, {single_result_tier}, NULL)"


def confidence_band() -> Sql:
    """Build a label from the geocoder name and, if present, its match type or rating bucket."""
    rating_bucket = """CASE
        WHEN postgis_rating = 0 THEN '0'
        WHEN postgis_rating <= 20 THEN '1-20'
        WHEN postgis_rating > 20 THEN '>20'
    END"""
    return f"concat_ws(' ', geocoder, degauss_precision, {rating_bucket})"
