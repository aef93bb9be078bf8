"""Request formats and response field mappings for the supported geocoders."""

from collections.abc import Mapping
from dataclasses import dataclass

from tractmark.functions.basics import Sql, quoted


@dataclass(frozen=True)
class Geocoder:
    """A geocoding service's request format and result fields."""

    name: str
    path: str
    # Query parameters in request order, each a SQL expression over the location table.
    parameters: Mapping[str, Sql]
    longitude_field: str
    # Maps each confidence column of the common candidate table to its source field in the result.
    confidence_fields: Mapping[str, str]
    # The result fields that contain the matched house number, street and ZIP code.
    matched_fields: Mapping[str, str]

    @property
    def table(self) -> str:
        """The name of the table that stores this geocoder's results."""
        return f"{self.name}_gc"


POSTGIS = Geocoder(
    name="postgis",
    path="latlong",
    parameters={"q": "location_source_value"},
    longitude_field="long",
    confidence_fields={"postgis_rating": "rating"},
    matched_fields={},
)
DEGAUSS = Geocoder(
    name="degauss",
    path="degausslatlong",
    parameters={"q": "location_source_value"},
    longitude_field="lon",
    confidence_fields={"degauss_precision": "precision", "degauss_score": "score"},
    matched_fields={"matched_street": "street", "matched_zip": "zip"},
)
NOMINATIM = Geocoder(
    name="nominatim",
    path="search",
    parameters={
        "street": "address_1",
        "city": "city",
        "state": "state",
        "country": quoted("United States"),
        "postalcode": "zip",
        "addressdetails": quoted("1"),
        "format": quoted("json"),
    },
    longitude_field="lon",
    confidence_fields={},
    matched_fields={
        "matched_number": "address.house_number",
        "matched_street": "address.road",
        "matched_zip": "address.postcode",
    },
)

GEOCODERS = {geocoder.name: geocoder for geocoder in (POSTGIS, DEGAUSS, NOMINATIM)}
ALL_GEOCODERS = tuple(GEOCODERS)

# DeGAUSS match types from finest to coarsest, and the street-level subset.
PRECISIONS = ("range", "street", "intersection", "zip", "city")
STREET_LEVEL_PRECISIONS = ("range", "street")

# HTTP status codes: success, and the two retryable ones (rate limited, service unavailable).
STATUS_OK = 200
BUSY_STATUSES = (429, 503)


def get_geocoder(name: str) -> Geocoder:
    if name not in GEOCODERS:
        raise ValueError(
            f"unknown geocoder {name!r}; choose from {', '.join(GEOCODERS)}"
        )
    return GEOCODERS[name]
