"""Constants and postcode helpers for the region that the lake covers: North West England."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_extract, upper

from tarnhouse.functions.geo import BoundingBox
from tarnhouse.functions.parsing import as_column

AIRSPACE = "NW_ENGLAND"

# The region's postcode area prefixes. A district is an area followed by a number from 1 to 99.
POSTCODE_AREAS = (
    "M",
    "BL",
    "OL",
    "SK",
    "WN",
    "WA",
    "L",
    "CH",
    "BB",
    "PR",
    "FY",
    "LA",
    "CA",
    "CW",
)
LAST_DISTRICT = 99

AIRPORT_BOX = BoundingBox(south=52.5, north=55.0, west=-4.0, east=-1.5)
LANDSCAPE_BOX = BoundingBox(south=53.0, north=55.8, west=-3.6, east=-1.8)

# ICAO codes of the key airports for the region.
KEY_AIRPORTS = ("EGCC", "EGGP", "EGNR", "EGCB", "EGNH", "EGNC", "EGNM", "EGTC")

# Maps the sightings service's region codes to county names.
COUNTIES = {
    "GB-ENG-LAN": "Lancashire",
    "GB-ENG-CMA": "Cumbria",
    "GB-ENG-GTM": "Greater Manchester",
    "GB-ENG-MSY": "Merseyside",
    "GB-ENG-CHE": "Cheshire",
}

# Fallback habitat for species not listed by any protected site.
DEFAULT_HABITAT_ID = "general_nw"
DEFAULT_HABITAT_NAME = "General NW England"

_AREA_PATTERN = f"^({'|'.join(POSTCODE_AREAS)})"


def is_regional_postcode(postcode: Column | str) -> Column:
    """Check whether a postcode starts with a regional area and a digit, ignoring case: 'L1' does, 'LS1' doesn't."""
    return upper(postcode).rlike(_AREA_PATTERN + r"\d")


def extract_postcode_area(district: Column | str) -> Column:
    """Extract the area from a regional district, such as 'WN' from 'WN8'. Return null for any other value."""
    return nullif(
        regexp_extract(as_column(district), _AREA_PATTERN + r"[1-9]\d?\z", 1), lit("")
    )
