"""Bronze ingestion of bird sightings, observations with photos, and freely licensed photo search results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    lit,
    replace,
    size,
    struct,
    substring,
    to_json,
    transform,
)

from tarnhouse.functions.parsing import null_to_empty, null_to_false
from tarnhouse.functions.rules import contains_any, translate_code
from tarnhouse.plans.opendata.bronze import typed_bronze
from tarnhouse.plans.opendata.region import COUNTIES
from tarnhouse.sources.feeds import LANDING_COLUMNS, Feeds

# A media licence is treated as free if its name contains one of these substrings.
FREE_LICENCES = ("cc", "public domain")

MAX_CAPTION_LENGTH = 500

_SIGHTING_SCHEMA = """struct<speciesCode string, comName string, sciName string, locName string, lat double, lng double,
    obsDt string, howMany int, obsReviewed boolean, obsValid boolean>"""
_OBSERVATION_SCHEMA = """struct<id bigint, taxon struct<id bigint, name string, preferred_common_name string>,
    photos array<struct<license_code string, url string, attribution string>>,
    geojson struct<coordinates array<double>>, observed_on string, place_guess string, quality_grade string>"""
_IMAGE_SCHEMA = """struct<url string, thumburl string, width int, height int, mime string,
    extmetadata struct<LicenseShortName struct<value string>, Artist struct<value string>,
    ImageDescription struct<value string>>>"""
_SEARCH_SCHEMA = f"struct<query struct<pages map<string, struct<title string, imageinfo array<{_IMAGE_SCHEMA}>>>>>"


@typed_bronze(Feeds(bird_sightings=_SIGHTING_SCHEMA))
def bird_sightings(records: DataFrame) -> DataFrame:
    """Flatten sightings, keeping duplicates, and add the county for the requested region code."""
    sighting = col("bird_sightings")
    return records.select(
        *LANDING_COLUMNS,
        null_to_empty(sighting["speciesCode"]).alias("species_code"),
        null_to_empty(sighting["comName"]).alias("common_name"),
        null_to_empty(sighting["sciName"]).alias("scientific_name"),
        null_to_empty(sighting["locName"]).alias("location_name"),
        sighting["lat"].alias("latitude"),
        sighting["lng"].alias("longitude"),
        null_to_empty(sighting["obsDt"]).alias("observation_date"),
        sighting["howMany"].alias("how_many"),
        null_to_false(sighting["obsReviewed"]).alias("is_reviewed"),
        null_to_false(sighting["obsValid"]).alias("is_valid"),
        col("subject").alias("region_code"),
        translate_code("subject", COUNTIES).alias("county"),
    )


def _format_display_photo(photo: Column) -> Column:
    """Build a struct of the photo's medium-size URL, licence and required attribution.

    The source provides the square thumbnail URL, so the medium-size URL is derived from it.
    """
    return struct(
        replace(null_to_empty(photo["url"]), lit("square"), lit("medium")).alias("url"),
        photo["license_code"].alias("license"),
        null_to_empty(photo["attribution"]).alias("attribution"),
    )


@typed_bronze(
    Feeds(bird_observations=_OBSERVATION_SCHEMA),
    counts={"open_photos": "coalesce(sum(cc_photos_count), 0)"},
)
def bird_observations(records: DataFrame) -> DataFrame:
    """Flatten observations, keeping duplicates, and extract their Creative Commons photos."""
    observation = col("bird_observations")
    photos = coalesce(observation["photos"], array())
    cc_photos = transform(
        F.filter(photos, lambda photo: photo["license_code"].startswith("cc")),
        _format_display_photo,
    )
    taxon = observation["taxon"]
    coordinates = observation["geojson"]["coordinates"]
    return records.withColumn("open_photos", cc_photos).select(
        *LANDING_COLUMNS,
        observation["id"].alias("observation_id"),
        taxon["id"].alias("taxon_id"),
        null_to_empty(taxon["name"]).alias("species_scientific"),
        null_to_empty(taxon["preferred_common_name"]).alias("species_common"),
        null_to_empty(observation["observed_on"]).alias("observed_on"),
        null_to_empty(observation["place_guess"]).alias("place_guess"),
        get(coordinates, 1).alias("latitude"),
        get(coordinates, 0).alias("longitude"),
        null_to_empty(observation["quality_grade"]).alias("quality_grade"),
        size(photos).alias("photos_count"),
        size("open_photos").alias("cc_photos_count"),
        col("open_photos.url").alias("cc_photo_urls"),
        to_json("open_photos").alias("cc_photos_json"),
    )


@typed_bronze(
    Feeds(photo_searches=_SEARCH_SCHEMA),
    counts={"species_covered": "count(DISTINCT species_name)"},
)
def bird_photos(searches: DataFrame) -> DataFrame:
    """Return one row per freely licensed search result, using the current revision of each image file."""
    pages_df = searches.select(
        *LANDING_COLUMNS,
        "subject",
        explode("photo_searches.query.pages").alias("page_id", "page"),
    )
    image = get("page.imageinfo", 0)
    metadata = image["extmetadata"]
    return pages_df.select(
        "record_id",
        "page_id",
        "ingest_date",
        "ingested_at",
        col("subject").alias("species_name"),
        null_to_empty("page.title").alias("title"),
        null_to_empty(image["url"]).alias("url_original"),
        null_to_empty(image["thumburl"]).alias("url_thumbnail"),
        image["width"].alias("width"),
        image["height"].alias("height"),
        null_to_empty(image["mime"]).alias("mime_type"),
        metadata["LicenseShortName"]["value"].alias("license"),
        coalesce(metadata["Artist"]["value"], lit("unknown")).alias("artist"),
        null_to_empty(
            substring(metadata["ImageDescription"]["value"], 1, MAX_CAPTION_LENGTH)
        ).alias("description"),
    ).filter(contains_any("license", FREE_LICENCES))
