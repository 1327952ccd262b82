"""Reports on bird species across all sources and on protected habitat sites."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    avg,
    coalesce,
    col,
    collect_set,
    cos,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    hypot,
    lit,
    lower,
    max_by,
    mode,
    month,
    nullif,
    sin,
    sort_array,
    struct,
)

from tarnhouse.functions.dates import date_literal
from tarnhouse.functions.parsing import (
    is_non_empty,
    null_to_empty,
    or_zero,
    parse_date,
    trimmed,
)
from tarnhouse.operators.combining import union_all
from tarnhouse.operators.nearest import POSITION_COLUMNS
from tarnhouse.operators.numbering import rank_in_groups
from tarnhouse.operators.ranking import latest
from tarnhouse.operators.rollups import roll_up_hierarchy
from tarnhouse.plans.model import Setting, gold, silver, view
from tarnhouse.plans.opendata.ingest.birds import (
    bird_observations,
    bird_photos,
    bird_sightings,
)
from tarnhouse.plans.opendata.silver import TABLES
from tarnhouse.plans.opendata.staging import add_nearest_postcode
from tarnhouse.sources.feeds import ARRIVAL_ORDER
from tarnhouse.sources.raw import SPECIES_ASSESSMENTS
from tarnhouse.sources.scratch import materialise

HABITATS = TABLES["dim_habitat"]

# Weekly loads overlap, so sightings are deduplicated on these columns.
_SIGHTING_KEY = ["scientific_name", "species_code", "location_name", "observation_date"]


def _get_latest_observations(observations: DataFrame) -> DataFrame:
    return latest(
        observations.filter(col("observation_id").isNotNull()),
        ["observation_id"],
        ARRIVAL_ORDER,
    )


@silver(bird_sightings, bird_observations)
def species_unified(sightings: DataFrame, observations: DataFrame) -> DataFrame:
    """Combine sightings and observations into one row per scientific name, with the latest code and common name."""
    sighting_stats = sightings.groupBy("scientific_name").agg(
        max_by(struct("species_code", "common_name"), struct(*ARRIVAL_ORDER)).alias(
            "last_sighting"
        ),
        count_distinct(*_SIGHTING_KEY[1:]).alias("total_sightings"),
        array_join(sort_array(collect_set("county")), ",").alias("counties"),
        F.max(parse_date("observation_date")).alias("last_sighted"),
    )
    by_species = _get_latest_observations(observations).groupBy(
        col("species_scientific").alias("scientific_name")
    )
    photo_stats = by_species.agg(
        max_by("species_common", struct(*ARRIVAL_ORDER)).alias("species_common"),
        F.sum("photos_count").alias("photos"),
        F.sum("cc_photos_count").alias("open_photos"),
        F.max(parse_date("observed_on")).alias("last_photographed"),
    )
    species = sighting_stats.join(photo_stats, "scientific_name", "full").filter(
        is_non_empty("scientific_name")
    )
    return species.select(
        "scientific_name",
        "last_sighting.species_code",
        coalesce("last_sighting.common_name", "species_common").alias("common_name"),
        or_zero("total_sightings").alias("total_sightings"),
        or_zero("photos").alias("total_photos"),
        or_zero("open_photos").alias("cc_photos_available"),
        null_to_empty("counties").alias("counties_observed"),
        greatest("last_sighted", "last_photographed").alias("last_observed"),
    )


def _rank_within_species(df: DataFrame, order_col: str, tiebreaker: str) -> DataFrame:
    """Add `rank` within each species, by `order_col` descending, and the species' row count as `out_of`."""
    return rank_in_groups(
        materialise(df),
        ["scientific_name"],
        [desc(order_col), asc(tiebreaker)],
        "rank",
        "out_of",
    )


@gold(bird_sightings)
def bird_hotspots(sightings: DataFrame) -> DataFrame:
    """Rank each species' locations by number of distinct sightings."""
    deduped = (
        sightings.filter(
            is_non_empty("scientific_name") & is_non_empty("location_name")
        )
        .select(*_SIGHTING_KEY)
        .distinct()
    )
    location_counts = deduped.groupBy("scientific_name", "location_name").agg(
        count("*").alias("sightings")
    )
    return _rank_within_species(location_counts, "sightings", "location_name")


def _compute_seasonality(sightings: DataFrame) -> DataFrame:
    """Compute each species' peak month and seasonality index.

    The index is the mean resultant length of the months as angles: 0 if spread evenly, 1 if all in one month.
    """
    angle = col("month") * (math.tau / 12)
    with_month = sightings.withColumn("month", month(parse_date("observation_date")))
    return with_month.groupBy("scientific_name").agg(
        F.round(hypot(avg(sin(angle)), avg(cos(angle))), 12).alias("seasonality_index"),
        mode("month", deterministic=True).alias("peak_month"),
    )


@gold(species_unified, bird_observations, bird_photos)
def bird_photo_links(
    species: DataFrame, observations: DataFrame, searches: DataFrame
) -> DataFrame:
    """Rank each species' openly licensed photo URLs, from observations and common-name searches, newest first."""
    observation_links = _get_latest_observations(observations).select(
        col("species_scientific").alias("scientific_name"),
        "ingested_at",
        explode("cc_photo_urls").alias("url"),
    )
    join_key = nullif(lower(trimmed("common_name")), lit(""))
    search_links = searches.join(species, lower(trimmed("species_name")) == join_key)
    search_links = search_links.select(
        "scientific_name", "ingested_at", col("url_original").alias("url")
    )
    links = union_all([observation_links, search_links]).filter(
        is_non_empty("scientific_name") & is_non_empty("url")
    )
    deduped_links = links.groupBy("scientific_name", "url").agg(
        F.max("ingested_at").alias("last_seen_at")
    )
    return _rank_within_species(deduped_links, "last_seen_at", "url")


@gold(
    species_unified,
    bird_sightings,
    bird_photo_links,
    bird_hotspots,
    SPECIES_ASSESSMENTS,
    Setting.AS_OF,
)
def bird_intelligence(
    species: DataFrame,
    sightings: DataFrame,
    photos: DataFrame,
    hotspots: DataFrame,
    reviews: DataFrame,
    as_of: date,
) -> DataFrame:
    """Enrich each species with its openly licensed photos, hotspots, seasonality and conservation status.

    Photos and hotspots are reduced to a count and the top-ranked entry; see `bird_photo_links` and `bird_hotspots`
    for the full lists. The status comes from the latest assessment with a non-empty status on or before `as_of`,
    joined on the trimmed, lower-cased scientific name.
    """
    normalised_name = lower(trimmed("scientific_name")).alias("name")
    reviews = reviews.filter(
        is_non_empty("conservation_status")
        & (col("assessed_on") <= date_literal(as_of))
    )
    reviews = reviews.select(
        normalised_name, "conservation_status", "assessed_on", "assessment_id"
    )
    latest_photos = photos.filter("rank = 1").selectExpr(
        "scientific_name", "url", "out_of AS photos"
    )
    top_hotspots = hotspots.filter("rank = 1").selectExpr(
        "scientific_name", "location_name", "out_of AS places"
    )
    profiles = (
        species.select("*", normalised_name)
        .join(latest_photos, "scientific_name", "left")
        .join(top_hotspots, "scientific_name", "left")
        .join(
            _compute_seasonality(sightings.select(*_SIGHTING_KEY).distinct()),
            "scientific_name",
            "left",
        )
        .join(
            latest(reviews, ["name"], ["assessed_on", "assessment_id"]), "name", "left"
        )
    )
    return profiles.select(
        "scientific_name",
        "species_code",
        "common_name",
        "total_sightings",
        or_zero("photos").alias("cc_photo_count"),
        col("url").alias("newest_cc_photo_url"),
        or_zero("places").alias("hotspot_count"),
        col("location_name").alias("top_hotspot"),
        "seasonality_index",
        "peak_month",
        "conservation_status",
        "assessed_on",
        date_literal(as_of).alias("report_date"),
    )


@view(HABITATS)
def habitat_hierarchy_rollup(habitats: DataFrame) -> DataFrame:
    """Roll up site count, public-access site count and total area at every hierarchy level, from biome down."""
    measures = {
        "sites": lit(1),
        "open_sites": col("public_access").cast("int"),
        "hectares": col("area_hectares"),
    }
    return roll_up_hierarchy(
        habitats.withColumns(measures), HABITATS.spec.hierarchy, list(measures)
    )


@silver(HABITATS, TABLES["dim_location"])
def map_habitat_to_location(habitats: DataFrame, locations: DataFrame) -> DataFrame:
    """Link each site with valid coordinates to the location dimension via the postcode nearest its centroid."""
    centroids = habitats.withColumnsRenamed(
        {"centroid_lat": "latitude", "centroid_lon": "longitude"}
    )
    nearest = add_nearest_postcode(
        centroids.select("habitat_id", "habitat_name", *POSITION_COLUMNS), locations
    )
    return nearest.select(
        "habitat_id",
        "habitat_name",
        null_to_empty("postcode").alias("nearest_postcode"),
        "distance_km",
    )
