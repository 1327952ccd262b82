"""Data products published to the catalog, with their bronze, silver and gold tables."""

from typing import NamedTuple

from tarnhouse.plans.audit import costs
from tarnhouse.plans.model import StoredModel
from tarnhouse.plans.opendata.ingest import aircraft, birds
from tarnhouse.plans.opendata.reports import aviation, nature
from tarnhouse.plans.opendata.silver import BRONZE_SOURCES, TABLES
from tarnhouse.plans.retail import trade

SCHEMA_COMMENTS = {
    "private_jets": "Business jets and where they fly",
    "nw_birds": "The region's birds, with open photos",
    "core": "Work sessions, merchants and trade routes",
    "open_data": "The bronze sources and silver tables of the open-data lake",
}


class CatalogListing(NamedTuple):
    """Maps a stored model to its catalog schema and table name."""

    schema: str
    model: StoredModel
    alias: str | None = None

    @property
    def layer(self) -> str:
        """The model's data layer: 'rdl', 'odl' or 'adl'."""
        return self.model.layer.partition("/")[0]

    @property
    def table_name(self) -> str:
        """The unqualified table name, prefixed with the layer."""
        return f"{self.layer}_{self.alias or self.model.name}"


PRODUCT_TABLES = (
    CatalogListing("private_jets", aircraft.registered_jets, "jet_register"),
    CatalogListing("private_jets", aircraft.air_traffic),
    CatalogListing("private_jets", aviation.fleet_enriched),
    CatalogListing("private_jets", aviation.aging_fleet_report),
    CatalogListing("nw_birds", birds.bird_sightings, "bird_sighting"),
    CatalogListing("nw_birds", birds.bird_observations, "bird_observation"),
    CatalogListing("nw_birds", birds.bird_photos, "bird_photo"),
    CatalogListing("nw_birds", nature.species_unified),
    CatalogListing("nw_birds", nature.bird_intelligence),
    CatalogListing("core", costs.work_sessions),
    CatalogListing("core", trade.merchant_profiles),
    CatalogListing("core", trade.trade_routes),
    CatalogListing("core", trade.route_deliveries),
    CatalogListing("core", costs.work_session_analytics),
    CatalogListing("core", trade.merchant_pulse),
    CatalogListing("core", trade.trade_flow),
)

# Supporting detail tables, built and published alongside the product tables.
DETAIL_TABLES = (
    CatalogListing("nw_birds", nature.bird_hotspots),
    CatalogListing("nw_birds", nature.bird_photo_links),
    CatalogListing("core", trade.delivery_totals),
)

# Published only if they exist in the lake.
LAKE_TABLES = tuple(
    CatalogListing("open_data", model) for model in (*BRONZE_SOURCES, *TABLES.values())
)
