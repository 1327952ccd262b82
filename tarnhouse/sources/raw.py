"""Raw Parquet source tables for all jobs, with their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class RawTable:
    """A table stored as the file or directory `<name>.parquet` in the source directory."""

    name: str
    schema: str

    def path(self, source_dir: str) -> str:
        """Return the table's path under `source_dir`."""
        return f"{source_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, source_dir: str) -> DataFrame:
        """Read the full table using its declared schema."""
        return spark.read.schema(self.schema).parquet(self.path(source_dir))

    def read_stream(
        self, spark: SparkSession, source_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a stream, processing each arriving file once."""
        reader = spark.readStream.schema(self.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming source rejects a single-file path but accepts a glob matching either a file or a directory.
        return reader.parquet(f"{source_dir}/{{{self.name}}}.parquet")


MONEY = "decimal(12,2)"

# Source fields of each shop dataset, in column order. The first is the record ID, which is scoped to its brand.
ORDER_FIELDS = {
    "order_id": "string",
    "customer_id": "string",
    "order_timestamp": "string",
    "total_amount": MONEY,
    "status": "string",
    "payment_method": "string",
    "discount_amount": MONEY,
    "shipping_cost": MONEY,
    "item_count": "int",
    "promo_code": "string",
    "delivery_method": "string",
    "fulfilment_centre": "string",
}
CUSTOMER_FIELDS = {
    "customer_id": "string",
    "email": "string",
    "first_name": "string",
    "last_name": "string",
    "phone": "string",
    "city": "string",
    "country": "string",
    "customer_segment": "string",
    "signup_date": "string",
    "gender": "string",
    "is_subscribed": "string",
}
PRODUCT_FIELDS = {
    "product_id": "string",
    "product_name": "string",
    "colour": "string",
    "category": "string",
    "subcategory": "string",
    "current_price": MONEY,
    "cost_price": MONEY,
    "rrp": MONEY,
    "material": "string",
    "season": "string",
    "is_active": "string",
    "stock_status": "string",
    "created_at": "string",
    "updated_at": "string",
}
LOAD_FIELDS = {
    "brand": "string",
    "source_system": "string",
    "ingest_date": "date",
    "ingest_time": "string",
}


@dataclass(frozen=True)
class HistoryTable(RawTable):
    """The full load history of a shop dataset: source fields followed by ingestion metadata."""

    dataset: str
    fields: tuple[tuple[str, str], ...]

    @classmethod
    def of(cls, name: str, dataset: str, fields: dict[str, str]) -> "HistoryTable":
        """Define the history table for a dataset with the given source fields."""
        return cls(name, to_ddl(fields | LOAD_FIELDS), dataset, tuple(fields.items()))

    @property
    def content(self) -> list[str]:
        """The source column names, excluding ingestion metadata."""
        return [name for name, _ in self.fields]

    @property
    def id(self) -> str:
        """The column that identifies a record within its brand."""
        return self.content[0]


def to_ddl(fields: dict[str, str]) -> str:
    """Convert a mapping of field names to types into a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())


ORDER_HISTORY = HistoryTable.of("order_history", "orders", ORDER_FIELDS)
CUSTOMER_HISTORY = HistoryTable.of("customer_history", "customers", CUSTOMER_FIELDS)
PRODUCT_HISTORY = HistoryTable.of("product_history", "products", PRODUCT_FIELDS)
HISTORY_TABLES = (ORDER_HISTORY, CUSTOMER_HISTORY, PRODUCT_HISTORY)

BRANDS = RawTable(
    "brands", "brand string, source_system string, brand_tier string, website string"
)

AD_REPORTS = RawTable(
    "ad_reports",
    f"""ad_id string, platform string, account_id string, campaign_id string, campaign_name string, objective string,
    channel_type string, publisher_platform string, device string, date_nk date, spend {MONEY}, impressions bigint,
    ad_clicks bigint, reach bigint, conversions decimal(12,2), conversions_value {MONEY}, video_p25 bigint,
    video_p100 bigint, brand string, ingest_date date""",
)

EMAIL_SENDS = RawTable(
    "email_sends",
    f"""campaign_id string, campaign_name string, campaign_type string, subject_line string, date_nk date,
    send_timestamp timestamp_ntz, list_size bigint, delivered bigint, opened bigint, unique_opens bigint,
    clicked bigint, unique_clicks bigint, unsubscribed bigint, bounced bigint, spam_complaints bigint,
    converted bigint, revenue {MONEY}, brand string, ingest_date date""",
)

CREATOR_POSTS = RawTable(
    "creator_posts",
    f"""post_id string, creator_handle string, creator_name string, creator_tier string, creator_followers bigint,
    platform string, content_type string, post_url string, category_promoted string, promo_code string, date_nk date,
    cost {MONEY}, reach bigint, impressions bigint, likes bigint, comments bigint, shares bigint, saves bigint,
    total_engagement bigint, link_clicks bigint, conversions bigint, revenue_attributed {MONEY}, emv {MONEY},
    brand string, ingest_date date""",
)

WEB_SESSIONS = RawTable(
    "web_sessions",
    f"""session_id string, user_pseudo_id string, date_nk date, session_timestamp timestamp_ntz, utm_source string,
    utm_medium string, channel_group string, utm_campaign string, device_category string, country string,
    landing_page string, page_views bigint, session_duration_seconds bigint, is_bounced boolean,
    is_engaged_session boolean, is_new_user boolean, add_to_carts bigint, checkouts bigint, transactions bigint,
    revenue {MONEY}, brand string, ingest_date date""",
)

# Hourly variables returned by the forecast API, each as an array aligned with `time`.
HOURLY_VARIABLES = {
    "temperature_2m": "double",
    "relative_humidity_2m": "double",
    "dew_point_2m": "double",
    "apparent_temperature": "double",
    "precipitation": "double",
    "rain": "double",
    "snowfall": "double",
    "cloud_cover": "double",
    "visibility": "double",
    "wind_speed_10m": "double",
    "wind_direction_10m": "double",
    "wind_gusts_10m": "double",
    "surface_pressure": "double",
    "uv_index": "double",
    "weather_code": "int",
    "wind_speed_80m": "double",
    "wind_direction_80m": "double",
    "wind_speed_120m": "double",
    "wind_direction_120m": "double",
}
_HOURLY_LISTS = to_ddl(
    {
        name: f"array<{element_type}>"
        for name, element_type in ({"time": "string"} | HOURLY_VARIABLES).items()
    }
)

WEATHER_RESPONSES = RawTable(
    "weather_responses",
    f"""response_id bigint, feed string, point_id string, point_label string, latitude double, longitude double,
    elevation double, timezone string, hourly struct<{_HOURLY_LISTS}>, ingested_at timestamp_ntz""",
)

COMPANY_REGISTER = RawTable(
    "company_register",
    """line_no bigint, snapshot_date date, company_name string, company_number string, postcode string,
    post_town string, county string, company_status string, company_category string, incorporation_date string,
    account_category string, num_mort_charges string, sic_text_1 string, sic_text_2 string, sic_text_3 string,
    sic_text_4 string, uri string""",
)

FEED_RECORDS = RawTable(
    "feed_records",
    "record_id bigint, feed string, subject string, ingested_at timestamp_ntz, payload string",
)

STORED_FILES = RawTable(
    "stored_files",
    "object_key string, volume string, body string, stored_sha256 string, modified_at timestamp_ntz",
)

SPECIES_ASSESSMENTS = RawTable(
    "species_assessments",
    "assessment_id bigint, scientific_name string, conservation_status string, assessed_on date",
)

MERCHANT_PROFILES = RawTable(
    "merchant_profiles",
    """record_id bigint, merchant_id string, name string, role string, trust_score int, is_active boolean,
    ingested_at timestamp_ntz""",
)

TRADE_ROUTES = RawTable(
    "trade_routes",
    f"""record_id bigint, route_id string, name string, status string, target_revenue_gbp {MONEY},
    actual_revenue_gbp {MONEY}, ingested_at timestamp_ntz""",
)

ROUTE_DELIVERIES = RawTable(
    "route_deliveries",
    f"""record_id bigint, delivery_id string, route_id string, merchant_id string, session_id string, delivered_on date,
    revenue_gbp {MONEY}, ingested_at timestamp_ntz""",
)
