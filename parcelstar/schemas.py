"""Staging and star schema table definitions: columns, types and constraints.

Parquet does not enforce constraints, so those declared here are validated by Spark jobs in
``parcelstar.quality.constraints``.
"""

from dataclasses import dataclass, replace

# Maximum lengths, in code points, of the string columns in the source feeds.
ID_WIDTH = 32
ZIP_WIDTH = 5
CITY_WIDTH = 100
STATE_WIDTH = 2
STATUS_WIDTH = 20
TIME_WIDTH = 30
AMOUNT_WIDTH = 20
COORDINATE_WIDTH = 30

# Placeholder values used in the star schema when a lookup has no match.
UNKNOWN_KEY = -1
UNKNOWN_CITY = "Unknown"
UNKNOWN_STATE = "NA"
UNKNOWN_ZIP = "None"

MONEY_TYPE = "decimal(10,2)"
HOURS_TYPE = "decimal(10,2)"


@dataclass(frozen=True)
class Field:
    """A column definition. Setting ``parent`` makes it a foreign key to that table's primary key."""

    name: str
    type: str = "string"
    required: bool = False
    width: int | None = None
    between: tuple[int, int] | None = None
    parent: str | None = None


@dataclass(frozen=True)
class Table:
    """A table's columns and unique keys; the first unique key is the primary key."""

    name: str
    fields: tuple[Field, ...]
    unique: tuple[tuple[str, ...], ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def primary_key(self) -> str:
        return self.unique[0][0]

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def widths(self) -> dict[str, int]:
        return {field.name: field.width for field in self.fields if field.width}

    @property
    def ranges(self) -> dict[str, tuple[int, int]]:
        return {field.name: field.between for field in self.fields if field.between}

    @property
    def foreign_keys(self) -> dict[str, str]:
        return {field.name: field.parent for field in self.fields if field.parent}

    def renamed(self, table_map: dict[str, str], column_map: dict[str, str]) -> "Table":
        """Return a copy of this schema with table and column names mapped for another store."""
        fields = tuple(
            replace(
                f,
                name=column_map.get(f.name, f.name),
                parent=table_map.get(f.parent, f.parent),
            )
            for f in self.fields
        )
        unique = tuple(
            tuple(column_map.get(name, name) for name in key) for key in self.unique
        )
        return Table(table_map.get(self.name, self.name), fields, unique)


@dataclass(frozen=True)
class Feed:
    """A source feed whose columns are all strings, each with a maximum length."""

    name: str
    widths: dict[str, int]

    @property
    def columns(self) -> list[str]:
        return list(self.widths)

    @property
    def table(self) -> Table:
        """The staging table schema: source sequence number, source columns and load timestamp."""
        fields = (
            Field("src_seq", "bigint", required=True),
            *(Field(name, width=width) for name, width in self.widths.items()),
            Field("load_timestamp", "timestamp_ntz", required=True),
        )
        return Table(f"stg_{self.name}", fields, unique=(("src_seq",),))


ORDERS = Feed(
    "orders",
    {
        "order_id": ID_WIDTH,
        "customer_id": ID_WIDTH,
        "order_status": STATUS_WIDTH,
        "order_purchase_timestamp": TIME_WIDTH,
        "order_approved_at": TIME_WIDTH,
        "order_delivered_carrier_date": TIME_WIDTH,
        "order_delivered_customer_date": TIME_WIDTH,
        "order_estimated_delivery_date": TIME_WIDTH,
    },
)
ORDER_ITEMS = Feed(
    "order_items",
    {
        "order_id": ID_WIDTH,
        "order_item_id": 5,
        "product_id": ID_WIDTH,
        "seller_id": ID_WIDTH,
        "shipping_limit_date": TIME_WIDTH,
        "price": AMOUNT_WIDTH,
        "freight_value": AMOUNT_WIDTH,
    },
)
CUSTOMERS = Feed(
    "customers",
    {
        "customer_id": ID_WIDTH,
        "customer_unique_id": ID_WIDTH,
        "customer_zip_code_prefix": ZIP_WIDTH,
        "customer_city": CITY_WIDTH,
        "customer_state": STATE_WIDTH,
    },
)
SELLERS = Feed(
    "sellers",
    {
        "seller_id": ID_WIDTH,
        "seller_zip_code_prefix": ZIP_WIDTH,
        "seller_city": CITY_WIDTH,
        "seller_state": STATE_WIDTH,
    },
)
GEOLOCATION = Feed(
    "geolocation",
    {
        "geolocation_zip_code_prefix": ZIP_WIDTH,
        "geolocation_lat": COORDINATE_WIDTH,
        "geolocation_lng": COORDINATE_WIDTH,
        "geolocation_city": CITY_WIDTH,
        "geolocation_state": STATE_WIDTH,
    },
)
FEEDS = {
    feed.name: feed for feed in (ORDERS, ORDER_ITEMS, CUSTOMERS, SELLERS, GEOLOCATION)
}


@dataclass(frozen=True)
class Party:
    """A customer or seller dimension. Both share a structure, with columns prefixed by ``name``."""

    name: str
    feed: Feed
    other_ids: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    @property
    def id(self) -> str:
        return f"{self.name}_id"

    @property
    def zip(self) -> str:
        return f"{self.name}_zip_code_prefix"

    @property
    def city(self) -> str:
        return f"{self.name}_city"

    @property
    def state(self) -> str:
        return f"{self.name}_state"

    @property
    def state_name(self) -> str:
        return f"{self.name}_state_name"

    @property
    def region(self) -> str:
        return f"{self.name}_region"

    @property
    def staging(self) -> str:
        return self.feed.table.name

    @property
    def dimension(self) -> str:
        return f"dim_{self.name}"

    @property
    def table(self) -> Table:
        fields = (
            Field(self.key, "bigint", required=True),
            *(
                Field(name, required=True, width=ID_WIDTH)
                for name in (self.id, *self.other_ids)
            ),
            Field(self.zip, required=True, width=ZIP_WIDTH),
            Field(self.city, required=True, width=CITY_WIDTH),
            Field(self.state, required=True, width=STATE_WIDTH),
            Field(self.state_name, width=50),
            Field(self.region, width=50),
            Field("effective_start_date", "timestamp_ntz", required=True),
            Field("effective_end_date", "timestamp_ntz"),
            Field("is_current", "boolean", required=True),
        )
        return Table(
            self.dimension, fields, ((self.key,), (self.id, "effective_end_date"))
        )


CUSTOMER = Party("customer", CUSTOMERS, other_ids=("customer_unique_id",))
SELLER = Party("seller", SELLERS)
PARTIES = (CUSTOMER, SELLER)

DIM_DATE = Table(
    "dim_date",
    (
        Field("date_key", "int", required=True),
        Field("full_date", "date", required=True),
        Field("day_of_week", "smallint", required=True, between=(1, 7)),
        Field("day_name", required=True, width=10),
        Field("day_of_month", "smallint", required=True, between=(1, 31)),
        Field("day_of_year", "smallint", required=True, between=(1, 366)),
        Field("week_of_year", "smallint", required=True, between=(1, 53)),
        Field("month_name", required=True, width=10),
        Field("month_number", "smallint", required=True, between=(1, 12)),
        Field("quarter", "smallint", required=True, between=(1, 4)),
        Field("year", "int", required=True),
        Field("is_weekend", "boolean", required=True),
        Field("is_weekday", "boolean", required=True),
    ),
    unique=(("date_key",), ("full_date",)),
)

# The last three columns record lineage: the staging order row and the natural keys used for
# dimension lookups. Later loads use them to update the row and backfill its unknown keys.
FACT = Table(
    "fact_order_delivery",
    (
        Field("order_delivery_key", "bigint", required=True),
        Field("order_id", required=True, width=ID_WIDTH),
        Field("purchase_date_key", "int", required=True, parent=DIM_DATE.name),
        Field("approved_date_key", "int", parent=DIM_DATE.name),
        Field("delivered_carrier_date_key", "int", parent=DIM_DATE.name),
        Field("delivered_customer_date_key", "int", parent=DIM_DATE.name),
        Field(
            "estimated_delivery_date_key", "int", required=True, parent=DIM_DATE.name
        ),
        Field("customer_key", "bigint", required=True, parent=CUSTOMER.dimension),
        Field("seller_key", "bigint", required=True, parent=SELLER.dimension),
        Field("order_status", required=True, width=STATUS_WIDTH),
        Field("delivery_time_days", "int"),
        Field("estimated_delivery_time_days", "int"),
        Field("delivery_time_difference_days", "int"),
        Field("is_late_delivery_flag", "boolean"),
        Field("time_to_approve_hours", HOURS_TYPE),
        Field("seller_processing_hours", HOURS_TYPE),
        Field("carrier_shipping_hours", HOURS_TYPE),
        Field("item_count", "int", required=True),
        Field("total_freight_value", MONEY_TYPE, required=True),
        Field("total_price", MONEY_TYPE, required=True),
        Field("order_count", "smallint", required=True),
        Field("dw_load_timestamp", "timestamp_ntz", required=True),
        Field("src_seq", "bigint"),
        Field("customer_id"),
        Field("seller_id"),
    ),
    unique=(("order_delivery_key",), ("order_id",)),
)


@dataclass(frozen=True)
class Milestone:
    """Column names for an order milestone: source string, parsed timestamp, date and date key."""

    source: str
    time: str
    date: str
    key: str


MILESTONES = (
    Milestone(
        "order_purchase_timestamp", "purchased_at", "purchase_date", "purchase_date_key"
    ),
    Milestone("order_approved_at", "approved_at", "approved_date", "approved_date_key"),
    Milestone(
        "order_delivered_carrier_date",
        "carrier_at",
        "carrier_date",
        "delivered_carrier_date_key",
    ),
    Milestone(
        "order_delivered_customer_date",
        "delivered_at",
        "delivery_date",
        "delivered_customer_date_key",
    ),
    Milestone(
        "order_estimated_delivery_date",
        "estimated_at",
        "estimated_date",
        "estimated_delivery_date_key",
    ),
)

STAGING_TABLES = tuple(feed.table for feed in FEEDS.values())
STAR_TABLES = (DIM_DATE, CUSTOMER.table, SELLER.table, FACT)
