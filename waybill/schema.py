"""Schemas and constraints for the haulier's tables."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INTEGER = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()
MONEY = DecimalType(10, 2)
DISTANCE = DecimalType(10, 2)
SUBMITTED_MONEY = DecimalType(14, 2)
TOTAL = DecimalType(20, 2)
WIDE_TOTAL = DecimalType(38, 2)

MAX_MONEY = Decimal("99999999.99")

UNDER_MAINTENANCE = "Under Maintenance"
DELIVERED = "Delivered"

# Allowed values for each enumerated column. Matching is exact and case-sensitive.
VEHICLE_STATUSES = ("Active", "In Transit", "Under Maintenance", "Retired")
ROUTE_TYPES = ("Urban", "Rural", "Long-Haul")
SHIPMENT_STATUSES = ("Pending", "In Transit", "Delivered", "Cancelled")
PAYMENT_METHODS = ("Cash", "Bank", "Mobile Money")

# Submitted shipments use both spellings, although only the first may be loaded.
CANCELLED_STATUSES = ("Cancelled", "Canceled")
# Statuses of shipments that have departed, and of those that have not yet arrived.
DEPARTED_STATUSES = ("In Transit", "Delivered")
OPEN_STATUSES = ("Pending", "In Transit")
# Planned trip duration for every booking.
PLANNED_TRIP_DAYS = 2

INSERT, UPDATE, DELETE = OPS = ("insert", "update", "delete")

# Sentinel for a column that defaults to the run timestamp.
RUN_TIME_DEFAULT = object()


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints. `parent` makes it a foreign key to that table."""

    name: str
    type: DataType
    required: bool = True
    max_length: int | None = None
    allowed: tuple[str, ...] = ()
    above: int | None = None
    at_least: int | None = None
    unique: bool = False
    parent: "Table | None" = None
    deleted_with_parent: bool = False
    default: object = None


@dataclass(frozen=True)
class Table:
    """A table definition whose first `key_size` columns form the primary key."""

    name: str
    fields: tuple[Field, ...]
    key_size: int = 1

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def key(self) -> list[str]:
        return self.columns[: self.key_size]

    @property
    def id(self) -> str:
        """The primary key column name. Requires a single-column key."""
        (column,) = self.key
        return column

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def schema(self) -> StructType:
        """The Spark schema. All columns are nullable because input rows may violate any constraint."""
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )


def _optional_fields(**types: DataType) -> tuple[Field, ...]:
    return tuple(
        Field(name, data_type, required=False) for name, data_type in types.items()
    )


VEHICLES = Table(
    "vehicles",
    (
        Field("vehicle_id", ID),
        Field("model", TEXT, max_length=100),
        Field("plate_no", TEXT, max_length=20, unique=True),
        Field("type", TEXT, max_length=50),
        Field("status", TEXT, max_length=20, allowed=VEHICLE_STATUSES),
        Field("capacity", INTEGER, above=0),
    ),
)

# Added to the stored vehicles table the first time totals are computed.
VEHICLE_TOTAL = Field("total_maintenance_cost", TOTAL, required=False, default=0)

DRIVERS = Table(
    "drivers",
    (
        Field("driver_id", ID),
        Field("full_name", TEXT, max_length=100),
        Field("license_no", TEXT, max_length=50, unique=True),
        Field("contact", TEXT, required=False, max_length=50),
        Field("experience_years", INTEGER, at_least=0),
    ),
)

ROUTES = Table(
    "routes",
    (
        Field("route_id", ID),
        Field("start_location", TEXT, max_length=100),
        Field("end_location", TEXT, max_length=100),
        Field("distance_km", DISTANCE, above=0),
        Field("type", TEXT, max_length=50, allowed=ROUTE_TYPES),
    ),
)

SHIPMENTS = Table(
    "shipments",
    (
        Field("shipment_id", ID),
        Field("vehicle_id", ID, parent=VEHICLES),
        Field("driver_id", ID, parent=DRIVERS),
        Field("route_id", ID, parent=ROUTES),
        Field("start_date", TIME, required=False),
        Field("end_date", TIME, required=False),
        Field("status", TEXT, max_length=20, allowed=SHIPMENT_STATUSES),
    ),
)

MAINTENANCE = Table(
    "maintenance",
    (
        Field("maintenance_id", ID),
        Field("vehicle_id", ID, parent=VEHICLES, deleted_with_parent=True),
        Field("maintenance_date", TIME),
        Field("cost", MONEY, at_least=0),
        Field("description", TEXT, required=False),
    ),
)

PAYMENTS = Table(
    "payments",
    (
        Field("payment_id", ID),
        Field("shipment_id", ID, parent=SHIPMENTS, unique=True),
        Field("amount", MONEY, at_least=0),
        Field("method", TEXT, max_length=50, allowed=PAYMENT_METHODS),
        Field("payment_date", TIME),
    ),
)

BUSINESS_LIMITS = Table(
    "business_limits",
    (
        Field("rule_key", TEXT, max_length=64),
        Field("threshold", WIDE_TOTAL),
        Field("active", TEXT, max_length=1, allowed=("Y", "N")),
    ),
)

VEHICLE_AUDIT = Table(
    "vehicle_audit",
    (
        Field("key_col", TEXT, required=False, max_length=64),
        *_optional_fields(bef_total=WIDE_TOTAL, aft_total=WIDE_TOTAL),
        Field("changed_at", TIME, required=False, default=RUN_TIME_DEFAULT),
    ),
    key_size=0,
)

HIER = Table("hier", (Field("parent_id", ID), Field("child_id", ID)), key_size=2)

TRIPLE = Table(
    "triple",
    tuple(Field(name, TEXT, max_length=64) for name in ("s", "p", "o")),
    key_size=3,
)

# In each change log, change_id gives the arrival order. Rows with the same change_id are duplicates.
VEHICLE_CHANGES = Table(
    "vehicle_changes",
    (
        Field("change_id", ID),
        Field("txn_id", ID),
        Field("op", TEXT),
        Field("changed_at", TIME),
        Field("vehicle_id", ID),
        *_optional_fields(
            model=TEXT, plate_no=TEXT, type=TEXT, status=TEXT, capacity=INTEGER
        ),
    ),
)

MAINTENANCE_CHANGES = Table(
    "maintenance_changes",
    (
        Field("change_id", ID),
        Field("txn_id", ID),
        Field("op", TEXT),
        Field("changed_at", TIME),
        *_optional_fields(maintenance_id=ID, vehicle_id=ID, maintenance_date=TIME),
        *_optional_fields(
            cost=SUBMITTED_MONEY, cost_delta=SUBMITTED_MONEY, description=TEXT
        ),
    ),
)

SHIPMENT_CHANGES = Table(
    "shipment_changes",
    (
        Field("change_id", ID),
        Field("node", TEXT),
        Field("op", TEXT),
        Field("changed_at", TIME),
        *_optional_fields(
            shipment_id=ID, vehicle_id=ID, driver_id=ID, route_id=ID, status=TEXT
        ),
        *_optional_fields(
            payment=StructType().add("amount", SUBMITTED_MONEY).add("method", TEXT)
        ),
    ),
)

# Core tables grouped by store, in foreign key dependency order (parents first).
OPERATIONS_TABLES = (VEHICLES, DRIVERS, ROUTES, SHIPMENTS)
SUPPORT_TABLES = (MAINTENANCE, PAYMENTS)
CORE_TABLES = OPERATIONS_TABLES + SUPPORT_TABLES

CHANGE_LOGS = (VEHICLE_CHANGES, MAINTENANCE_CHANGES, SHIPMENT_CHANGES)
INPUT_TABLES = (*CORE_TABLES, BUSINESS_LIMITS, HIER, TRIPLE, *CHANGE_LOGS)
