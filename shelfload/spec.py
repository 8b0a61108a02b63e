"""Table specifications: columns, defaults, layout and labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from shelfload.functions.sql import quote_name

TEXT = "string"
TEXT_LIST = "array<string>"
DOUBLE = "double"
LONG = "bigint"

LOADED_AT = "ingestion_timestamp"
LOAD_DAY = "ingestion_date"
INGESTION_COLUMNS = (LOADED_AT, LOAD_DAY)
LOAD_ID = "load_id"
COMMIT_NO = "commit_no"
PRODUCT_CODE = "parent_asin"


@dataclass(frozen=True)
class Field:
    """A column definition. The data type also determines how incoming values are cleaned."""

    name: str
    data_type: str = TEXT
    default: str | None = None
    comment: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, file layout and metadata."""

    fields: tuple[Field, ...]
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    description: str = ""
    labels: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if len({name.lower() for name in self.names}) != len(self.fields):
            raise ValueError(
                f"column names must differ in more than case: {self.names}"
            )
        unknown_keys = [
            key
            for key in (*self.partition_by, *self.cluster_by)
            if key not in self.names
        ]
        if unknown_keys:
            raise ValueError(
                f"layout keys are not columns of the table: {unknown_keys}"
            )
        if set(self.partition_by) & set(self.cluster_by):
            raise ValueError("a partition key cannot also be a cluster key")

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def schema(self) -> str:
        """The columns as a DDL string that Spark's readers accept."""
        return ", ".join(
            f"{quote_name(column.name)} {column.data_type}" for column in self.fields
        )

    @property
    def record_fields(self) -> list[Field]:
        """The source fields, that is, all except the ingestion columns."""
        return [
            column for column in self.fields if column.name not in INGESTION_COLUMNS
        ]

    def names_of(self, *data_types: str) -> list[str]:
        """Return the names of the columns with any of the given data types."""
        return [column.name for column in self.fields if column.data_type in data_types]

    def with_fields(self, *extra_fields: Field) -> TableSpec:
        """Return a copy of the spec with `extra_fields` inserted before the ingestion columns."""
        ingestion_fields = [
            column for column in self.fields if column.name in INGESTION_COLUMNS
        ]
        return replace(
            self, fields=(*self.record_fields, *extra_fields, *ingestion_fields)
        )


# The product table: sixteen source fields and two ingestion columns, in table order.
PRODUCTS = TableSpec(
    fields=(
        Field("main_cat"),
        Field("title"),
        Field("average_rating", DOUBLE),
        Field("rating_number", LONG),
        Field("features", TEXT_LIST),
        Field("description", TEXT_LIST),
        Field("price"),
        Field("images", TEXT_LIST),
        Field("videos", TEXT_LIST),
        Field("store"),
        Field("categories", TEXT_LIST),
        Field("details"),
        Field(PRODUCT_CODE),
        Field("bought_together", TEXT_LIST),
        Field("subtitle"),
        Field("author"),
        Field(LOADED_AT, "timestamp", "current_timestamp()"),
        # Ingestion dates are in UTC; current_date() would use the session time zone.
        Field(
            LOAD_DAY,
            "date",
            "date_from_unix_date(int(unix_seconds(current_timestamp()) div 86400))",
        ),
    ),
    partition_by=(LOAD_DAY,),
    cluster_by=("main_cat", "store"),
    description="Product metadata, cleaned and stamped on load",
    labels={"environment": "production", "source": "product_feed"},
)

PRODUCT_FIELDS = [column.name for column in PRODUCTS.record_fields]


def get_lineage_fields(source_keys: Sequence[str] = ()) -> list[Field]:
    """Return the fields that identify a row's source line. Replays use them to skip rows already written."""
    return [Field(LOAD_ID), *map(Field, source_keys), Field("seq", LONG)]


PRODUCTS_WITH_LINEAGE = PRODUCTS.with_fields(*get_lineage_fields())
