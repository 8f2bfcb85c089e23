"""The declared schema and key of every table. Jobs never infer a schema from the data."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from relist.model import CATALOG_DOCUMENT, CATALOG_SEGMENTS, MEDIA_DOCUMENT
from relist.operators.keys import InvalidKeyError, KeyLayout
from relist.session import allow_duplicate_json_keys

STRING = StringType()
LONG = LongType()
TIMESTAMP = TimestampType()
STRING_ARRAY = ArrayType(STRING)
STRING_MAP = MapType(STRING, STRING)


@dataclass(frozen=True)
class TableSpec:
    """A table's name, primary key and schema.

    Target tables are partitioned by the SQL expressions `country` and `kind`, whose values have
    low cardinality and never contain "-". The key determines `kind`, and also `country` if
    `country_in_key` is set.
    """

    name: str
    key: tuple[str, ...]
    columns: dict[str, DataType]
    country: str = "''"
    kind: str = "''"
    country_in_key: bool = True
    filled_from: tuple[str, ...] | None = None

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, dtype) for name, dtype in self.columns.items()]
        )

    def keyed_as(self, layout: KeyLayout | None) -> TableSpec:
        """Return this spec keyed by the columns of `layout`, which mirror the original key."""
        if layout is None or tuple(layout.columns) == self.key:
            return self
        if len({name.lower() for name in layout.columns}) != len(self.key):
            raise InvalidKeyError(
                f"{self.name} needs a column for each of {', '.join(self.key)}"
            )
        key_mapping = dict(zip(layout.columns, self.key))
        for name, source in key_mapping.items():
            if not name.isidentifier() or name.lower() in self.columns.keys() - {
                source
            }:
                raise InvalidKeyError(f"{name!r} can't be a key column of {self.name}")
        # Spark column names are case-insensitive, so PK replaces pk.
        shadowed = {name.lower() for name in key_mapping}
        columns = {name: self.columns[source] for name, source in key_mapping.items()}
        columns |= {
            name: dtype for name, dtype in self.columns.items() if name not in shadowed
        }
        return replace(
            self, key=tuple(key_mapping), columns=columns, filled_from=self.key
        )

    def aligned(self, df: DataFrame) -> DataFrame:
        """Populate the key columns declared through `keyed_as` from the original key."""
        return (
            KeyLayout(*self.key).align(df, *self.filled_from)
            if self.filled_from
            else df
        )

    def read(self, spark: SparkSession, *paths: str) -> DataFrame:
        """Read Parquet files with the declared schema. Missing columns are null."""
        allow_duplicate_json_keys(spark)
        return spark.read.schema(self.schema).parquet(*paths)

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the declared schema."""
        return self.conform(spark.range(0).select())

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the declared columns in order, filling missing columns with null."""
        present = set(df.columns)
        return df.selectExpr(
            *(
                f"cast({name if name in present else 'NULL'} AS {dtype.simpleString()}) AS {name}"
                for name, dtype in self.columns.items()
            )
        )

    def require_declared(self, df: DataFrame, ignoring: Collection[str] = ()) -> None:
        """Raise ValueError if `df` has an undeclared column or a column of the wrong type."""
        declared = {field.simpleString() for field in self.schema}
        actual = (
            field.simpleString() for field in df.schema if field.name not in ignoring
        )
        if unexpected := [column for column in actual if column not in declared]:
            raise ValueError(f"{self.name} has no columns {', '.join(unexpected)}")

    def labelled(self, df: DataFrame, *columns: str) -> DataFrame:
        """Select target, hash_key, range_key and `columns` so different tables can be unioned."""
        hash_key, range_key = self.key
        return df.selectExpr(
            f"'{self.name}' AS target",
            f"{hash_key} AS hash_key",
            f"{range_key} AS range_key",
            *columns,
        )


_SEGMENT_COLUMNS = {
    "segment": STRING,
    "version": LONG,
    "client_id": STRING,
    "created_at": STRING,
    "updated_at": STRING,
    "data": STRING,
    "state_type": STRING,
    "price_type": STRING,
    "type": STRING,
    "category": STRING,
    "bedrooms": STRING,
    "bathrooms": STRING,
    "description": STRING_MAP,
    "location_id": STRING,
    "created_by_id": STRING,
    "updated_by_id": STRING,
    "assigned_to_id": STRING,
    "broker_id": STRING,
    "reference": STRING,
    "listing_advertisement_number": STRING,
    "first_published_at": STRING,
    "published_at": STRING,
    "web_id": STRING,
    "web_ids": STRING_ARRAY,
    "hashes": STRING_MAP,
}

LISTINGS = TableSpec(
    "listing_segments",
    key=("listing_id", "segment", "version"),
    columns={"listing_id": STRING, **_SEGMENT_COLUMNS, "quality_score": DoubleType()},
)

REFERENCES = TableSpec(
    "client_references",
    key=("pk", "sk"),
    columns=dict.fromkeys(
        ("pk", "sk", "client_id", "listing_id", "created_at"), STRING
    ),
)

EXPORT_LINES = TableSpec(
    "export_lines",
    key=("line_id",),
    columns={"line_id": LONG, "file_name": STRING, "body": STRING},
)

CHANGES = TableSpec(
    "segment_changes",
    key=("change_id",),
    columns={
        "change_id": LONG,
        "listing_id": STRING,
        "segment": STRING,
        "op": STRING,
        "changed_at": TIMESTAMP,
        "logged_at": TIMESTAMP,
        "data": STRING,
    },
)

RUN_SCOPES = TableSpec(
    "run_scopes",
    key=("scope_name", "id_kind", "id_text"),
    columns=dict.fromkeys(("scope_name", "id_kind", "id_text"), STRING),
)

PROGRESS_LOG = TableSpec(
    "migration_log",
    key=("entry_id",),
    columns={
        "entry_id": LONG,
        "step": STRING,
        "batch_no": LONG,
        "listing_id": STRING,
        "outcome": STRING,
        "logged_at": TIMESTAMP,
    },
)

STATE_MAP = TableSpec(
    "state_map",
    key=("source_state",),
    columns={"source_state": STRING, "catalog_state": STRING},
)

CATALOG = TableSpec(
    "catalog_segments",
    key=("catalog_id", "segment"),
    columns={"catalog_id": STRING, **_SEGMENT_COLUMNS},
    country="regexp_extract(catalog_id, '^([A-Z]{2})#')",
    kind=f"if(segment IN {CATALOG_SEGMENTS}, substring_index(segment, '#', -1), '')",
)

LOOKUP = TableSpec(
    "catalog_references",
    key=("pk", "sk"),
    columns=dict.fromkeys(
        ("pk", "sk", "client_id", "catalog_id", "created_at"), STRING
    ),
    country="regexp_extract(pk, '^([A-Z]{2})#REFERENCE#')",
)

SEARCH = TableSpec(
    "search_documents",
    key=("pk", "sk"),
    columns={
        **dict.fromkeys(
            ("pk", "sk", "country", "data", "status", "updated_at"), STRING
        ),
        "version": LONG,
    },
    country="if(length(country) = 2, regexp_extract(country, '([a-z]{2})'), '')",
    kind=f"if(sk IN {CATALOG_DOCUMENT, MEDIA_DOCUMENT}, substring_index(sk, '#', -1), '')",
    country_in_key=False,
)

# One row per event, partitioned by day. A listing withdrawn twice has two; reruns add none.
TOMBSTONES = TableSpec(
    "search_tombstones",
    key=("pk", "sk", "version"),
    columns=SEARCH.columns,
    kind=f"string(abs(version div {24 * 3600 * 10**9}))",
)

# Lines with status 'ok' form a segment table. The rest are quarantined and keep their raw body.
LOADED_LINES = TableSpec(
    "loaded_lines",
    key=("line_id",),
    columns={
        **EXPORT_LINES.columns,
        "status": STRING,
        **LISTINGS.columns,
        "undeclared": STRING,
    },
    kind="status",
)
