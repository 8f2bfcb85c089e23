"""Id lists that restrict a run. They are kept as DataFrames so they can be as large as the tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relist.model import CLIENT_PREFIX, REFERENCE_PREFIX, Country
from relist.operators.history import History, filter_segments
from relist.operators.keys import semi_join_ids, join_skewed, listed, union_by_name

# Number of hash buckets used to distribute the join between unrestricted scopes and all listings.
_NUM_BUCKETS = 4096


class UnknownScopeError(ValueError):
    """Raised when a run references a stored scope that doesn't exist."""


def _get_valid_ids(scopes_df: DataFrame) -> DataFrame:
    """Return scope_name, id_kind and the trimmed, non-empty `id`, without deduplicating."""
    return scopes_df.selectExpr("scope_name", "id_kind", "trim(id_text) AS id").filter(
        "id <> ''"
    )


def _has_valid_ids_sql(id_kind: str) -> str:
    return f"any(id_kind = '{id_kind}' AND trim(id_text) <> '')"


def _get_stored_ids(scopes_df: DataFrame, scope_name: str, id_kind: str) -> DataFrame:
    scope_ids = _get_valid_ids(scopes_df).filter(
        F.equal_null("scope_name", F.lit(scope_name))
    )
    return (
        scope_ids.filter(f"id_kind = '{id_kind}'")
        .selectExpr(f"id AS {id_kind}_id")
        .distinct()
    )


def listing_ids(scopes_df: DataFrame, scope_name: str) -> DataFrame:
    """Return the distinct listing_id values of a stored scope."""
    return _get_stored_ids(scopes_df, scope_name, "listing")


def client_ids(scopes_df: DataFrame, scope_name: str) -> DataFrame:
    """Return the distinct client_id values of a stored scope."""
    return _get_stored_ids(scopes_df, scope_name, "client")


def _ids_to_dataframe(
    spark: SparkSession, ids: Sequence[str], column: str
) -> DataFrame | None:
    valid_ids = sorted({raw_id.strip(" ") for raw_id in ids} - {""})
    return listed(spark, column, valid_ids) if valid_ids else None


@dataclass(frozen=True)
class Scope:
    """The listings and clients that a run is restricted to.

    Each id list is a DataFrame whose first column is listing_id or client_id. None means the list
    was not provided; an empty list matches nothing. If both are None, the whole country is in scope.
    """

    listing_ids: DataFrame | None = None
    client_ids: DataFrame | None = None

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        listings: Sequence[str] = (),
        clients: Sequence[str] = (),
    ) -> Scope:
        """Create a scope from user-supplied ids. A list with no valid ids is treated as omitted."""
        return cls(
            _ids_to_dataframe(spark, listings, "listing_id"),
            _ids_to_dataframe(spark, clients, "client_id"),
        )

    @classmethod
    def stored(cls, scopes_df: DataFrame, scope_name: str) -> Scope:
        """Load a stored scope, populating only the id lists that have valid ids.

        Raises `UnknownScopeError` for an unknown name, which would otherwise be unrestricted.
        """
        row_count, has_listings, has_clients = (
            scopes_df.filter(F.equal_null("scope_name", F.lit(scope_name)))
            .selectExpr(
                "count(*)", _has_valid_ids_sql("listing"), _has_valid_ids_sql("client")
            )
            .first()
        )
        if not row_count:
            raise UnknownScopeError(f"no scope is named {scope_name!r}")
        return cls(
            listing_ids(scopes_df, scope_name) if has_listings else None,
            client_ids(scopes_df, scope_name) if has_clients else None,
        )

    @property
    def is_everything(self) -> bool:
        return self.listing_ids is None and self.client_ids is None

    @property
    def is_by_clients(self) -> bool:
        """Whether listings are selected by client id. Listing ids take precedence."""
        return self.listing_ids is None and self.client_ids is not None

    def has_ids(self) -> bool:
        id_lists = (self.listing_ids, self.client_ids)
        return any(ids is not None and not ids.isEmpty() for ids in id_lists)


FULL_SCOPE = Scope()


def get_client_listings(history: History, clients: DataFrame) -> DataFrame:
    """Return listing_id and client_id for the listings currently owned by the given clients."""
    return join_skewed(history.owners(), "client_id", clients, salt="listing_id")


def filter_references_by_clients(
    references_df: DataFrame, clients: DataFrame
) -> DataFrame:
    """Return the given clients' reference rows, matching on sk rather than client_id."""
    filtered_df = references_df.filter(f"startswith(pk, '{REFERENCE_PREFIX}')")
    return join_skewed(filtered_df, "sk", clients, CLIENT_PREFIX, salt="pk")


def filter_references_by_listing_keys(
    references_df: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return the given listings' legacy reference rows, which have the listing id in both keys."""
    return semi_join_ids(
        references_df.filter("pk = sk"), "pk", listings, REFERENCE_PREFIX
    )


def filter_catalog_rows(
    catalog_df: DataFrame,
    country: Country,
    listings: DataFrame | None = None,
    segments: Sequence[str] | None = None,
) -> DataFrame:
    """Return a country's catalog rows, optionally filtered by listing and segment."""
    df = filter_segments(catalog_df.filter(country.has_catalog_id()), segments)
    return (
        df
        if listings is None
        else semi_join_ids(df, "catalog_id", listings, country.prefix)
    )


def filter_lookup_rows(
    lookup_df: DataFrame, country: Country, scope: Scope
) -> DataFrame:
    """Return a country's reference rows in the lookup table that match every id list in `scope`."""
    df = lookup_df.filter(country.has_reference())
    if scope.listing_ids is not None:
        df = join_skewed(df, "catalog_id", scope.listing_ids, country.prefix, salt="pk")
    if scope.client_ids is not None:
        df = join_skewed(df, "client_id", scope.client_ids, salt="pk")
    return df


def resolve_scopes(scopes_df: DataFrame, history: History) -> DataFrame:
    """Return scope_name, listing_id and basis for every listing in each stored scope.

    The basis is 'listings' if the scope has listing ids, 'clients' if it has only client ids,
    and 'all' otherwise.
    """
    basis_sql = f"""CASE WHEN {_has_valid_ids_sql("listing")} THEN 'listings'
                     WHEN {_has_valid_ids_sql("client")} THEN 'clients' ELSE 'all' END AS basis"""
    basis_df = scopes_df.groupBy("scope_name").agg(F.expr(basis_sql))
    ids = _get_valid_ids(scopes_df).distinct()
    explicit_listings_df = ids.filter("id_kind = 'listing'").selectExpr(
        "scope_name", "id AS listing_id", "'listings' AS basis"
    )
    clients = semi_join_ids(
        ids.filter("id_kind = 'client'"),
        "scope_name",
        basis_df.filter("basis = 'clients'"),
    )
    client_scopes_df = clients.select("id", "scope_name")
    client_listings_df = join_skewed(
        history.owners(), "client_id", client_scopes_df, salt="listing_id", how="inner"
    )
    client_listings_df = client_listings_df.selectExpr(
        "scope_name", "listing_id", "'clients' AS basis"
    )
    unrestricted_df = basis_df.filter("basis = 'all'").selectExpr(
        "*", f"explode(sequence(0, {_NUM_BUCKETS - 1})) AS bucket"
    )
    bucketed_df = history.listings().selectExpr(
        "*", f"pmod(hash(listing_id), {_NUM_BUCKETS}) AS bucket"
    )
    return union_by_name(
        [
            explicit_listings_df,
            client_listings_df,
            bucketed_df.join(unrestricted_df, "bucket").drop("bucket"),
        ]
    )
