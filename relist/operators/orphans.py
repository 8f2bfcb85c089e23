"""Find orphaned target rows whose listings no longer exist in the source."""

from __future__ import annotations

from pyspark.sql import DataFrame

from relist.model import Country
from relist.operators.catalog_checks import get_country_rows
from relist.operators.history import History
from relist.operators.keys import anti_join_ids, union_by_name
from relist.tables import CATALOG, LOOKUP, SEARCH


def find_orphan_rows(
    history: History,
    catalog_df: DataFrame,
    lookup_df: DataFrame,
    search_df: DataFrame,
    country: Country,
) -> DataFrame:
    """Return target, hash_key, range_key and listing_id for a country's orphaned rows."""
    references_df = get_country_rows(lookup_df.filter(country.has_reference()), country)
    target_dfs = [
        CATALOG.labelled(get_country_rows(catalog_df, country), "listing_id"),
        LOOKUP.labelled(references_df, "listing_id"),
        SEARCH.labelled(search_df.filter(country.has_document()), "pk AS listing_id"),
    ]
    return anti_join_ids(
        union_by_name(target_dfs), "listing_id", history.listings(), salt="hash_key"
    )
