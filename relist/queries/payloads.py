"""Queries that profile and clean source payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relist.model import ATTRIBUTES
from relist.operators import payloads
from relist.queries import rehearsal


def _read_current_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return rehearsal.history(spark, data_dir).current(["data"])


def unwrap_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unwrap each current non-null payload, distinguishing valid payloads from malformed ones."""
    return payloads.unwrap(
        _read_current_payloads(spark, data_dir).filter("data IS NOT NULL")
    )


def prune_payload_deep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively remove nulls and empty containers from each current payload."""
    return payloads.prune_deep(_read_current_payloads(spark, data_dir))


def prune_payload_top_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune each current payload's top-level fields in two ways: null only, and null or empty."""
    return payloads.prune_top_level(_read_current_payloads(spark, data_dir))


def coerce_for_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every attribute value after coercing string-encoded numbers, booleans and objects."""
    attributes_df = rehearsal.history(spark, data_dir).current_of(ATTRIBUTES, "data")
    return payloads.extract_coerced_scalars(attributes_df)


def payload_union_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each segment's payload schema from all rows, with rare fields and type conflicts."""
    return payloads.infer_union_schema(rehearsal.history(spark, data_dir).rows)


def state_shape_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile source states: their values, where each is stored in the row and any unmapped."""
    run = rehearsal.new_run(spark, data_dir)
    return payloads.profile_states(run.history, run.states)
