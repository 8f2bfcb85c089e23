"""Low-cost estimates for monitoring a transfer: sketches, key fingerprints and a size model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relist.model import (
    CATALOG_SEGMENTS,
    DOCUMENT_LIMIT,
    MEDIA,
    MEDIA_DOCUMENT,
    Country,
)
from relist.operators.documents import image_count
from relist.operators.history import SEGMENT_KEY, History, filter_segments
from relist.operators.keys import listed, union_by_name

# 2**14 registers give a HyperLogLog sketch a standard error of about 0.8 percent.
SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def estimate_segment_counts(history: History, target: DataFrame) -> DataFrame:
    """Count rows exactly and estimate distinct listings and clients, per side and catalog segment.

    Only fixed-size sketches are shuffled, never the IDs.
    """

    def approx_distinct_sql(column: str) -> str:
        hash_sql = f"if({column} IS NULL, NULL, xxhash64({column}))"
        return f"hll_sketch_estimate(hll_sketch_agg({hash_sql}, {SKETCH_BITS}))"

    frames = []
    for side, rows in {
        "source": history.writes(),
        "target": history.restrict(target),
    }.items():
        segment_rows = filter_segments(rows, CATALOG_SEGMENTS)
        frames.append(
            segment_rows.selectExpr(f"'{side}' AS side", *SEGMENT_KEY, "client_id")
        )
        # Add placeholder rows with null IDs so that empty segments report zero counts.
        segments = listed(rows.sparkSession, "segment", CATALOG_SEGMENTS)
        frames.append(segments.selectExpr(f"'{side}' AS side", "segment"))
    aggregates = (
        "count(listing_id) AS row_count",
        f"{approx_distinct_sql('listing_id')} AS listings",
        f"{approx_distinct_sql('client_id')} AS clients",
    )
    return (
        union_by_name(frames).groupBy("side", "segment").agg(*map(F.expr, aggregates))
    )


def estimate_size_quantiles(
    documents: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate percentiles of document size in bytes, per document type."""
    percentiles_sql = ", ".join(f"{percentile:d}" for percentile in percentiles)
    fractions_sql = ", ".join(f"{percentile:d} / 100" for percentile in percentiles)
    sizes_sql = f"percentile_approx(bytes, array({fractions_sql}), {QUANTILE_ACCURACY})"
    return (
        documents.filter("data IS NOT NULL")
        .selectExpr("sk", "cast(octet_length(data) AS bigint) AS bytes")
        .groupBy("sk")
        .agg(F.expr("count(*) AS documents"), F.expr(f"{sizes_sql} AS sizes"))
        .selectExpr("*", f"posexplode(array({percentiles_sql})) AS (place, percentile)")
        .selectExpr("sk", "percentile", "documents", "sizes[place] AS size_bytes")
    )


def find_missing_keys_by_hash(
    history: History, target: DataFrame, country: Country
) -> DataFrame:
    """Return the catalog_id and segment of expected keys that are definitely not in `target`.

    Keys are compared by a 64-bit fingerprint, so the catalog shuffles eight bytes per row and both
    sides sort on a numeric key. A missing key goes undetected only on a hash collision.
    """
    fingerprint_sql = "xxhash64(listing_id, segment) AS fingerprint"
    expected = history.writes(CATALOG_SEGMENTS).selectExpr(
        *SEGMENT_KEY, fingerprint_sql
    )
    actual = filter_segments(target, CATALOG_SEGMENTS).selectExpr(fingerprint_sql)
    missing = expected.dropDuplicates(["fingerprint"]).join(
        actual, "fingerprint", "left_anti"
    )
    return missing.select(country.prefixed("listing_id").alias("catalog_id"), "segment")


def fit_media_size(documents: DataFrame) -> DataFrame:
    """Fit a least-squares regression of media document size in characters on image count.

    Return a single row. The slope is zero if all documents have the same image count, and both
    coefficients are null if there are no samples.
    """
    samples = (
        documents.filter(f"sk = '{MEDIA_DOCUMENT}'")
        .withColumn("images", image_count())
        .selectExpr("images", "length(data) AS chars")
    )
    return samples.selectExpr(
        "coalesce(regr_intercept(chars, images), regr_avgy(chars, images)) AS intercept",
        "if(count(images) = 0, NULL, coalesce(regr_slope(chars, images), 0D)) AS slope",
        "count(images) AS documents",
    )


def predict_media_size(
    history: History,
    intercept: float | None,
    slope: float | None,
    limit: int = DOCUMENT_LIMIT,
) -> DataFrame:
    """Predict the size of each listing's media document without building it."""
    image_counts = history.current_of(MEDIA, "data").select(
        "listing_id", F.zeroifnull(image_count()).alias("image_count")
    )
    predicted = F.lit(intercept).cast("double") + F.lit(slope).cast("double") * F.col(
        "image_count"
    )
    return image_counts.withColumn("predicted_chars", predicted).selectExpr(
        "*", f"predicted_chars > {limit:d} AS likely_oversized"
    )
