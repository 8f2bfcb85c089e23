"""Tests for the query plan properties that let jobs scale to large, skewed tables."""

import re
from dataclasses import replace
from functools import partial
from uuid import uuid4

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from relist.model import STATE, Country
from relist.operators import keys
from relist.operators.history import History
from relist.operators.layouts import decode_export
from relist.operators.scopes import Scope
from relist.plans.run import Locations, Run
from relist.plans.transfer import migrate
from relist.plans.validation import validate_catalog, validate_search
from relist.queries import commands, listings, payloads, rehearsal, validation
from relist.sources import folders
from relist.tables import EXPORT_LINES
from tests.support.compare import rows_on_disk


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def cluster(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    session.conf.set("spark.sql.debug.maxToStringFields", "10000")
    return session


@pytest.mark.parametrize(
    ("query", "parses", "shuffles"),
    [
        (listings.assemble_listing_segments, 0, 1),
        (listings.extract_attributes, 1, 1),
        (listings.extract_price, 1, 1),
        (listings.extract_state, 1, 1),
        (listings.normalize_street, 1, 1),
        (listings.resolve_run_scopes, 0, 16),
        (validation.state_mapping_counts, 1, 2),
        (validation.state_mapping_mismatches, 1, 2),
        (validation.compare_media_fields, 2, 2),
        (validation.compare_catalog_fields, 4, 4),
    ],
)
def test_payloads_are_parsed_once_in_the_jvm(
    cluster, sample_dir, monkeypatch, query, parses, shuffles
):
    monkeypatch.setattr(keys, "BROADCAST_BYTES", 0)
    df = query(cluster, sample_dir)
    logical_plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"isnull\(lambda root#\d+\.struct\)", logical_plan)) == parses
    assert get_executed_plan(df).count("Exchange ") <= shuffles
    assert not re.search("Python|Broadcast|Cartesian", get_executed_plan(df))


@pytest.mark.parametrize(
    "build",
    [
        payloads.unwrap_payloads,
        payloads.prune_payload_top_level,
        payloads.prune_payload_deep,
        payloads.payload_union_schema,
        lambda spark, data_dir: decode_export(
            rehearsal.read(spark, data_dir, EXPORT_LINES)
        ),
    ],
)
def test_lossless_traversals_parse_json_in_one_arrow_pass(cluster, sample_dir, build):
    plan = get_executed_plan(build(cluster, sample_dir))
    assert len(re.findall("ArrowEvalPython|MapInArrow", plan)) == 1
    assert not re.search("BatchEvalPython|from_json|parseJson", plan)


@pytest.fixture
def writes(monkeypatch):
    """Capture the physical plan of every Parquet or JSON report write."""
    plans = []
    for method in ("parquet", "json"):

        def write_spy(
            writer, *args, original_write=getattr(DataFrameWriter, method), **options
        ):
            plans.append(get_executed_plan(writer._df))
            original_write(writer, *args, **options)

        monkeypatch.setattr(DataFrameWriter, method, write_spy)
    return plans


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        pytest.param(partial(migrate, clean_first=True), 1, id="clean first"),
        pytest.param(validate_catalog, 2, id="one pairing of keys and one of states"),
    ],
)
def test_job_avoids_redundant_source_scans(cluster, sample_dir, writes, job, scans):
    job(rehearsal.new_run(cluster, sample_dir))
    assert sum(plan.count("listing_segments.parquet") for plan in writes) == scans


def test_validation_scans_catalog_once_for_keys_and_once_for_contents(
    cluster, sample_dir, writes
):
    validate_catalog(rehearsal.new_run(cluster, sample_dir))
    assert sum(plan.count("catalog_segments.parquet") for plan in writes) == 2
    assert not any("Subquery" in plan for plan in writes)


@pytest.fixture
def scratch(monkeypatch, tmp_path):
    """Redirect all intermediate tables to a temporary directory and return its path."""
    monkeypatch.setattr(folders, "new_folder", lambda *_: f"{tmp_path}/{uuid4().hex}")
    return tmp_path


def test_validation_does_not_materialize_matching_keys(cluster, sample_dir, scratch):
    result = validate_catalog(rehearsal.new_run(cluster, sample_dir))
    state_counts = result.details.where(f"segment = '{STATE}'").first()
    compared_count = state_counts.expected_pairs + state_counts.target_rows
    assert rows_on_disk(scratch) == result.counts["missing_pairs"] + compared_count


def test_validation_does_not_materialize_matching_documents(
    cluster, sample_dir, scratch
):
    summary_df = validate_search(rehearsal.new_run(cluster, sample_dir)).details
    total = summary_df.where("section = 'total'").first()
    assert (
        rows_on_disk(scratch)
        == total.missing_count + total.field_mismatches + summary_df.count()
    )


def test_table_unchanged_across_runs_is_counted_once(cluster, sample_dir):
    counts_df = commands.search_job_entry(cluster, sample_dir)
    counts_df.collect()
    final_plan = get_executed_plan(counts_df).partition("== Initial Plan ==")[0]
    for table in ("catalog_segments", "catalog_references", "search_documents"):
        assert final_plan.count(f"{table}.parquet") == 1


@pytest.mark.parametrize(
    ("buckets", "shuffles", "open_files"), [(1, 0, "100"), (4, 1, "0")]
)
def test_seed_is_shuffled_only_for_bucketing(
    cluster, sample_dir, monkeypatch, buckets, shuffles, open_files
):
    saved_dfs = []
    original_save = folders.save_parquet

    def save_spy(df, *args):
        saved_dfs.append(df)
        original_save(df, *args)

    monkeypatch.setattr(folders, "save_parquet", save_spy)
    search = replace(rehearsal.new_run(cluster, sample_dir), buckets=buckets).search
    initial_count = search.read().count()
    search.put(cluster.range(1).selectExpr("'new' AS pk", "'new' AS sk"))
    seed_df = saved_dfs[-1]
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    assert get_executed_plan(seed_df).count("Exchange hashpartitioning") == shuffles
    assert (seed_df.sparkSession.conf.get(conf_key), cluster.conf.get(conf_key)) == (
        open_files,
        "0",
    )
    assert seed_df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
    assert search.read().count() == initial_count + 1


def test_missing_listing_samples_are_limited_before_shuffle(cluster, sample_dir):
    plan = get_executed_plan(validation.search_presence_report(cluster, sample_dir))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(cluster, sample_dir):
    plan = get_executed_plan(validation.state_mapping_mismatches(cluster, sample_dir))
    assert plan.count("EqualTo(segment,SEGMENT#STATE)") == 2
    assert "StringStartsWith(catalog_id,AE#)" in plan
    assert (
        "ReadSchema: struct<catalog_id:string,segment:string,state_type:string>" in plan
    )


@pytest.fixture
def looping(cluster):
    """Return a skewed history of 30,000 rows, half of which belong to one listing."""
    return cluster.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 'hot', string(id)) AS listing_id",
        f"'{STATE}' AS segment",
        "id AS version",
        "string(NULL) AS updated_at",
        "string(NULL) AS created_at",
        "md5(string(id)) AS data",
    )


@pytest.mark.parametrize(
    ("limit", "before_shuffle"),
    [(100, ["partial_max_by"]), (1000, ["partial_max_by", "BroadcastHashJoin"])],
)
def test_hot_key_is_partially_aggregated_before_shuffle(
    cluster, looping, monkeypatch, limit, before_shuffle
):
    monkeypatch.setattr(keys, "BROADCAST_BYTES", limit)
    ids_df = looping.where("version < 100").select("listing_id")
    selection = Run(cluster, Country("AE"), Locations()).select(Scope(ids_df))
    current_df = selection.of(History(looping)).current_of(STATE, "version", "data")
    first_stage = (
        get_executed_plan(current_df).partition("Range")[0].rpartition("Exchange")[2]
    )
    assert re.findall(r"partial_max_by|\w+Join", first_stage) == before_shuffle
    assert current_df.count() == 51
    assert current_df.where("listing_id = 'hot'").first().version == 29_998


def test_counting_versions_shuffles_the_current_rows_once(looping):
    current_df = History(looping).current_with_versions(["version", "data"])
    assert get_executed_plan(current_df).count("partial_max_by") == 1
    assert (
        "partial_max_by"
        in get_executed_plan(current_df).partition("Exchange")[2].splitlines()[1]
    )
    assert "collect_" not in get_executed_plan(current_df)
    hot_row = current_df.where("listing_id = 'hot'").first()
    assert (hot_row.version, hot_row.versions) == (29_998, 15_000)


def max_hot_key_rows_per_task(df):
    pandas_df = df.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
    assert len(pandas_df) == 30_000
    return pandas_df[pandas_df.listing_id == "hot"].groupby("task").size().max()


def test_aqe_splits_skewed_join_partitions(cluster, looping):
    cluster.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k"
    )
    cluster.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    matched_df = keys.semi_join_ids(
        looping, "listing_id", looping.select("listing_id").distinct()
    )
    assert max_hot_key_rows_per_task(matched_df) <= 15_000 / 4


def test_join_with_large_id_list_is_salted_without_aqe(cluster, looping, monkeypatch):
    cluster.conf.set("spark.sql.adaptive.enabled", "false")
    cluster.conf.set("spark.sql.shuffle.partitions", "64")
    monkeypatch.setattr(keys, "BROADCAST_BYTES", 1000)
    ids_df = looping.select("listing_id").distinct()
    joined_df = keys.join_skewed(looping, "listing_id", ids_df, salt="version")
    assert "Broadcast" not in get_executed_plan(joined_df)
    assert max_hot_key_rows_per_task(joined_df) <= 15_000 / 4


def test_salted_anti_join_distributes_unmatched_hot_key(cluster, looping):
    cluster.conf.set("spark.sql.adaptive.enabled", "false")
    cluster.conf.set("spark.sql.shuffle.partitions", "64")
    ids_df = keys.listed(cluster, "listing_id", ["other"])
    unmatched_df = keys.anti_join_ids(looping, "listing_id", ids_df, salt="version")
    assert max_hot_key_rows_per_task(unmatched_df) <= 15_000 / 4
