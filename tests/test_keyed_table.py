"""Tests for KeyedTable upserts, deletes and commits."""

from concurrent.futures import ThreadPoolExecutor
from itertools import compress
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from relist.model import CATALOG_DOCUMENT, PRICE, STATE, Country
from relist.operators.keys import InvalidKeyError, KeyLayout
from relist.sources.folders import new_folder
from relist.sources.keyed_table import KeyedTable
from relist.sources.switch import ConcurrentWriteError, VersionedStore
from relist.tables import CATALOG, LONG, SEARCH, STRING, TableSpec
from tests.support.compare import rows_on_disk, values

SPEC = TableSpec("things", ("id",), {"id": LONG, "name": STRING, "note": STRING})


@pytest.fixture
def things(spark):
    return lambda start, end, name: spark.range(start, end, 1, 1).withColumn(
        "name", F.lit(name)
    )


@pytest.fixture
def table(spark, tmp_path, things):
    things(0, 3, "seed").withColumn("note", F.lit("old")).write.parquet(
        f"{tmp_path}/seed"
    )
    return KeyedTable(spark, SPEC, f"{tmp_path}/table", f"{tmp_path}/seed")


@pytest.fixture
def catalog(spark, tmp_path):
    """Create a catalog with three country prefixes, each with ten two-segment listings."""
    table = KeyedTable(spark, CATALOG, f"{tmp_path}/catalog")
    listings_df = spark.range(10).selectExpr(
        "id", "explode(array('AE#', 'SA#', 'sa#')) AS prefix"
    )
    segment_expr = f"explode(array{PRICE, STATE}) AS segment"
    table.put(
        listings_df.selectExpr(
            "concat(prefix, id) AS catalog_id", segment_expr
        ).coalesce(1)
    )
    return table


def test_put_upserts_full_rows_without_modifying_seed(spark, table, things):
    change = table.put(things(2, 4, "new"))
    assert values(change.table_with_actions(), "id", "name", "note", "action") == [
        (0, "seed", "old", "kept"),
        (1, "seed", "old", "kept"),
        (2, "new", None, "replaced"),
        (3, "new", None, "inserted"),
    ]
    assert values(spark.read.parquet(table.seed), "name") == ["seed"] * 3
    assert KeyedTable(spark, SPEC, table.location).read().count() == 4


def test_failed_or_uncommitted_write_leaves_table_unchanged(table, things):
    failing_df = things(0, 9, "new").withColumn(
        "note", F.expr("if(id = 8, raise_error('stop'), '')")
    )
    with pytest.raises(PySparkException):
        table.put(failing_df)
    table.stage(things(0, 9, "staged"))
    assert values(table.read(), "name") == ["seed"] * 3
    assert not table.is_written()


def test_task_retries_do_not_affect_rows_or_counts(spark, table):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost for the test")

    change = table.put(spark.range(0, 100, 1, 2).mapInArrow(fail_once, "id bigint"))
    assert change.count == table.read().count() == 100


def test_failure_just_before_commit_causes_no_data_loss(table, things, monkeypatch):
    def fail_commit(*args):
        raise OSError("stopped for the test")

    table.put(things(0, 1, "new"))
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(VersionedStore, "advance", fail_commit)
        table.delete(things(0, 3, ""))
    assert values(table.read(), "name") == ["new", "seed", "seed"]
    table.delete(things(1, 2, ""))
    assert values(table.read(), "id", "name") == [(0, "new"), (2, "seed")]


@pytest.mark.parametrize(
    ("columns", "error", "message"),
    [
        (["name"], InvalidKeyError, "absent key columns: id"),
        (["nullif(id, 1) AS id"], InvalidKeyError, "null key columns for things: id"),
        (["id", "1 AS colour"], ValueError, "colour"),
        (["id", "1 AS name"], ValueError, "name:int"),
    ],
)
def test_put_rejects_invalid_rows_without_modifying_table(
    table, things, columns, error, message
):
    with pytest.raises(error, match=message):
        table.put(things(0, 3, "new").selectExpr(*columns))
    assert not table.is_written()


def test_stale_commit_raises_concurrent_write_error(table, things):
    first = table.stage(things(0, 1, "first"))
    second = table.stage(things(0, 1, "second"))
    first.commit()
    with pytest.raises(ConcurrentWriteError):
        second.commit()


def test_exactly_one_concurrent_commit_succeeds(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    barrier = Barrier(4)

    def try_commit(base_version, name):
        barrier.wait()
        try:
            store.advance(base_version, name)
        except ConcurrentWriteError:
            return False
        return True

    with ThreadPoolExecutor(4) as pool:
        for version in range(20):
            [winner] = compress("abcd", pool.map(try_commit, [version] * 4, "abcd"))
            assert store.current() == (version + 1, winner)


def test_put_rewrites_only_affected_partitions_once(spark, catalog):
    unchanged_files = [
        path for path in catalog.read().inputFiles() if "=AE-PRICE-" not in path
    ]
    df = spark.range(8, 12).selectExpr(
        "concat('AE#', id) AS catalog_id", f"'{PRICE}' AS segment"
    )
    catalog.put(df)
    assert (rows_on_disk(catalog.location), catalog.read().count()) == (60 + 12, 62)
    assert len(unchanged_files) == 5 and set(unchanged_files) < set(
        catalog.read().inputFiles()
    )
    assert [Path(folder).name for folder in catalog.superseded()] == [
        "_part=AE-PRICE-0"
    ]
    assert (
        "Exchange" not in catalog.read()._jdf.queryExecution().executedPlan().toString()
    )


def test_deleting_a_country_writes_no_data(catalog):
    assert [catalog.delete_where(Country("SA").has_catalog_id()) for _ in range(2)] == [
        20,
        0,
    ]
    assert (rows_on_disk(catalog.location), catalog.read().count()) == (60, 40)


def test_small_change_rewrites_only_affected_buckets(spark, tmp_path, things):
    KeyedTable(spark, SPEC, str(tmp_path), buckets=20).put(things(0, 400, "a"))
    table = KeyedTable(spark, SPEC, str(tmp_path))
    table.put(things(1, 2, "b"))
    table.delete(things(2, 3, ""))
    assert values(table.read().filter("id < 4"), "id", "name") == [
        (0, "a"),
        (1, "b"),
        (3, "a"),
    ]
    assert rows_on_disk(tmp_path) < 400 + 2 * 30
    ids_in_bucket = values(table.read_around(things(1, 2, "")), "id")
    assert 1 in ids_in_bucket and len(ids_in_bucket) < 30


def test_search_put_upserts_by_key_across_country_partitions(spark, tmp_path):
    def make_documents(*rows):
        df = spark.createDataFrame(rows, "pk string, country string").coalesce(1)
        return df.withColumn("sk", F.lit(CATALOG_DOCUMENT))

    search = KeyedTable(spark, SEARCH, str(tmp_path))
    search.put(make_documents(("A", "sa"), ("B", "sa"), ("C", None), ("D", "qa")))
    search.put(make_documents(("A", "ae"), ("C", "ae")))
    assert rows_on_disk(tmp_path) == 4 + 3
    search.delete(make_documents(("B", None)))
    assert values(search.read(), "pk", "country") == [
        ("A", "ae"),
        ("C", "ae"),
        ("D", "qa"),
    ]


def test_seed_copy_preserves_null_keys_and_duplicates(spark, tmp_path):
    expected = [
        ("A", "ae"),
        ("B", "sa"),
        ("A", "ae"),
        (None, "sa"),
        ("C", None),
        ("D", "AE"),
    ]
    seed_df = spark.createDataFrame(
        [*expected, ("gone", "ae")], "pk string, country string"
    )
    seed_df = seed_df.withColumn("sk", F.lit(CATALOG_DOCUMENT))
    seed_df.coalesce(1).write.parquet(f"{tmp_path}/seed")
    search = KeyedTable(spark, SEARCH, f"{tmp_path}/table", f"{tmp_path}/seed")
    search.delete(seed_df.filter("pk = 'gone'"))
    assert values(search.read(), "pk", "country") == sorted(expected, key=repr)
    assert values(search.contents().only({"ae-catalog-0"}).rows, "pk") == ["A", "A"]


def test_rejects_incompatible_key_layouts(spark, catalog):
    for layout in (KeyLayout("id"), KeyLayout("id", "ID"), KeyLayout("id", "Data")):
        with pytest.raises(InvalidKeyError):
            CATALOG.keyed_as(layout)
    with pytest.raises(InvalidKeyError, match="keyed by catalog_id, segment"):
        KeyedTable(
            spark, CATALOG.keyed_as(KeyLayout("PK", "SK")), catalog.location
        ).read()


def test_delete_where_keeps_rows_when_predicate_is_null(table):
    assert table.delete_where(F.expr("nullif(id, 0) = 1")) == 1
    assert values(table.read(), "id") == [0, 2]


def test_rejects_plain_parquet_as_table_location(spark, table):
    for location in (table.seed, str(next(Path(table.seed).glob("part-*")))):
        with pytest.raises(ValueError, match="pass it as a seed"):
            KeyedTable(spark, SPEC, location)


def test_scratch_tables_use_checkpoint_dir(spark):
    assert new_folder(spark, "scratch").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_folder(SimpleNamespace(conf={}, sparkContext=context), "scratch")
