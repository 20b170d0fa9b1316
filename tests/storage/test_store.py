from functools import partial
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit, nullif

from spokewise.operators.aggregates import add_up
from spokewise.session import concurrently
from spokewise.storage import merge, scratch
from spokewise.storage.merge import KeyedTable
from spokewise.storage.store import TableStore
from tests.support.compare import assert_rows
from tests.support.frames import make_df, make_indexed_df
from tests.support.settings import configured


@pytest.fixture
def reopen(spark, tmp_path):
    return partial(TableStore, spark, str(tmp_path / "a store"))


def test_save_preserves_types_and_column_order(spark, reopen):
    df = spark.range(4).select(
        nullif(col("id") % 2, lit(0)).alias("year"), col("id").cast("decimal(12,2)")
    )
    reopen().save("money", df, ["year"])
    saved_df = reopen().read("money")
    assert saved_df.dtypes == df.dtypes
    assert_rows(saved_df, df.collect())
    assert spark.read.parquet(*reopen().paths("money")).count() == 4


def test_interrupted_transaction_leaves_committed_state_unchanged(spark, reopen):
    store = reopen()
    store.save("a", spark.range(1))
    with pytest.raises(InterruptedError), store.change() as txn:
        txn.replace("a", spark.range(5))
        txn.append("b", spark.range(5))
        txn.notes["done"] = True
        raise InterruptedError
    store = reopen()
    assert (list(store.tables), store.notes, store.read("a").count()) == (["a"], {}, 1)
    assert len(store.unused_paths()) == 2


def test_concurrent_writer_is_rejected(spark, reopen):
    first_writer, second_writer = reopen(), reopen()
    first_writer.save("a", spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.save("a", spark.range(2))
    assert reopen().read("a").count() == 1


def test_job_cannot_resume_from_state_of_another_job(spark, reopen):
    reopen(job="nightly").save("a", spark.range(1))
    assert "a" in reopen(job="nightly") and "a" in reopen()
    with pytest.raises(ValueError, match="progress of nightly"):
        reopen(job="hourly")


def test_run_deletes_only_its_own_superseded_directories(spark, reopen):
    reopen().save("a", spark.range(1))
    store, written_paths = reopen(), []
    for size in range(4):
        written_paths += store.paths("a")
        store.save("a", spark.range(size))
    assert [Path(path).exists() for path in written_paths] == [True, False, False, True]
    assert sorted(store.unused_paths()) == sorted([written_paths[0], written_paths[3]])


def test_split_creates_empty_table_for_target_without_rows(spark, reopen):
    with reopen().change() as txn:
        txn.split(
            "both", make_indexed_df(spark, [5]), lit("a"), {"a": ["value"], "b": ["n"]}
        )
    assert_rows(reopen().read("a"), [(5,)])
    assert reopen().read("b").columns == ["n"] and reopen().read("b").isEmpty()


@pytest.fixture
def small_buckets():
    with mock.patch.multiple(merge, BUCKET_BYTES=20_000, NEIGHBOUR_BITS=10):
        yield


def ones(spark, start, stop):
    return spark.range(start, stop).selectExpr("id AS n", "1L AS value")


def test_merge_reads_and_rewrites_only_affected_buckets(spark, small_buckets, any_size):
    store = TableStore(spark)
    table = KeyedTable("sums", ["n"])
    sum_by_key = partial(add_up, by=["n"])
    with store.change() as txn:
        table.add(txn, ones(spark, 0, 50_000))
    original_paths = set(store.paths("sums"))
    with mock.patch.object(
        merge, "matching_rows", wraps=merge.matching_rows
    ) as lookup_spy:
        with store.change() as txn:
            merged = table.merge(txn, make_indexed_df(spark, [10, 20]), sum_by_key)
    assert_rows(merged.before, [(0, 1), (1, 1)])
    assert_rows(merged.after, [(0, 11), (1, 21)])
    assert_rows(store.read("sums"), list(enumerate([11, 21] + [1] * 49_998)))

    (superseded_path,) = original_paths - set(store.paths("sums"))
    scanned_dirs = {
        Path(file).parent.name for file in lookup_spy.call_args.args[0].inputFiles()
    }
    assert scanned_dirs == {Path(superseded_path).name} and len(original_paths) >= 4


def test_large_merge_looks_up_only_existing_keys(spark):
    store = TableStore(spark)
    table = KeyedTable("sums", ["n"])
    sum_by_key = partial(add_up, by=["n"])
    existing_df = make_df(spark, [(None, 1), (-5, 1), (7, 1)], "n long, value long")
    with store.change() as txn:
        table.add(txn, existing_df)
    with mock.patch.object(
        merge, "matching_rows", wraps=merge.matching_rows
    ) as lookup_spy:
        with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
            with store.change() as txn:
                table.merge(txn, existing_df.union(ones(spark, 8, 10_000)), sum_by_key)
    assert_rows(lookup_spy.call_args.args[1], [(None,), (-5,), (7,)])
    inserted_rows = [(n, 1) for n in range(8, 10_000)]
    assert_rows(store.read("sums"), [(None, 2), (-5, 2), (7, 2), *inserted_rows])


def test_file_count_scales_with_table_size_not_batch_count(
    spark, tmp_path, small_buckets
):
    store = TableStore(spark, str(tmp_path))
    table = KeyedTable("ones", ["n"])
    for batch in range(30):
        with store.change() as txn:
            table.add(txn, ones(spark, 1000 * batch, 1000 * batch + 1000))
    assert_rows(store.read("ones"), [(n, 1) for n in range(30_000)])
    assert 2 <= len(store.paths("ones")) <= len(list(tmp_path.rglob("*.parquet"))) <= 12


def test_scratch_tables_use_shared_checkpoint_directory(spark, tmp_path):
    session = spark.newSession()
    session._jconf.setConfString(scratch.CHECKPOINT_DIR_KEY, tmp_path.as_uri())
    files = scratch.materialize(session.range(3)).inputFiles()
    assert files and all(path.startswith(tmp_path.as_uri()) for path in files)


def test_replace_deletes_previous_table_and_scope_retains_result(spark):
    with scratch.scratch_scope(spark) as retain:
        first_df = scratch.materialize(spark.range(3))
        files = [Path(urlparse(uri).path) for uri in first_df.inputFiles()]
        second_df = scratch.replace(first_df, first_df.filter("id > 0"))
        assert not any(file.exists() for file in files)
        result_df = retain(second_df)
    assert result_df.count() == 2


def test_scope_deletes_its_own_scratch_tables_created_in_any_thread(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        (inner_df,) = concurrently(spark, [partial(scratch.materialize, outer_df)])
        files = [Path(urlparse(uri).path) for uri in inner_df.inputFiles()]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files) and outer_df.count() == 3


def test_scratch_dir_raises_on_cluster_without_checkpoint_directory():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_dir(cluster_session, "table")
