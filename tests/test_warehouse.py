"""Tests for publishing warehouse versions and running DML statements on stored tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starforge import Table
from starforge.sources import statements
from starforge.sources.folder import Folder
from starforge.sources.scratch import materialize, scratch_path
from tests.builders import collect_sorted_rows

STOCK = Table(
    "stock", {"id": "bigint", "amount": "bigint", "note": "string"}, primary_key=("id",)
)
OTHER = Table("other", {"id": "bigint"})


def list_data_files(warehouse) -> set[Path]:
    return set(Path(warehouse.location).rglob("*.parquet"))


@pytest.fixture
def stocked(spark, warehouse):
    """Return a warehouse whose stock table holds IDs 0 to 8, three rows per file, each with amount 10."""
    with warehouse.load() as draft:
        draft.append(
            STOCK, spark.range(9, numPartitions=3).withColumn("amount", F.lit(10))
        )
    return warehouse


def test_append_resolves_columns_by_name_and_casts_to_schema(spark, warehouse):
    with warehouse.load() as draft:
        draft.append(
            STOCK, spark.sql("SELECT '5' AS amount, 1 AS id, 'dropped' AS extra")
        )
    assert collect_sorted_rows(warehouse.read(STOCK)) == [(1, 5, None)]
    assert (
        warehouse.read(OTHER).dtypes == [("id", "bigint")]
        and warehouse.read(OTHER).isEmpty()
    )


def test_reads_have_snapshot_isolation(spark, stocked):
    snapshot_df = stocked.read(STOCK)
    with stocked.load() as draft:
        draft.replace(STOCK, draft.read(STOCK).filter("id < 2"))
        draft.append(OTHER, spark.range(4))
        assert (stocked.read(STOCK).count(), stocked.read(OTHER).count()) == (9, 0)
    assert (
        stocked.read(STOCK).count(),
        stocked.read(OTHER).count(),
        snapshot_df.count(),
    ) == (2, 4, 9)


def test_failed_load_rolls_back(spark, stocked):
    files_before = list_data_files(stocked)
    with pytest.raises(ZeroDivisionError), stocked.load() as draft:
        draft.replace(STOCK, spark.range(1))
        draft.progress["step"] = 1 / 0
    assert (
        stocked.current().number,
        stocked.read(STOCK).count(),
        list_data_files(stocked),
    ) == (1, 9, files_before)


def test_second_commit_of_concurrent_loads_is_rejected(spark, warehouse):
    with pytest.raises(
        RuntimeError, match="Another job"
    ), warehouse.load() as stale_draft:
        stale_draft.append(OTHER, spark.range(1))
        with warehouse.load() as concurrent_draft:
            concurrent_draft.append(OTHER, spark.range(2))
    assert warehouse.read(OTHER).count() == 2


def test_drop_deletes_only_files_written_by_current_load(spark, stocked):
    files_before = list_data_files(stocked)
    with stocked.load() as draft:
        draft.append(OTHER, spark.range(3))
        draft.drop(OTHER, STOCK)
    assert stocked.current().tables == [] and list_data_files(stocked) == files_before
    with pytest.raises(KeyError):
        Folder(spark, stocked.location).remove("tables")


def test_statements_return_row_counts_and_rewrite_only_affected_files(stocked):
    files_before = set(stocked.read(STOCK).inputFiles())
    with stocked.load() as draft:
        assert (
            statements.insert_values(
                draft, STOCK, [{"id": 20}, {"id": 21, "note": "new"}]
            )
            == 2
        )
        assert (
            statements.delete(draft, STOCK, (F.col("id") < 2) | (F.col("amount") > 10))
            == 2
        )
        assert (
            statements.update(
                draft, STOCK, F.col("id") == 4, {"amount": F.col("amount") + 1}
            )
            == 1
        )
        assert statements.delete(draft, STOCK, F.col("note") == "absent") == 0
    remaining_rows = [
        (row_id, 11 if row_id == 4 else 10, None) for row_id in range(2, 9)
    ]
    assert collect_sorted_rows(stocked.read(STOCK)) == [
        *remaining_rows,
        (20, None, None),
        (21, None, "new"),
    ]
    assert len(files_before & set(stocked.read(STOCK).inputFiles())) == 1


def test_failed_statement_leaves_draft_unchanged(stocked):
    rows_before = collect_sorted_rows(stocked.read(STOCK))
    with stocked.load() as draft:
        statements.delete(draft, STOCK, F.col("id") == 0)
        with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
            statements.update(
                draft, STOCK, F.col("id") > 2, {"amount": 1 / (F.col("id") - 8)}
            )
    assert collect_sorted_rows(stocked.read(STOCK)) == rows_before[1:]


def test_literal_rejects_unknown_columns(spark):
    with pytest.raises(ValueError, match="no column amuont"):
        STOCK.literal(spark, [{"amuont": 1}])


def test_merge_combines_matched_rows_and_inserts_unmatched_rows(spark, stocked):
    def sum_amounts(df):
        return df.groupBy("id").agg(F.sum("amount").alias("amount"))

    files_before = set(stocked.read(STOCK).inputFiles())
    with stocked.load() as draft:
        statements.merge(
            draft,
            STOCK,
            spark.sql("SELECT * FROM VALUES (8, 2), (9, 5) AS t(id, amount)"),
            sum_amounts,
        )
    assert collect_sorted_rows(stocked.read(STOCK), "id", "amount") == [
        *((row_id, 10) for row_id in range(8)),
        (8, 12),
        (9, 5),
    ]
    assert len(files_before & set(stocked.read(STOCK).inputFiles())) == 2


@pytest.mark.parametrize("step", [10, -10])
def test_identity_column_continues_existing_sequence(spark, warehouse, step):
    for amounts_df in (spark.range(5, 7), spark.range(0), spark.range(2)):
        with warehouse.load() as draft:
            statements.insert_with_identity(
                draft,
                STOCK,
                amounts_df.toDF("amount"),
                ["amount"],
                first=100,
                step=step,
            )
    id_by_amount = dict(collect_sorted_rows(warehouse.read(STOCK), "amount", "id"))
    assert [id_by_amount[amount] for amount in (5, 6, 0, 1)] == [
        100 + step * index for index in range(4)
    ]


def test_compaction_preserves_rows_and_reduces_file_count(stocked):
    rows_before = collect_sorted_rows(stocked.read(STOCK))
    statements.compact(stocked, "stock")
    assert (
        collect_sorted_rows(stocked.read(STOCK)),
        len(stocked.read(STOCK).inputFiles()),
    ) == (rows_before, 1)


def test_tables_can_be_queried_in_sql(spark, stocked):
    stocked.create_views()
    assert spark.sql("SELECT sum(amount) FROM stock").first()[0] == 90


def test_materialize_writes_to_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert all(
        str(tmp_path) in file
        for file in materialize(session.range(3), "numbers").inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=fake_context), "any")
