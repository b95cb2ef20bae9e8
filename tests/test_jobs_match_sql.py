"""Every job that has SQL beside it returns exactly what DuckDB computes from that SQL.

On the way, the plan of its result and of every table it writes is checked for steps that can't scale.
"""

import importlib
import importlib.util
import re
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from starforge.plans.catalog import Job, standalone_jobs
from tests.comparison import assert_tables_equal, run_duckdb_query

JOBS = standalone_jobs()

# The awkward rows also meet an awkward session: a zone with daylight saving, and no broadcast joins.
SESSION_SETTINGS = {
    "sample_dir": {},
    "awkward_dir": {
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    },
    "empty_dir": {},
    "lopsided_dir": {"spark.sql.autoBroadcastJoinThreshold": "-1"},
}
# Between them, these jobs reach the joins that salt hot keys.
SKEW_TEST_JOBS = (
    "check_primary_keys",
    "city_standardisation",
    "customer_duplicate_groups",
    "customer_purchases_paged_export",
    "fact_version_lookup",
    "load_reconciliation",
    "order_line_outliers",
    "promotion_sales",
    "sales_by_city_as_was",
    "sales_hierarchy_rollup",
    "staging_key_update",
    "warehouse_full_refresh",
)

# Joins without a key, Python that takes one row at a time, and windows over a whole table.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython|Window .*\n(.*Sort .*\n)?.*SinglePartition"
)


def assert_scalable_plan(rows: DataFrame) -> DataFrame:
    assert not UNSCALABLE_PLAN_PATTERN.search(
        rows._jdf.queryExecution().executedPlan().toString()
    )
    return rows


def get_reference_sql(job: Job) -> str | None:
    module = f"{job.__module__.rpartition('.')[0]}.sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), job.__name__.upper(), None)


CASES = [
    (name, dataset)
    for name, job in JOBS.items()
    for dataset in SESSION_SETTINGS
    if get_reference_sql(job) and (dataset != "lopsided_dir" or name in SKEW_TEST_JOBS)
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Starts the selected cases a few at a time; on tables this small a single job leaves the cores idle."""

    def run(name: str, dataset: str, folder: str) -> pa.Table:
        session = spark.newSession()
        for setting, value in SESSION_SETTINGS[dataset].items():
            session.conf.set(setting, value)
        return assert_scalable_plan(JOBS[name](session, folder)).toArrow()

    tests = [
        item
        for item in request.session.items
        if item.originalname == test_job_matches_sql.__name__
    ]
    cases = [
        (test.callspec.params["name"], test.callspec.params["dataset"])
        for test in tests
    ]
    frame_class = type(spark.range(0))
    pool = ThreadPoolExecutor(5)
    writer_of = frame_class.write.fget
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            frame_class,
            "write",
            property(lambda rows: writer_of(assert_scalable_plan(rows))),
        )
        yield {
            case: pool.submit(run, *case, request.getfixturevalue(case[1]))
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name, dataset", CASES)
def test_job_matches_sql(request, results, name, dataset):
    expected = run_duckdb_query(
        get_reference_sql(JOBS[name]), request.getfixturevalue(dataset)
    )
    assert_tables_equal(results[name, dataset].result(), expected)
    if dataset == "awkward_dir":
        assert expected.num_rows > 0


@pytest.mark.parametrize(
    "other",
    [
        {"a": [1, 2]},
        {"a": [1, 2, 2]},
        {"a": [1, 1, None]},
        {"b": [1, 1, 2]},
        {"a": [1.0, 1.0, 2.0]},
    ],
    ids=["missing row", "other repeat", "null", "name", "type"],
)
def test_comparison_notices_differences(other):
    with pytest.raises(AssertionError):
        assert_tables_equal(pa.table({"a": [1, 1, 2]}), pa.table(other))


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT * FROM range(3), range(4)",
        "SELECT rank() OVER (ORDER BY -id) FROM range(9)",
    ],
)
def test_plan_check_notices_unscalable_steps(spark, sql):
    with pytest.raises(AssertionError):
        assert_scalable_plan(spark.sql(sql))
