from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starforge import cli
from starforge.plans.catalog import standalone_jobs
from tests import small_shop


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    """Run CLI commands on the shared SparkSession and skip scratch cleanup, since other tests still need that space."""
    monkeypatch.setattr(cli, "start_session", lambda: spark)
    monkeypatch.setattr(cli, "release_scratch", lambda: None)


def test_load_then_report(make_source, warehouse, capsys):
    source = make_source(**small_shop.TABLES)
    cli.main(
        [
            "initial-load",
            "--source",
            source.folder,
            "--warehouse",
            warehouse.location,
            "--cutoff",
            "2013-12-30",
        ]
    )
    cli.main(["report-cities", "--warehouse", warehouse.location])
    assert "|Oslo|NONE|December|4.0000|1|" in capsys.readouterr().out.replace(" ", "")


def test_report_fails_when_warehouse_is_missing(tmp_path):
    with pytest.raises(FileNotFoundError, match="No star"):
        cli.main(["report-cities", "--warehouse", str(tmp_path / "nowhere")])


def test_standalone_job_writes_output(sample_dir, tmp_path):
    cli.main(
        [
            "survey_term_counts",
            "--source",
            sample_dir,
            "--output",
            str(tmp_path / "counts"),
        ]
    )
    assert pq.read_table(tmp_path / "counts").num_rows == 2


def test_missing_option_is_a_usage_error(capsys):
    with pytest.raises(SystemExit):
        cli.main(["incremental-load", "--source", "a", "--warehouse", "b"])
    assert "--snapshot-date" in capsys.readouterr().err
    assert "sales_by_weekday" in cli.build_parser().format_help()


def test_every_job_is_documented():
    job_docs = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text()
    assert [name for name in standalone_jobs() if f"| `{name}` |" not in job_docs] == []
