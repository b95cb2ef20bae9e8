"""Build, maintain and query a sales warehouse. Each command is one run that a scheduler can start and retry."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starforge.plans.catalog import standalone_jobs
from starforge.plans.cleansing.consolidation import consolidate_customers
from starforge.plans.exports import purchases
from starforge.plans.imports import people, promotions, surveys
from starforge.plans.loads import maintenance, staging, star
from starforge.plans.loads.limits import STAR_LIMITS, Limits
from starforge.plans.model import Star
from starforge.plans.quality.checks import require_clean_source
from starforge.plans.quality.reconciliation import quarantine_summary
from starforge.plans.reports import sales as reports
from starforge.plans.sensors.ingest import ingest_logs
from starforge.plans.sensors.strict import load_logs_strictly
from starforge.session import start_session
from starforge.sources import statements
from starforge.sources.scratch import release_scratch
from starforge.sources.shop import Source
from starforge.sources.warehouse import Warehouse
from starforge.streaming import products, sales, sensors
from starforge.streaming.inbox import Inbox

WAREHOUSE_COMMANDS = {
    "check-source": require_clean_source,
    "initial-load": star.initial_load,
    "incremental-load": star.incremental_load,
    "recurring-loads": star.recurring_loads,
    "full-refresh": star.full_refresh,
    "update-customers": star.update_customers,
    "backfill": star.backfill_late_sales,
    "stage-sales": staging.stage_raw_sales,
    "update-staged-keys": staging.update_staged_keys,
    "stage-catalogue": staging.stage_catalogue,
    "upsert-products": maintenance.upsert_products,
    "consolidate-customers": consolidate_customers,
    "compact": statements.compact,
    "import-people": people.import_people,
    "import-employees": people.import_employees,
    "import-children": people.import_children,
    "import-promotion-names": promotions.import_promotion_names,
    "import-promotions": promotions.import_promotions,
    "import-surveys": surveys.import_surveys,
    "import-sensor-logs": ingest_logs,
    "import-sensor-files": load_logs_strictly,
    "stream-order-lines": sales.load_arriving_lines,
    "stream-daily-sales": sales.update_daily_sales,
    "stream-snapshots": products.merge_arriving_snapshots,
    "stream-sensor-hours": sensors.update_hourly_figures,
    "stream-sensor-latest": sensors.update_latest_readings,
    "report-quarantine": quarantine_summary,
    "report-cities": reports.by_city_category_month,
    "report-weekdays": reports.by_weekday,
    "report-hierarchy": reports.hierarchy_rollup,
    "report-top-products": reports.top_products,
    "report-cheapest": purchases.cheapest_purchases_document,
    "export-purchases": purchases.export_sorted_purchases,
}


def _build_limits(mode: str) -> Limits:
    if mode not in ("quarantine", "fail"):
        raise argparse.ArgumentTypeError("choose quarantine or fail")
    return replace(STAR_LIMITS, strict=mode == "fail")


# Each command exposes only the options that match its function's parameters.
_DAY = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
OPTIONS = {
    "source": {"help": "folder of the source tables"},
    "warehouse": {"help": "location of the warehouse"},
    "customers": {"help": "folder of a newer extract of the customer tables"},
    "limits": {
        "type": _build_limits,
        "metavar": "{quarantine,fail}",
        "help": "enforce the declared lengths and ranges",
    },
    "inbox": {"type": Inbox, "help": "folder in which Parquet files arrive"},
    "files": {"help": "folder of the files to read"},
    "folder": {"help": "new folder for the exported files"},
    "snapshot_date": _DAY,
    "effective": _DAY,
    "cutoff": _DAY,
    "after": _DAY,
    "through": _DAY,
    "encoding": {},
    "root": {"help": "JSON key that holds the array"},
    "name": {"help": "a customer's full name"},
    "table_name": {},
    "count": {"type": int},
    "strict": {"action": "store_true"},
    "skip_header": {"action": "store_true"},
}
_OPTION_FOR = {"source_dir": "source", "star": "warehouse"}
_OPENERS = {
    "source": Source,
    "customers": Source,
    "warehouse": Warehouse,
    "star": lambda spark, location: Star.open(Warehouse(spark, location)),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starforge", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in {**WAREHOUSE_COMMANDS, **standalone_jobs()}.items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(function=function)
        signature = inspect.signature(function)
        for parameter in signature.parameters.values():
            option = _OPTION_FOR.get(parameter.name, parameter.name)
            if option in OPTIONS:
                subparser.add_argument(
                    f"--{option.replace('_', '-')}",
                    dest=parameter.name,
                    required=parameter.default is parameter.empty,
                    default=argparse.SUPPRESS,
                    **OPTIONS[option],
                )
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--output",
                help="new folder for the result as Parquet, instead of showing it",
            )
    return parser


def _call_with_options(
    spark: SparkSession, function: Callable, options: dict
) -> object:
    kwargs = {
        name: _OPENERS[name](spark, value) if name in _OPENERS else value
        for name, value in options.items()
    }
    return function(spark, **kwargs) if "source_dir" in kwargs else function(**kwargs)


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    function = options.pop("function")
    output = options.pop("output", None)
    try:
        result = _call_with_options(start_session(), function, options)
        if output:
            result.write.parquet(output)
        elif isinstance(result, DataFrame):
            result.show(truncate=False)
        elif result is not None:
            print(result)
    finally:
        release_scratch()
