"""Full SCD Type 2 history for products and customers, each built in a single job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.constraints import validity_violations, run_checks
from starforge.operators.history import (
    Dimension,
    history_from_events,
    history_from_snapshots,
)
from starforge.operators.ordering import last_per_group, number_rows
from starforge.plans import extracts
from starforge.plans.loads.dimensions import record_applied_snapshot, write_dimension
from starforge.plans.model import CUSTOMER, DIM_CUSTOMER, DIM_PRODUCT, PRODUCT
from starforge.sources.shop import PERSONS, SNAPSHOTS, Source
from starforge.sources.warehouse import Draft, Warehouse


def product_versions(source: Source) -> DataFrame:
    """Return one row per run of consecutive snapshots in which a product's attributes are unchanged."""
    return history_from_snapshots(
        extracts.products(source, source.read(SNAPSHOTS)),
        PRODUCT,
        source.snapshot_dates,
    )


def customer_versions(source: Source) -> DataFrame:
    """Return one row per individual account and period in a city. The highest address ID breaks same-day ties."""
    address_events = extracts.read_home_addresses(source).filter(F.isnotnull("city"))
    address_events = last_per_group(
        address_events, ["person_id", "linked_on"], ["address_id"]
    )
    city_history = history_from_events(
        address_events, "person_id", "linked_on", ["city"]
    )
    names = source.read(PERSONS).select("person_id", extracts.customer_name())
    return extracts.get_individual_accounts(
        source, city_history.join(names, "person_id")
    ).drop("person_id")


def _assign_surrogate_keys(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Assign keys by `valid_from`, then business key, as incremental merges do, so they are stable as history grows."""
    return number_rows(versions, ["valid_from", dimension.business_key], dimension.key)


def load_product_history(source: Source, draft: Draft) -> None:
    """Overwrite the product dimension with the history derived from all snapshots."""
    versions = _assign_surrogate_keys(product_versions(source), PRODUCT)
    run_checks(
        {f"{DIM_PRODUCT.name}.validity": validity_violations(versions, "product_id")}
    ).require()
    write_dimension(draft, PRODUCT, versions)
    record_applied_snapshot(draft, DIM_PRODUCT, source.latest_snapshot_date)


def load_customer_history(source: Source, draft: Draft) -> None:
    """Overwrite the customer dimension with the history derived from dated home address links."""
    write_dimension(
        draft, CUSTOMER, _assign_surrogate_keys(customer_versions(source), CUSTOMER)
    )
    (max_valid_from,) = draft.read(DIM_CUSTOMER).agg(F.max("valid_from")).collect()[0]
    record_applied_snapshot(draft, DIM_CUSTOMER, max_valid_from)


def product_scd2_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all product versions, covering renames, category changes, deletions and re-additions."""
    warehouse = Warehouse.scratch(spark)
    with warehouse.load() as draft:
        load_product_history(Source(spark, source_dir), draft)
    return warehouse.read(DIM_PRODUCT)


def customer_scd2_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all customer versions, with a new version for each change of city."""
    warehouse = Warehouse.scratch(spark)
    with warehouse.load() as draft:
        load_customer_history(Source(spark, source_dir), draft)
    return warehouse.read(DIM_CUSTOMER)
