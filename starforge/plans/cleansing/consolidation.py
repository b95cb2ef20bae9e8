"""Customer entity resolution: merge duplicate registrations into one golden record per customer.

A name alone is not sufficient, because different people often share one. Two registrations match if

* they share a blocking key: a current or past private address, regardless of address ID or abbreviation,
  or a combination of birth date and home city;
* their names match, ignoring case, accents, whitespace, punctuation and one typo in the first or last name;
* their middle initials do not conflict.

A person who moved within a city may have no shared blocking key. Their registrations match if the full name is
identical and rare enough that a second person with that name is unlikely to live in the same city.

Matching is transitive, so registrations are linked across multiple address changes and spelling variants.
"""

from math import prod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.text import match_form
from starforge.operators.components import connected_groups
from starforge.operators.lookups import balanced_join, lookup_join
from starforge.operators.matching import normalize_street, typo_keys
from starforge.operators.ordering import last_per_group, number_rows, top_per_group
from starforge.operators.rows import with_computed
from starforge.plans import extracts
from starforge.plans.cleansing.people import UNKNOWN_CITY, standardize_cities
from starforge.plans.model import CUSTOMER_COLUMNS
from starforge.sources.scratch import materialize
from starforge.sources.shop import ADDRESS_LINKS, ADDRESSES, PERSONS, Source
from starforge.sources.table import Table
from starforge.sources.warehouse import Warehouse

# Billing and home addresses. Those used only as office or shipping addresses are shared by unrelated people.
PRIVATE_ADDRESS_TYPES = (1, extracts.HOME_ADDRESS_TYPE)
# A full name is rare in a city if the expected number of other residents with that name is below this threshold.
RARE_NAME_THRESHOLD = 0.01
_NAME_COLUMNS = ("first", "initial", "last")

CONSOLIDATED_CUSTOMERS = Table(
    "consolidated_customers",
    {
        "customer_key": "bigint",
        **CUSTOMER_COLUMNS,
        "account_count": "bigint",
        "registration_count": "bigint",
    },
    primary_key=("customer_key",),
)
ACCOUNT_CROSSWALK = Table(
    "account_crosswalk",
    {
        "customer_id": "bigint",
        "person_id": "bigint",
        "customer_key": "bigint",
        "survivor_id": "bigint",
    },
    primary_key=("customer_id",),
    foreign_keys={"customer_key": CONSOLIDATED_CUSTOMERS},
)


def _build_blocking_keys(source: Source) -> DataFrame:
    """Build hashed blocking keys (`clue`) per `person_id` from private addresses and from birth date plus home city."""
    street = normalize_street(F.col("address_line"))
    city = match_form(F.col("city"))
    address_key = F.coalesce(
        F.concat(street, F.lit("|"), city), F.col("address_id").cast("string")
    )
    links = source.read(ADDRESS_LINKS)
    private_ids = (
        links.filter(F.col("address_type").isin(*PRIVATE_ADDRESS_TYPES))
        .select("address_id")
        .distinct()
    )
    addresses = source.read_for_parsing(ADDRESSES).join(private_ids, "address_id")
    addresses = with_computed(addresses, {"clue": F.xxhash64(address_key)}).select(
        "address_id", "clue"
    )

    birth_dates = (
        source.read(PERSONS).select("person_id", "employment.birth_date").dropna()
    )
    birth_keys = (
        extracts.read_home_addresses(source)
        .join(birth_dates, "person_id")
        .filter(F.trim("city") != "")
    )
    birth_keys = birth_keys.select(
        "person_id", F.xxhash64("birth_date", city).alias("clue")
    )
    return (
        balanced_join(links, addresses, "address_id")
        .select("person_id", "clue")
        .unionByName(birth_keys)
    )


def _names(source: Source) -> DataFrame:
    """Return normalized `first` and `last` names and the character code of the middle `initial` (0 if missing).

    Persons missing a first or last name are excluded.
    """
    name_exprs = {
        part: match_form(F.col(f"{part}_name")) for part in ("first", "middle", "last")
    }
    names = with_computed(source.read_for_parsing(PERSONS), name_exprs).dropna(
        subset=["first", "last"]
    )
    return names.withColumn("initial", F.coalesce(F.ascii("middle"), F.lit(0))).select(
        "person_id", *_NAME_COLUMNS
    )


def _build_rare_name_keys(source: Source, names: DataFrame) -> DataFrame:
    """Build keys like `_build_match_keys`, blocking on home city, for persons whose full name is rare in that city.

    A name's probability is the greater of its relative frequency and the product of its parts' frequencies.
    Frequencies exclude the two registrations that form the candidate match.
    """
    cities = extracts.read_home_addresses(source).select(
        "person_id", match_form(F.col("city")).alias("city")
    )
    residents = materialize(
        cities.distinct().dropna().join(names, "person_id"), "residents"
    )
    stats = balanced_join(
        residents,
        residents.groupBy("city").agg(F.count("*").alias("residents")),
        "city",
    )
    person_count = max(names.count(), 1)
    frequency = F.greatest(F.count("*") - 2, F.lit(0)) / person_count
    for part in _NAME_COLUMNS:
        stats = balanced_join(
            stats,
            names.groupBy(part).agg(frequency.alias(f"{part}_share")),
            part,
            scan=residents,
        )
    stats = lookup_join(
        stats,
        names.groupBy(*_NAME_COLUMNS).agg(frequency.alias("share")),
        _NAME_COLUMNS,
    )
    probability = F.greatest(
        "share", prod(F.col(f"{part}_share") for part in _NAME_COLUMNS)
    )
    block_key = F.xxhash64("city", "initial").alias("clue")
    name_key = F.xxhash64(*_NAME_COLUMNS).alias("spelling")
    return stats.filter(F.col("residents") * probability < RARE_NAME_THRESHOLD).select(
        "person_id", block_key, name_key, "initial"
    )


def _build_match_keys(source: Source, names: DataFrame) -> DataFrame:
    """Combine each person's shared blocking keys (`clue`), one-typo name keys (`spelling`) and middle `initial`."""
    first_name = F.col("first")
    last_name = F.col("last")
    name_keys = F.concat(
        F.transform(
            typo_keys(last_name), lambda key: F.xxhash64(F.lit("last"), key, first_name)
        ),
        F.transform(
            typo_keys(first_name, keep_ends=True),
            lambda key: F.xxhash64(F.lit("first"), key, last_name),
        ),
    )
    blocking_keys = materialize(_build_blocking_keys(source).distinct(), "clues")
    shared_keys = blocking_keys.groupBy("clue").count().filter(F.col("count") > 1)
    return (
        balanced_join(blocking_keys, shared_keys, "clue", "left_semi")
        .join(names, "person_id")
        .withColumn("spelling", F.explode(name_keys))
        .select("person_id", "clue", "spelling", "initial")
    )


def find_duplicate_persons(source: Source) -> DataFrame:
    """Return duplicate registrations, each with the `group_id` of its match cluster."""
    block_cols = ["clue", "spelling"]
    names = materialize(_names(source), "name-forms")
    keys = materialize(
        _build_match_keys(source, names).unionByName(
            _build_rare_name_keys(source, names)
        ),
        "match-keys",
    )
    # Impute a missing initial only if the block has exactly one distinct initial, to avoid linking different people.
    unique_initial = F.when(F.min("initial") == F.max("initial"), F.min("initial"))
    keys = keys.withColumn("initial", F.nullif("initial", F.lit(0)))
    blocks = keys.groupBy(*block_cols).agg(
        unique_initial.alias("only_initial"), F.count("*").alias("size")
    )
    links = balanced_join(keys, blocks.filter(F.col("size") > 1), block_cols)
    links = links.withColumn("initial", F.coalesce("initial", "only_initial", F.lit(0)))
    return connected_groups(links, "person_id", [*block_cols, "initial"])


def _tidy(name: str) -> Column:
    return F.nullif(F.trim(F.regexp_replace(name, r"\s+", " ")), F.lit("")).alias(name)


def _select_canonical_names(source: Source, members: DataFrame) -> DataFrame:
    """Select each group's name by spelling frequency across all persons, since typos and unusual casing are rare."""
    parts = ("first_name", "middle_name", "last_name")
    all_names = materialize(
        source.read_for_parsing(PERSONS).select("person_id", *map(_tidy, parts)),
        "names",
    )
    candidates_df = members.join(all_names, "person_id")
    for part in ("first_name", "last_name"):
        name_counts = all_names.groupBy(part).agg(F.count("*").alias(f"{part}_uses"))
        candidates_df = balanced_join(
            candidates_df, name_counts, part, "left", scan=all_names
        )
    order_by = [
        F.desc("last_name_uses"),
        F.desc("first_name_uses"),
        F.length("middle_name").desc(),
        "person_id",
    ]
    canonical_df = top_per_group(candidates_df, ["group_id"], order_by, 1)
    return canonical_df.select(
        "group_id", F.concat_ws(" ", *parts).alias("customer_name")
    )


def _select_latest_cities(source: Source, members: DataFrame) -> DataFrame:
    """Select each group's standardized city from its most recently linked home address with a non-blank city."""
    cities = standardize_cities(source.read(ADDRESSES).filter(F.trim("city") != ""))
    homes = balanced_join(
        extracts.read_home_address_links(source), cities, "address_id"
    ).join(members, "person_id")
    latest_homes = last_per_group(homes, ["group_id"], ["linked_on", "address_id"])
    return latest_homes.select("group_id", F.col("standard_city").alias("city"))


def consolidate_customers(source: Source, warehouse: Warehouse) -> None:
    """Overwrite the consolidated customers and the crosswalk that maps individual accounts to them.

    The lowest account ID in each group becomes the surviving `customer_id`.
    """
    members = (
        source.read(PERSONS)
        .select("person_id")
        .join(find_duplicate_persons(source), "person_id", "left")
    )
    members = materialize(
        members.select(
            "person_id", F.coalesce("group_id", "person_id").alias("group_id")
        ),
        "members",
    )
    accounts = materialize(
        extracts.get_individual_accounts(source, members), "accounts"
    )
    golden_records = (
        accounts.groupBy("group_id")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.count("*").alias("account_count"),
            F.count_distinct("person_id").alias("registration_count"),
        )
        .join(_select_canonical_names(source, members), "group_id")
        .join(_select_latest_cities(source, members), "group_id", "left")
        .fillna(UNKNOWN_CITY, "city")
    )
    golden_records = number_rows(golden_records, ["customer_id"], "customer_key")
    survivors = golden_records.selectExpr(
        "group_id", "customer_key", "customer_id AS survivor_id"
    )
    with warehouse.load() as transaction:
        transaction.replace(CONSOLIDATED_CUSTOMERS, golden_records)
        transaction.replace(
            ACCOUNT_CROSSWALK, balanced_join(accounts, survivors, "group_id")
        )


def customer_fuzzy_consolidation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one golden record per customer with canonical name, latest city, and account and registration counts."""
    warehouse = Warehouse.scratch(spark)
    consolidate_customers(Source(spark, source_dir), warehouse)
    return warehouse.read(CONSOLIDATED_CUSTOMERS)


def customer_account_crosswalk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each individual account to its consolidated customer, for re-keying fact tables."""
    warehouse = Warehouse.scratch(spark)
    consolidate_customers(Source(spark, source_dir), warehouse)
    return warehouse.read(ACCOUNT_CROSSWALK)
