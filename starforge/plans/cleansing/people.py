"""Exact-match cleansing rules for cities, duplicate accounts and households."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.components import connected_groups
from starforge.operators.lookups import balanced_join
from starforge.operators.matching import with_most_common_spelling
from starforge.operators.ordering import last_per_group
from starforge.plans import extracts
from starforge.sources.scratch import materialize
from starforge.sources.shop import ADDRESS_LINKS, ADDRESSES, PERSONS, Source

UNKNOWN_CITY = "UNKNOWN"


def standardize_cities(addresses: DataFrame) -> DataFrame:
    """Add `standard_city`: the most frequent spelling among cities that differ only in case and surrounding spaces."""
    trimmed_city = F.nullif(F.trim("city"), F.lit(""))
    return with_most_common_spelling(addresses, trimmed_city, "standard_city").fillna(
        UNKNOWN_CITY, "standard_city"
    )


def city_standardisation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each address with its raw and standardized city, so reports can group spelling variants together."""
    return standardize_cities(
        Source(spark, source_dir).read(ADDRESSES).select("address_id", "city")
    )


def customer_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find individual accounts with the same current home address, first name and last name.

    The lowest account ID in each group is the `survivor_id`.
    """
    source = Source(spark, source_dir)
    name_cols = ["first_name", "last_name"]
    match_cols = ["address_id", "first_name", "last_name"]
    current_homes = last_per_group(
        extracts.read_home_address_links(source),
        ["person_id"],
        ["linked_on", "address_id"],
    )
    persons = source.read(PERSONS).select(
        "person_id", *(F.lower(F.trim(name)).alias(name) for name in name_cols)
    )
    persons = persons.filter((F.col("first_name") != "") & (F.col("last_name") != ""))
    accounts = extracts.get_individual_accounts(
        source, persons.join(current_homes, "person_id")
    )
    accounts = materialize(accounts.select("customer_id", *match_cols), "accounts")
    groups = accounts.groupBy(*match_cols).agg(
        F.min("customer_id").alias("survivor_id"), F.count("*").alias("group_size")
    )
    duplicates = balanced_join(
        accounts, groups.filter(F.col("group_size") > 1), match_cols
    )
    return duplicates.select("customer_id", "address_id", "survivor_id", "group_size")


def person_households(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each person to a household: the connected component of persons linked by shared addresses."""
    source = Source(spark, source_dir)
    persons = source.read(PERSONS).select("person_id")
    links = balanced_join(source.read(ADDRESS_LINKS), persons, "person_id", "left_semi")
    return persons.join(
        connected_groups(links, "person_id", ["address_id"]), "person_id", "left"
    ).select(
        "person_id",
        F.coalesce("group_id", "person_id").alias("household_id"),
        F.coalesce("group_size", F.lit(1)).alias("household_size"),
    )
