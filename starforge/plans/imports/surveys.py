"""Import and query the optional XML survey responses stored in `persons.demographics`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.documents import Field, XmlLayout, field_columns, shred_xml
from starforge.operators.profiling import aggregate_named_metrics
from starforge.sources.shop import PERSONS, Source
from starforge.sources.table import Table
from starforge.sources.warehouse import Warehouse

SURVEY_LAYOUT = XmlLayout(
    namespace="urn:example:survey",
    root="IndividualSurvey",
    fields=(
        Field("total_purchase_ytd", "TotalPurchaseYTD", "decimal(18,0)"),
        Field("gender", "Gender", "char(1)"),
        Field("income_range", "YearlyIncome", "char(20)"),
        Field("education", "Education"),
        Field("cars_owned", "NumberCarsOwned", "int"),
    ),
)
EDUCATION_TERMS = ("Bachelors", "Graduate Degree")

QUARANTINE_SURVEYS = Table(
    "quarantine_surveys",
    {"person_id": "bigint", "demographics": "string", "reason": "string"},
)


def import_surveys(
    source: Source, warehouse: Warehouse, layout: XmlLayout = SURVEY_LAYOUT
) -> DataFrame:
    """Overwrite the `surveys` table and return it. Malformed XML and non-survey documents are quarantined."""
    surveys = Table("surveys", {"person_id": "bigint", **field_columns(layout.fields)})
    persons = source.read_for_parsing(PERSONS)
    with warehouse.load() as draft:
        draft.create(surveys, QUARANTINE_SURVEYS)
        draft.append_or_quarantine(
            surveys, QUARANTINE_SURVEYS, shred_xml(persons, "demographics", layout)
        )
    return warehouse.read(surveys)


def filter_respondents(
    persons: DataFrame, education: str = "Graduate Degree", gender: str = "M"
) -> DataFrame:
    """Return persons and their responses, filtered by education, gender and non-negative YTD purchases."""
    responses = shred_xml(
        persons,
        "demographics",
        SURVEY_LAYOUT,
        {"Education": education, "Gender": gender},
    )
    return responses.filter(F.col("total_purchase_ytd") >= 0)


def survey_table_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Import the surveys and return one typed row per person with a valid survey."""
    return import_surveys(Source(spark, source_dir), Warehouse.scratch(spark))


def survey_term_counts(
    spark: SparkSession, source_dir: str, terms: Sequence[str] = EDUCATION_TERMS
) -> DataFrame:
    """Count the persons whose raw, unparsed XML contains each search term."""
    metrics = {
        term: {"person_count": F.count_if(F.col("demographics").contains(term))}
        for term in terms
    }
    return aggregate_named_metrics(
        Source(spark, source_dir).read(PERSONS), "search_term", metrics
    )


def survey_graduate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all male respondents with a graduate degree and non-negative YTD purchases."""
    graduates = filter_respondents(Source(spark, source_dir).read_for_parsing(PERSONS))
    return graduates.select(
        "person_id", "last_name", "total_purchase_ytd", "gender", "income_range"
    )


def survey_graduate_preview(
    spark: SparkSession, source_dir: str, max_rows: int = 25
) -> DataFrame:
    """Return up to `max_rows` arbitrary rows of `survey_graduate_rows`. Parsing stops once the limit is reached."""
    return survey_graduate_rows(spark, source_dir).limit(max_rows)


def survey_graduate_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count men with a graduate degree and non-negative YTD purchases, and sum their purchases and cars owned."""
    return filter_respondents(Source(spark, source_dir).read_for_parsing(PERSONS)).agg(
        F.count("*").alias("customer_count"),
        F.sum("total_purchase_ytd").cast("decimal(38,0)").alias("purchase_total"),
        F.sum("cars_owned").alias("cars_total"),
    )
