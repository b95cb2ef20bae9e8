"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.dates import date_literal
from starforge.operators.learning import refine_clusters, standardize_features
from starforge.operators.ordering import number_rows
from starforge.plans import extracts
from starforge.plans.model import MONEY_TOTAL
from starforge.sources.scratch import materialize
from starforge.sources.shop import Source

RFM_FEATURES = ("recency_days", "order_count", "revenue")


def aggregate_buyer_totals(sales: DataFrame) -> DataFrame:
    """Aggregate facts or order lines into `last_order_day`, `order_count` and `revenue` per `customer_id`."""
    orders = sales.groupBy("sales_order_id", "customer_id", "order_day").agg(
        F.sum("line_total").alias("amount")
    )
    return orders.groupBy("customer_id").agg(
        F.max("order_day").alias("last_order_day"),
        F.count("*").alias("order_count"),
        F.sum("amount").cast(MONEY_TOTAL).alias("revenue"),
    )


def segment_buyers(
    buyers: DataFrame, num_segments: int = 5, tolerance: float = 0.01
) -> DataFrame:
    """Cluster the output of `aggregate_buyer_totals` with k-means on log-transformed, standardised `RFM_FEATURES`.

    Clusters are initialised from revenue quantiles, so results are deterministic and no worse than that baseline.
    """
    ranked = number_rows(buyers, ["revenue", "customer_id"], "rank", first=0)
    buyer_count, max_order_day = ranked.agg(
        F.count("*"), F.max("last_order_day")
    ).collect()[0]
    ranked = ranked.withColumn(
        "recency_days", F.datediff(date_literal(max_order_day), "last_order_day")
    )

    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in RFM_FEATURES
    ]
    features = {
        f"{name}_score": score
        for name, score in zip(RFM_FEATURES, standardize_features(ranked, log_features))
    }
    initial_segment = F.expr(
        f"int(rank * {num_segments} div {max(buyer_count, 1)} + 1)"
    )
    points = materialize(
        ranked.withColumns({**features, "segment": initial_segment}), "buyers"
    )
    clustered = refine_clusters(
        points, list(features), "segment", num_segments, tolerance
    )
    return clustered.select("customer_id", *RFM_FEATURES, "segment")


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the RFM features and one of five segments for every customer with a sale."""
    source = Source(spark, source_dir)
    buyers = aggregate_buyer_totals(extracts.get_loadable_lines(source))
    return segment_buyers(
        buyers.join(extracts.customers(source), "customer_id", "left_semi")
    )
