"""Imputation of missing dew points from temperature and humidity."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.plans.sensors.readings import get_deduplicated_readings
from starforge.sources.scratch import materialize
from starforge.sources.shop import SENSOR_LINES, Source


@dataclass(frozen=True)
class DewPointModel:
    """Linear regression model that predicts dew point from temperature and humidity."""

    intercept: float
    per_degree: float
    per_percent: float

    def prediction(self) -> Column:
        return (
            self.intercept
            + F.col("temperature") * self.per_degree
            + F.col("humidity") * self.per_percent
        )


def fit_dew_point(readings: DataFrame) -> DewPointModel | None:
    """Fit ordinary least squares on readings with all three measures. Return None if there is no unique solution.

    A single aggregation computes the nine sums for the normal equations. They are exact decimals, so the fit
    doesn't depend on the partitioning, and collinearity is detected without a tolerance.
    """
    t = F.col("temperature")
    h = F.col("humidity")
    d = F.col("dew_point")
    terms = (F.lit(1), t, h, d, t * t, t * h, h * h, t * d, h * d)
    complete_readings = readings.dropna(subset=["temperature", "humidity", "dew_point"])
    sums = complete_readings.agg(
        *(F.sum(term.cast("decimal(18,4)")) for term in terms)
    ).collect()[0]
    n, sum_t, sum_h, sum_d, sum_tt, sum_th, sum_hh, sum_td, sum_hd = (
        Fraction(total or 0) for total in sums
    )

    tt = n * sum_tt - sum_t**2
    th = n * sum_th - sum_t * sum_h
    hh = n * sum_hh - sum_h**2
    td = n * sum_td - sum_t * sum_d
    hd = n * sum_hd - sum_h * sum_d
    determinant = tt * hh - th**2
    if determinant == 0:
        return None
    coef_t = (td * hh - hd * th) / determinant
    coef_h = (hd * tt - td * th) / determinant
    intercept = (sum_d - coef_t * sum_t - coef_h * sum_h) / n
    return DewPointModel(float(intercept), float(coef_t), float(coef_h))


def sensor_dew_point_imputation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict missing dew points for readings with temperature and humidity, using one model fitted on all devices."""
    readings = get_deduplicated_readings(
        Source(spark, source_dir).read_for_parsing(SENSOR_LINES)
    )
    readings = readings.select(
        "device_number", "read_at", "temperature", "humidity", "dew_point"
    )
    readings = materialize(
        readings.dropna(subset=["temperature", "humidity"]), "readings"
    )
    model = fit_dew_point(readings)
    predicted = model.prediction() if model else F.lit(None).cast("double")
    return (
        readings.filter(F.isnull("dew_point"))
        .drop("dew_point")
        .withColumn("predicted_dew_point", predicted)
    )
