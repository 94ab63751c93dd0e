"""The flight-delay analysis over the warehouse.

Reads ``fact_flight``, ``dim_airport`` and ``dim_airline`` back with declared
types, builds the per-flight analysis frame, and produces every delay summary,
distribution and the held-out evaluation of the delay classifier.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.operators import model as M
from flightmart.operators import reports as R
from flightmart.operators.enrich import flight_delay_features

ANALYSIS_TABLES = ("fact_flight", "dim_airport", "dim_airline")


def warehouse_scan(spark: SparkSession, warehouse) -> dict[str, DataFrame]:
    """The three tables the analysis reads, with their declared types."""
    return {t: warehouse.read(spark, t) for t in ANALYSIS_TABLES}


def delay_features(spark: SparkSession, warehouse, airline_match: str = "airline_key") -> DataFrame:
    """The per-flight analysis frame built from the warehouse tables."""
    tables = warehouse_scan(spark, warehouse)
    return flight_delay_features(tables["fact_flight"], tables["dim_airport"], tables["dim_airline"], airline_match)


def model_rows(features: DataFrame) -> DataFrame:
    """The model's rows: selected features and label, missing features as 0."""
    return M.fill_missing(M.feature_select(features))


@dataclass
class DelayAnalysis:
    """Every output of the delay analysis."""

    features: DataFrame
    by_route: DataFrame
    top_routes: DataFrame
    by_weekday: DataFrame
    by_airline: DataFrame
    airline_ranking: DataFrame
    by_hour: DataFrame
    histogram: DataFrame
    density: DataFrame
    percentiles: DataFrame
    evaluation: M.ModelEvaluation


def run_delay_analysis(
    spark: SparkSession, warehouse, staging_path: str, features: DataFrame | None = None
) -> DelayAnalysis:
    """Run the whole analysis.

    The feature frame is staged once under ``staging_path`` and reused by every
    output; pass ``features`` to reuse a frame already staged.
    """
    if features is None:
        features_path = f"{staging_path}/features"
        delay_features(spark, warehouse).write.parquet(features_path)
        features = spark.read.parquet(features_path)
    by_route = R.delay_by_route(features)
    by_airline = R.delay_by_airline(features)
    return DelayAnalysis(
        features=features,
        by_route=by_route,
        top_routes=R.top_delayed_routes(by_route),
        by_weekday=R.delay_by_weekday(features),
        by_airline=by_airline,
        airline_ranking=R.airline_delay_ranking(by_airline),
        by_hour=R.delay_by_hour(features),
        histogram=R.delay_histogram(features),
        density=R.delay_density(features),
        percentiles=R.delay_percentiles(features),
        evaluation=M.evaluate_delay_model(model_rows(features), f"{staging_path}/split"),
    )


REPORT_SCHEMA = "section string, item string, value double"


def analysis_report(analysis: DelayAnalysis) -> DataFrame:
    """All analysis outputs in one long table: ``(section, item, value)``."""

    def part(section: str, df: DataFrame, item, value) -> DataFrame:
        return df.select(
            F.lit(section).alias("section"),
            item.cast("string").alias("item"),
            value.cast("double").alias("value"),
        )

    mean = F.col(R.MEAN)
    ev = analysis.evaluation
    parts = [
        part("flights", analysis.features.agg(F.count(F.lit(1)).alias("n")), F.lit("rows"), F.col("n")),
        part("top_delayed_routes", analysis.top_routes, F.concat_ws(" ", F.col("rank").cast("string"), "route"), mean),
        part("delay_by_weekday", analysis.by_weekday, F.col("weekday"), mean),
        part("airline_delay_ranking", analysis.airline_ranking, F.concat_ws(" ", F.col("rank").cast("string"), "airlinename"), mean),
        part("delay_by_hour", analysis.by_hour, F.col("departure_hour"), mean),
        part("delay_histogram", analysis.histogram, F.col("bin"), F.col("count")),
        part("delay_density", analysis.density, F.col("point"), F.col("density")),
        part("delay_percentiles", analysis.percentiles, F.col("quantile"), F.col("delay_minutes")),
        part("model", ev.summary, F.lit("train_rows"), F.col("train_rows")),
        part("model", ev.summary, F.lit("test_rows"), F.col("test_rows")),
        part("model", ev.summary, F.lit("accuracy"), F.col("accuracy")),
        part("classification_report_f1", ev.report, F.col("label"), F.col("f1_score")),
        part(
            "confusion_matrix",
            ev.confusion,
            F.concat_ws("/", F.col("true_label").cast("string"), F.col("predicted_label").cast("string")),
            F.col("count"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
