"""Binary classification of whether a crime incident will have a recorded outcome."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from cityflow.feeds.bikepoints import SERVICE_AREA
from cityflow.functions.geo import grid_cell_id, grid_index
from cityflow.models import staging
from cityflow.sources.scratch import materialize

_FEATURE_COLUMNS = ["category", "location_type", "district"]
_DISTRICTS_PER_DEGREE = 20
_HASH_BUCKETS = 2**14


def predict(crime: DataFrame, train_before_month: str) -> DataFrame:
    """Predict the outcome ``probability`` for incidents in or after the given ``YYYY-MM`` month.

    A logistic regression on category, location type and district is trained on earlier months.
    The training data is aggregated to one weighted row per feature and label combination, so the
    cost of an iteration doesn't grow with the table.
    """
    incidents = materialize(_deduplicate_incidents(crime))
    is_training = col("month") < train_before_month
    label = col("is_resolved").cast("double").alias("label")
    train_df = materialize(
        incidents.filter(is_training).groupBy(*_FEATURE_COLUMNS, label).count()
    )
    total, resolved = train_df.agg(
        F.sum("count"), F.sum(col("count") * col("label"))
    ).first()

    test_df = incidents.filter(~is_training)
    if total and 0 < resolved < total:
        hasher = FeatureHasher(
            inputCols=_FEATURE_COLUMNS, outputCol="features", numFeatures=_HASH_BUCKETS
        )
        # The L2 penalty acts as a standard normal prior, keeping rare features' weights near zero.
        classifier = LogisticRegression(
            weightCol="count", regParam=1 / total, standardization=False, tol=1e-4
        )
        test_df = classifier.fit(hasher.transform(train_df)).transform(
            hasher.transform(test_df)
        )
        probability = vector_to_array("probability")[1]
    else:
        probability = lit(resolved / total if total else 0.5)
    return test_df.select(
        "crime_id", "month", "category", "is_resolved", probability.alias("probability")
    )


def _deduplicate_incidents(crime: DataFrame) -> DataFrame:
    """Return one row per incident, resolving conflicting values by taking the minimum.

    ``is_resolved`` is true if any of the incident's rows has an outcome.
    """
    district = grid_cell_id(
        grid_index("lat", _DISTRICTS_PER_DEGREE),
        grid_index("lon", _DISTRICTS_PER_DEGREE),
    )
    return (
        staging.crime(crime)
        .filter(col("month_date").isNotNull())
        .groupBy("crime_id")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("month", "category", "location_type")
            ),
            F.min(when(SERVICE_AREA.holds_position(), district))
            .cast("string")
            .alias("district"),
            bool_or("is_resolved").alias("is_resolved"),
        )
    )
