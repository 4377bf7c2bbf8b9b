"""Model monitoring: how far the scoring inputs have moved from the inputs
the model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitesense.operators import features as FE
from sitesense.operators.drift import long_format, population_stability
from sitesense.operators.sampling import label_examples
from sitesense.plans.extraction import narrow_sequence_features
from sitesense.plans.features import SCORING_INPUTS
from sitesense.plans.labels import all_examples

# PSI of 0.2 or more is the usual threshold for a shift worth retraining for.
DRIFT_THRESHOLD = 0.2


def input_columns() -> tuple[dict[str, str], dict[str, str]]:
    """Numeric and categorical model inputs, named as in the feature vector,
    mapped to their column before missing values are filled."""
    numeric = {c: c for c in FE.FILLED_COLUMNS}
    numeric |= {f"{c}_IMPUTE": c for c in FE.MEDIAN_COLUMNS}
    categorical = {f"{c}_CAT": f"{c}_CAT" for c in FE.CATEGORY_COLUMNS}
    return numeric, categorical


def feature_drift_report(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Per model input: PSI between all labelled rows and all extracted
    measurements, the row counts of both, and DRIFT when PSI reaches the
    threshold. Missing values have a bin of their own: training and scoring
    fill them differently, which would look like drift."""
    labelled = label_examples(all_examples(spark, tables_dir))
    measured = narrow_sequence_features(spark, tables_dir, *SCORING_INPUTS)
    baseline = long_format(FE.shared_features(labelled), *input_columns())
    current = long_format(FE.shared_features(measured), *input_columns())
    return (population_stability(baseline, current, bins)
            .withColumn("DRIFT", F.col("PSI") >= DRIFT_THRESHOLD)
            .orderBy(F.col("PSI").desc(), "FEATURE"))
