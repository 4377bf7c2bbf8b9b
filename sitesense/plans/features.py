"""Feature reports: the scoring and training inputs and their fitted state
(medians, category indexes, vector slot names)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitesense.operators import features as FE
from sitesense.operators.stats import approx_lower_medians, lower_medians
from sitesense.operators.sampling import label_examples
from sitesense.plans.extraction import narrow_sequence_features
from sitesense.plans.labels import all_examples
from sitesense.sources.schema import validate_schema

# Fields of the scoring feature table, in order.
SCORING_FIELDS = (
    ("ID_FILE", "bigint"), ("ID_STATE", "bigint"), ("ACCURACY", "double"),
    ("ACTIVITY_CONFID", "int"), ("ACTIVITY_STATE_CAT", "string"), ("BATT_CHARGE_CAT", "string"),
    ("DISTANCE", "int"), ("GPS_DELAY", "bigint"), ("LAG_ACTIVITY_CAT", "string"),
    ("LAG_LTIME", "bigint"), ("LAG_SPEED", "double"), ("LEAD_ACTIVITY_CAT", "string"),
    ("LEAD_LTIME", "bigint"), ("LEAD_SPEED", "double"), ("LEVEL_MW", "double"), ("LIGHT", "double"),
    ("MAGNET_X", "double"), ("MAGNET_Y", "double"), ("MAGNET_Z", "double"),
    ("PROXIMITY", "double"), ("QUAL", "int"), ("SOURCE_CAT", "string"), ("SPEED", "double"),
    ("STYPE_CAT", "string"), ("TIME_DAY_CAT", "string"), ("TYPE_CAT", "string"),
    ("WEEKEND", "int"), ("WIFI_CONNECTED_INT", "int"),
)
SCORING_COLUMNS = tuple(name for name, _ in SCORING_FIELDS)

TRAINING_COLUMNS = ("ROW_ID", "Y", "ACCURACY", "ACTIVITY_CONFID", "ACTIVITY_STATE_CAT",
                    "BATT_CHARGE_CAT", "DISTANCE_IMPUTE", "GPS_DELAY_IMPUTE", "LAG_ACTIVITY_CAT",
                    "LAG_LTIME", "LAG_SPEED", "LEAD_ACTIVITY_CAT", "LEAD_LTIME", "LEAD_SPEED",
                    "LEVEL_MW_IMPUTE", "LIGHT_IMPUTE", "MAGNET_X_IMPUTE", "MAGNET_Y_IMPUTE",
                    "MAGNET_Z_IMPUTE", "PROXIMITY_IMPUTE", "QUAL_IMPUTE", "SOURCE_CAT",
                    "SPEED_IMPUTE", "STYPE_CAT", "TIME_DAY_CAT", "TYPE_CAT", "WEEKEND",
                    "WIFI_CONNECTED_INT")


def scoring_feature_rows(sequence: DataFrame, *carried: str) -> DataFrame:
    """Scoring inputs from measurements with neighbour features: every
    numeric NULL or NaN becomes -1 (the fitted medians are kept for callers
    that pass unfilled rows to the model). ``carried`` columns follow as they are."""
    shared = FE.shared_features(sequence).select(*SCORING_COLUMNS, *carried)
    return validate_schema(FE.fill_numeric(shared, subset=SCORING_COLUMNS), SCORING_FIELDS)


# Extraction columns the scoring inputs are derived from, besides the
# neighbour inputs.
SCORING_INPUTS = ("ACCURACY", "ACTIVITY_CONFID", "STYPE", "TYPE", "SOURCE", "BATT_CHARGE",
                  "LEVEL", "QUAL", "LIGHT", "MAGNET_X", "MAGNET_Y", "MAGNET_Z", "PROXIMITY",
                  "WIFI_CONNECTED_INT")


def scoring_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 26 model inputs (plus keys) of every extracted measurement."""
    return scoring_feature_rows(narrow_sequence_features(spark, tables_dir, *SCORING_INPUTS))


def prepared_training_rows(labelled: DataFrame) -> DataFrame:
    """Labelled rows with the shared features, the -1 fill of the
    non-median numerics and bigint neighbour intervals; the ten median
    columns are still unfilled."""
    shared = FE.shared_features(labelled) \
        .withColumn("LAG_LTIME", F.col("LAG_LTIME").cast("long")) \
        .withColumn("LEAD_LTIME", F.col("LEAD_LTIME").cast("long"))
    return FE.fill_numeric(shared, subset=FE.FILLED_COLUMNS)


@dataclass
class FeatureState:
    """Fitted feature state: medians, per-column labels and value counts."""
    medians: dict[str, float]
    counts: dict[str, int]
    labels: dict[str, list[str]]

    def stages(self, prepared: DataFrame):
        return FE.fit_feature_stages(prepared, self.medians, self.labels)


def fit_feature_state(prepared: DataFrame, exact: bool = True,
                      accuracy: int = 10000) -> FeatureState:
    """Medians of the ten median columns (exact lower median by default,
    else the sketch median with rank error 1/accuracy; -1 for a column with
    no values) and the category lists by falling frequency."""
    find = lower_medians if exact else approx_lower_medians
    found = find(prepared, FE.MEDIAN_COLUMNS, accuracy=accuracy)
    medians = {c: (m if m is not None else float(FE.FILL_VALUE)) for c, (m, _) in found.items()}
    counts = {c: n for c, (_, n) in found.items()}
    freq = FE.category_frequencies(prepared).collect()
    return FeatureState(medians, counts, FE.labels_from_frequencies(freq))


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All labelled rows, copies included, with labels and parsed times."""
    return prepared_training_rows(label_examples(all_examples(spark, tables_dir)))


def training_feature_rows(prepared: DataFrame, state: FeatureState) -> DataFrame:
    """The training feature table from prepared rows and fitted medians."""
    return FE.impute_stage(state.medians).transform(prepared).select(*TRAINING_COLUMNS)


def training_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 26 inputs of every labelled row, medians fitted on all of them."""
    prepared = training_rows(spark, tables_dir)
    return training_feature_rows(prepared, fit_feature_state(prepared))


def _median_rows(spark: SparkSession, state: FeatureState) -> DataFrame:
    rows = [(c, float(state.medians[c]), int(state.counts[c])) for c in FE.MEDIAN_COLUMNS]
    return spark.createDataFrame(rows, "FEATURE string, MEDIAN double, VALUES bigint")


def feature_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten exact fill-in medians and how many values each is taken over."""
    return _median_rows(spark, fit_feature_state(training_rows(spark, tables_dir)))


def approx_feature_medians(spark: SparkSession, tables_dir: str,
                           accuracy: int = 10000) -> DataFrame:
    """The ten fill-in medians from mergeable quantile sketches."""
    state = fit_feature_state(training_rows(spark, tables_dir), exact=False, accuracy=accuracy)
    return _median_rows(spark, state)


def category_index_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category value's count and index, most frequent first."""
    return FE.category_frequencies(training_rows(spark, tables_dir))


def feature_slot_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SLOT and NAME of every slot of the assembled feature vector."""
    state = fit_feature_state(training_rows(spark, tables_dir))
    names = FE.slot_names(state.labels)
    return spark.createDataFrame(list(enumerate(names)), "SLOT int, NAME string")


def feature_pipeline(prepared: DataFrame, state: FeatureState) -> PipelineModel:
    """The saveable feature stages as one pipeline model."""
    return PipelineModel(state.stages(prepared))
