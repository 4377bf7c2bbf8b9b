"""Model inputs: shared time/signal/category features, median filling,
category encoding and the assembled feature vector.

The learned state (ten medians, one category list per column) is fitted
once on the training rows and stored as built-in, saveable pipeline stages:

1. a ``SQLTransformer`` writing ``<col>_IMPUTE`` = the value, or the saved
   median when it is NULL or NaN;
2. a ``SQLTransformer`` mapping category values the training rows never
   showed to the least frequent trained value, so unseen values encode as
   the all-zeros one-hot vector instead of failing;
3. one ``StringIndexerModel`` per category column (falling frequency, ties
   by value) and a ``OneHotEncoderModel`` that drops the last index;
4. a ``VectorAssembler`` of the 26 inputs into ``X``.

Scoring applies exactly these stages (with the trees), so nothing is refitted
on scoring data, and a row's vector never depends on the rest of its batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitesense.functions import columns as C
from sitesense.functions.vocab import CATEGORY_VOCABULARIES

# The ten numeric inputs that training fills with their median.
MEDIAN_COLUMNS = ("DISTANCE", "GPS_DELAY", "LEVEL_MW", "LIGHT", "MAGNET_X", "MAGNET_Y",
                  "MAGNET_Z", "PROXIMITY", "QUAL", "SPEED")
# The other numeric inputs, filled with -1.
FILLED_COLUMNS = ("ACCURACY", "ACTIVITY_CONFID", "LAG_LTIME", "LAG_SPEED", "LEAD_LTIME",
                  "LEAD_SPEED", "WEEKEND", "WIFI_CONNECTED_INT")
# Category inputs; each becomes <col>_CAT, then a one-hot group.
CATEGORY_COLUMNS = ("STYPE", "TYPE", "SOURCE", "BATT_CHARGE", "ACTIVITY_STATE", "LAG_ACTIVITY",
                    "LEAD_ACTIVITY", "TIME_DAY")
FILL_VALUE = -1

# The 26 model inputs in vector order; bracketed names are one-hot groups.
FEATURE_ORDER = ("ACCURACY", "ACTIVITY_CONFID", "[ACTIVITY_STATE]", "[BATT_CHARGE]",
                 "DISTANCE_IMPUTE", "GPS_DELAY_IMPUTE", "[LAG_ACTIVITY]", "LAG_LTIME", "LAG_SPEED",
                 "[LEAD_ACTIVITY]", "LEAD_LTIME", "LEAD_SPEED", "LEVEL_MW_IMPUTE", "LIGHT_IMPUTE",
                 "MAGNET_X_IMPUTE", "MAGNET_Y_IMPUTE", "MAGNET_Z_IMPUTE", "PROXIMITY_IMPUTE",
                 "QUAL_IMPUTE", "[SOURCE]", "SPEED_IMPUTE", "[STYPE]", "[TIME_DAY]", "[TYPE]",
                 "WEEKEND", "WIFI_CONNECTED_INT")

FEATURES_COL = "X"


def shared_features(df: DataFrame, seconds: str = "STIME_SEC") -> DataFrame:
    """WEEKEND (UTC), TIME_DAY (Europe/Berlin hour), LEVEL_MW and the eight
    vocabulary-restricted ``<col>_CAT`` columns. A NULL time gives a NULL
    WEEKEND and TIME_DAY_CAT UNKNOWN."""
    out = (df.withColumn("WEEKEND", C.weekend_flag(seconds))
           .withColumn("TIME_DAY", C.time_of_day(seconds))
           .withColumn("LEVEL_MW", C.dbm_to_milliwatts("LEVEL")))
    return out.select("*", *[C.restrict_category(c, CATEGORY_VOCABULARIES[c]).alias(f"{c}_CAT")
                             for c in CATEGORY_COLUMNS])


def fill_numeric(df: DataFrame, value: int = FILL_VALUE,
                 subset: Iterable[str] | None = None) -> DataFrame:
    """Replace NULL and NaN by ``value`` in the given numeric columns (all
    numeric columns when ``subset`` is None); other types are untouched."""
    return df.fillna(value, subset=list(subset) if subset is not None else None)


def category_frequencies(df: DataFrame, cols: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """COLUMN_NAME, CAT_VALUE, ROWS, CAT_INDEX for every ``<col>_CAT`` value:
    index 0 is the most frequent, ties ordered by value. One scan: each row
    is unpacked into (column, value) pairs that a single partial-then-final
    count sums; the result has one row per category value (bounded by the
    vocabularies)."""
    pairs = F.inline(F.array(*[F.struct(F.lit(f"{c}_CAT").alias("COLUMN_NAME"),
                                        F.col(f"{c}_CAT").alias("CAT_VALUE")) for c in cols]))
    freq = (df.select(pairs).groupBy("COLUMN_NAME", "CAT_VALUE")
            .agg(F.count(F.lit(1)).alias("ROWS")))
    w = Window.partitionBy("COLUMN_NAME").orderBy(F.col("ROWS").desc(), F.col("CAT_VALUE").asc())
    return freq.withColumn("CAT_INDEX", (F.row_number().over(w) - 1).cast("int"))


def _double_literal(value: float) -> str:
    return f"CAST('{float(value)!r}' AS DOUBLE)"


def impute_stage(medians: Mapping[str, float]) -> SQLTransformer:
    """``<col>_IMPUTE`` = the value, or the saved median if NULL or NaN."""
    parts = [f"COALESCE(NANVL(CAST(`{c}` AS DOUBLE), CAST(NULL AS DOUBLE)), "
             f"{_double_literal(m)}) AS `{c}_IMPUTE`" for c, m in medians.items()]
    return SQLTransformer(statement="SELECT *, " + ", ".join(parts) + " FROM __THIS__")


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def seen_category_stage(labels: Mapping[str, Sequence[str]]) -> SQLTransformer:
    """``<col>_CAT_SEEN``: the value if training saw it, else the least
    frequent trained value (the one the one-hot encoding drops)."""
    parts = []
    for c, values in labels.items():
        listed = ", ".join(_sql_string(v) for v in values)
        parts.append(f"CASE WHEN `{c}_CAT` IN ({listed}) THEN `{c}_CAT` "
                     f"ELSE {_sql_string(values[-1])} END AS `{c}_CAT_SEEN`")
    return SQLTransformer(statement="SELECT *, " + ", ".join(parts) + " FROM __THIS__")


def assembler_inputs(labels: Mapping[str, Sequence[str]]) -> list[str]:
    """The assembler's input columns in vector order. A category group with
    a single trained value contributes no slot and is left out."""
    out = []
    for item in FEATURE_ORDER:
        if item.startswith("["):
            c = item[1:-1]
            if len(labels[c]) > 1:
                out.append(f"{c}_CAT_INDEX_HOT")
        else:
            out.append(item)
    return out


def fit_feature_stages(df: DataFrame, medians: Mapping[str, float],
                       labels: Mapping[str, Sequence[str]]) -> list[Transformer]:
    """The fitted feature stages from saved medians and per-column labels
    (most frequent first). Only the one-hot encoder is fitted on ``df``; it
    reads just the category sizes from the index metadata."""
    stages: list[Transformer] = [impute_stage(medians), seen_category_stage(labels)]
    encoded = [c for c in CATEGORY_COLUMNS if len(labels[c]) > 1]
    for c in CATEGORY_COLUMNS:
        stages.append(StringIndexerModel.from_labels(
            list(labels[c]), inputCol=f"{c}_CAT_SEEN", outputCol=f"{c}_CAT_INDEX",
            handleInvalid="error"))
    prepared = PipelineModel(stages).transform(df.limit(0))
    encoder = OneHotEncoder(inputCols=[f"{c}_CAT_INDEX" for c in encoded],
                            outputCols=[f"{c}_CAT_INDEX_HOT" for c in encoded],
                            dropLast=True, handleInvalid="error").fit(prepared)
    stages.append(encoder)
    stages.append(VectorAssembler(inputCols=assembler_inputs(labels), outputCol=FEATURES_COL,
                                  handleInvalid="error"))
    return stages


def labels_from_frequencies(freq_rows: Iterable) -> dict[str, list[str]]:
    """Per category column, its values in CAT_INDEX order."""
    out: dict[str, list[tuple[int, str]]] = {c: [] for c in CATEGORY_COLUMNS}
    for row in freq_rows:
        out[row["COLUMN_NAME"][:-4]].append((row["CAT_INDEX"], row["CAT_VALUE"]))
    return {c: [v for _, v in sorted(vals)] for c, vals in out.items()}


def slot_names(labels: Mapping[str, Sequence[str]]) -> list[str]:
    """Names of the feature vector's slots in order: plain inputs by name,
    one-hot groups as ``<COL>_CAT_INDEX_HOT_<value>`` for every value but
    the last index."""
    names = []
    for item in FEATURE_ORDER:
        if item.startswith("["):
            c = item[1:-1]
            names += [f"{c}_CAT_INDEX_HOT_{v}" for v in list(labels[c])[:-1]]
        else:
            names.append(item)
    return names
