"""Train and apply a classifier that maps sheet columns to billing fields, using human-confirmed labels.

Each column's features (``clues``) are its caption and the words in it, its position, and the format
and cardinality of its values. The model is naive Bayes, stored as a table of how often each feature
occurs with each field or with none. Training is one aggregation and prediction is one join.
Subtracting a workbook's own counts gives exact leave-one-workbook-out cross-validation, so accuracy
is measured on every label without retraining.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.billing import FIELD_POSITIONS, FIELDS
from ledgerloom.functions.text import ascii_lower, caption_key
from ledgerloom.mapping.discovery import get_sheet_columns, value_counts
from ledgerloom.mapping.replies import standard_position
from ledgerloom.operators.joins import skew_safe_join
from ledgerloom.operators.sheets import headers
from ledgerloom.session import materialize
from ledgerloom.sinks.store import Store

# A field is treated as absent when its best column's probability is below this threshold.
MIN_CONFIDENCE = 0.2

# Pseudocount, in columns, that smooths each feature toward the prior.
_SMOOTHING = 2.0
_LOG_ODDS_STEP = 2.0**-16

_COLUMN_KEY = ["workbook_id", "column_no"]
_ANY_COLUMN = "any"


@dataclass(frozen=True)
class Training:
    """The stored ``model``, held-out ``predictions`` for every sheet with a header, and ``accuracy`` by field.

    ``positions`` is the mapping a run should use: the confirmed position if any, otherwise the predicted one.
    """

    model: DataFrame
    predictions: DataFrame
    accuracy: DataFrame
    positions: DataFrame


def train_column_model(
    sheet_rows: DataFrame, labels: DataFrame, model_path: str
) -> Training:
    """Train on the confirmed positions, store the model and its accuracy, and map every sheet."""
    labels_by_column = labels.filter(F.col("field_name").isin(*FIELDS)).groupBy(
        *_COLUMN_KEY
    )
    columns = materialize(
        extract_column_features(sheet_rows)
        .join(
            labels_by_column.agg(F.collect_set("field_name").alias("fields")),
            _COLUMN_KEY,
            "left",
        )
        .withColumn(
            "is_labelled", F.count("fields").over(Window.partitionBy("workbook_id")) > 0
        )
    )
    features = columns.withColumn("clue", F.explode("clues")).drop("clues")
    conditions = {
        "columns": F.col("is_labelled"),
        **{field: F.array_contains("fields", field) for field in FIELDS},
    }
    counts = {name: F.count_if(condition) for name, condition in conditions.items()}

    with Store(sheet_rows.sparkSession, model_path).commit(replace=True) as commit:
        model = (
            features.filter("is_labelled")
            .groupBy("clue")
            .agg(*[expr.alias(name) for name, expr in counts.items()])
        )
        model = commit.write("model", model)
        workbook_feature_window = Window.partitionBy("workbook_id", "clue")
        held_out = _join_model_counts(features, model).withColumns(
            {
                name: F.col(name) - expr.over(workbook_feature_window)
                for name, expr in counts.items()
            }
        )
        predictions = commit.write("predictions", _predict(sheet_rows, held_out))
        actuals = columns.select(*_COLUMN_KEY, F.explode("fields")).toDF(
            "workbook_id", "confirmed", "field_name"
        )
        comparison = predictions.join(actuals, ["workbook_id", "field_name"], "left")
        resolved_position = F.coalesce("confirmed", "column_no").alias("column_no")
        positions = comparison.select("workbook_id", "field_name", resolved_position)
        return Training(
            model,
            predictions,
            commit.write("accuracy", _compute_accuracy(comparison)),
            positions,
        )


def load_column_model(spark: SparkSession, model_path: str) -> DataFrame:
    return Store(spark, model_path).read("model")


def predict_fields(sheet_rows: DataFrame, model: DataFrame) -> DataFrame:
    """Predict ``(workbook_id, field_name, column_no, confidence)`` for new sheets with a trained model."""
    features = materialize(extract_column_features(sheet_rows)).select(
        *_COLUMN_KEY, F.explode("clues").alias("clue")
    )
    return _predict(sheet_rows, _join_model_counts(features, model))


def extract_column_features(sheet_rows: DataFrame) -> DataFrame:
    """Return one row per column of each sheet that has a header, with its features in ``clues``."""
    text = F.col("cell_text")
    masked_text = F.regexp_replace(text, r"\p{L}\p{Ll}+(?:[ ,&]+\p{L}+)*+", "w")
    shape = F.regexp_replace(
        F.regexp_replace(masked_text, r"\p{Lu}+", "A"), "[0-9]", "9"
    )
    column_profiles = (
        value_counts(sheet_rows)
        .groupBy(
            *_COLUMN_KEY,
            shape.alias("shape"),
            F.regexp_extract(text, r" (\p{L}++)\z", 1).alias("last_word"),
        )
        .agg(F.sum("cells").alias("cells"), F.count("*").alias("values"))
        .groupBy(*_COLUMN_KEY)
        .agg(
            F.max(F.struct("cells", "shape", "last_word")).alias("usual"),
            F.floor(3 * F.sum("values") / F.sum("cells")).alias("variety"),
        )
    )
    caption = F.col("caption")
    scalar_features = {
        "caption": caption_key(caption),
        "position": F.col("column_no"),
        "shape": F.col("usual.shape"),
        "outline": F.regexp_replace("usual.shape", "9+", "9"),
        "last_word": F.col("usual.last_word"),
        "variety": F.col("variety"),
    }
    caption_words = F.array_distinct(
        F.regexp_extract_all(ascii_lower(caption), F.lit(r"\p{L}+"), 0)
    )
    features = F.concat(
        F.array(
            F.lit(_ANY_COLUMN),
            *[
                F.concat_ws("=", F.lit(name), expr)
                for name, expr in scalar_features.items()
            ],
        ),
        F.transform(caption_words, lambda word: F.concat(F.lit("word="), word)),
    )
    return (
        get_sheet_columns(sheet_rows)
        .join(column_profiles, _COLUMN_KEY, "left")
        .select(*_COLUMN_KEY, features.alias("clues"))
    )


def _join_model_counts(features: DataFrame, model: DataFrame) -> DataFrame:
    counts = model.join(
        features.groupBy("clue").agg(F.count("*").alias("uses")), "clue"
    )
    # A workbook has only a few features per column regardless of its row count, so it fits in one partition.
    return (
        skew_safe_join(features, counts, ["clue"], "uses", _COLUMN_KEY)
        .drop("uses")
        .repartition("workbook_id")
    )


def _predict(sheet_rows: DataFrame, feature_counts: DataFrame) -> DataFrame:
    """Sum the log-odds for each column and field, and select the most probable column per field."""
    total = F.col("columns")
    is_baseline = F.col("clue") == _ANY_COLUMN

    def base_rate(field: str) -> Column:
        rate = F.when(is_baseline & (F.col(field) > 0), F.col(field) / (total + 1))
        return F.max(rate).over(Window.partitionBy("workbook_id"))

    def log_odds(field: str) -> Column:
        rate = F.col(f"{field}_rate")
        prior = F.log(rate / (1 - rate))
        posterior = F.log(
            (F.col(field) + _SMOOTHING * rate)
            / (total - F.col(field) + _SMOOTHING * (1 - rate))
        )
        # Sum in fixed point so that row order cannot change the outcome of a near tie.
        quantized = F.floor(
            F.when(is_baseline, prior).otherwise(posterior - prior) / _LOG_ODDS_STEP
            + 0.5
        )
        return F.sum(quantized) * _LOG_ODDS_STEP

    def best_column(field: str) -> Column:
        column_no = F.col("column_no")
        proximity = -F.abs(column_no - FIELD_POSITIONS[field])
        return F.max(
            F.struct(
                F.col(field).alias("log_odds"), proximity.alias("nearness"), column_no
            )
        )

    best_columns = (
        feature_counts.withColumns(
            {f"{field}_rate": base_rate(field) for field in FIELDS}
        )
        .groupBy(*_COLUMN_KEY)
        .agg(*[log_odds(field).alias(field) for field in FIELDS])
        .groupBy("workbook_id")
        .agg(*[best_column(field).alias(field) for field in FIELDS])
    )
    best_by_field = F.map_from_arrays(F.lit(list(FIELDS)), F.array(*FIELDS))
    probability = 1 / (1 + F.exp(-F.col("best.log_odds")))
    is_present = probability >= MIN_CONFIDENCE
    return (
        headers(sheet_rows)
        .join(best_columns, "workbook_id", "left")
        .select("workbook_id", F.explode(best_by_field).alias("field_name", "best"))
        .select(
            "workbook_id",
            "field_name",
            F.when(is_present, F.col("best.column_no")).alias("column_no"),
            F.coalesce(
                F.when(is_present, probability), 1 - probability, F.lit(0.0)
            ).alias("confidence"),
        )
    )


def _compute_accuracy(comparison: DataFrame) -> DataFrame:
    is_correct = F.col("column_no") == F.col("confirmed")
    is_nonstandard = F.col("confirmed") != standard_position()
    return (
        comparison.filter(F.isnotnull("confirmed"))
        .groupBy("field_name")
        .agg(
            F.count("*").alias("labels"),
            F.count_if(is_correct).alias("labels_right"),
            F.count_if(is_nonstandard).alias("moved_labels"),
            F.count_if(is_nonstandard & is_correct).alias("moved_labels_right"),
        )
    )
