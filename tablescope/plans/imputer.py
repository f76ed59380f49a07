"""Predict a record's study type from its other fields.

Records whose study type is an allowed code are the labelled examples; the others
(missing or anomalous study type) get a prediction.  The model is Spark ML's
multinomial naive Bayes over hashed tokens of the record: intervention types,
phases, funder type and whether interventions and phases are listed at all.
Free-text title words were left out: they carry no signal about the design and
only add noise to the class likelihoods.
Training is one distributed aggregation of token counts per class, and prediction
is a per-row projection, so both scale with the data like any grouped count.

Quality is measured on held-out trials: a fixed 20% of trial ids (by hash of the
trial id, so all versions of a trial fall on the same side) is left out of training
and scored.
"""

from __future__ import annotations

from collections import namedtuple

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.text import trial_id
from tablescope.operators.versions import distinct_records
from tablescope.sources.tables import code_lists, trial_exports

# Size of the hashed token space.
FEATURE_BUCKETS = 1 << 18
# Share of trial ids held out to measure accuracy, in 1/HOLDOUT_MODULUS steps.
HOLDOUT_MODULUS = 5

ImputerResult = namedtuple("ImputerResult", ["predictions", "holdout_accuracy"])


def record_tokens(df: DataFrame) -> DataFrame:
    """Add ``tokens``: the record's features as prefixed strings."""
    pieces = F.filter(F.split(F.coalesce("interventions", F.lit("")), "\\|", -1), lambda p: p != F.lit(""))
    itypes = F.transform(pieces, lambda p: F.concat(F.lit("itype:"), F.upper(F.trim(F.substring_index(p, ":", 1)))))
    phases = F.transform(
        F.filter(F.split(F.coalesce("phases", F.lit("")), "\\|", -1), lambda p: p != F.lit("")),
        lambda p: F.concat(F.lit("phase:"), F.upper(F.trim(p))),
    )
    flags = F.array(
        F.concat(F.lit("funder:"), F.coalesce(F.upper(F.trim("funder_type")), F.lit("?"))),
        F.when(F.col("interventions").isNull(), F.lit("no_interventions")).otherwise(F.lit("has_interventions")),
        F.when(F.col("phases").isNull() | (F.col("phases") == ""), F.lit("no_phase")).otherwise(F.lit("has_phase")),
    )
    return df.withColumn("tokens", F.concat(flags, itypes, phases))


def _pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="study_type", outputCol="label", handleInvalid="keep"),
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=FEATURE_BUCKETS),
            NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0),
        ]
    )


def _split(exports: DataFrame, codes: DataFrame) -> tuple[DataFrame, DataFrame]:
    allowed = codes.where(F.col("field") == F.lit("study_type")).select(F.col("code").alias("study_type"))
    recs = record_tokens(distinct_records(exports))
    labelled = recs.join(allowed, "study_type", "left_semi")
    unlabelled = recs.join(allowed, "study_type", "left_anti")
    return labelled, unlabelled


def _labels_of(model) -> list[str]:
    return list(model.stages[0].labelsArray[0])


def fit_and_predict(exports: DataFrame, codes: DataFrame) -> ImputerResult:
    """Train on labelled records, score held-out trials, predict the rest."""
    labelled, unlabelled = _split(exports, codes)
    held = (F.pmod(F.xxhash64(trial_id("nct_number")), F.lit(HOLDOUT_MODULUS)) == 0)
    train, test = labelled.where(~held), labelled.where(held)
    trial_model = _pipeline().fit(train)
    scored = IndexToString(inputCol="prediction", outputCol="predicted", labels=_labels_of(trial_model)).transform(
        trial_model.transform(test)
    )
    accuracy = scored.agg(
        F.count(F.lit(1)).alias("held_out_rows"),
        F.avg((F.col("predicted") == F.col("study_type")).cast("double")).alias("accuracy"),
    )
    model = _pipeline().fit(labelled)
    predicted = IndexToString(inputCol="prediction", outputCol="predicted_study_type", labels=_labels_of(model)).transform(
        model.transform(unlabelled.withColumns({"raw_study_type": F.col("study_type"), "study_type": F.lit(None).cast("string")}))
    )
    out = predicted.select("nct_number", "export_id", "row_no", F.col("raw_study_type").alias("study_type"), "predicted_study_type")
    return ImputerResult(out, accuracy)


def study_type_imputer(spark: SparkSession, base: str) -> DataFrame:
    """Predicted study type of each distinct record whose study type is missing or not allowed."""
    return fit_and_predict(trial_exports(spark, base), code_lists(spark, base)).predictions.drop("study_type")
