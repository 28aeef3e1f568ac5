"""Injury models: the chance that a crash person is killed, and the severity level.

Features come from the person's row and from the row of the person's unit
(same ``crash_id`` and ``unit_nbr``). Outcome columns are never features:
severity, time of death and every casualty count are left out. Categorical
labels are one-hot encoded (unseen labels have no feature), and Spark ML fits a
logistic regression with distributed gradient steps, so training scales with the
cluster rather than one machine.

Persons of crashes whose id ends in 7 (``crash_id % 10 == 7``) are held out:
the model never sees them and scores each of them.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.cleaning import age_band, clean_int, first_digit
from crashlens.functions.predicates import ALCOHOL_WORDS, SEVERITY_ORDER, contains_any_ignore_case
from crashlens.plans.profiles import FACTOR_COLUMNS
from crashlens.session import stored

PERSON_FEATURES = (
    "prsn_type_id", "prsn_occpnt_pos_id", "prsn_ethnicity_id", "prsn_gndr_id", "prsn_ejct_id",
    "prsn_rest_id", "prsn_airbag_id", "prsn_helmet_id", "prsn_sol_fl", "prsn_alc_rslt_id",
    "prsn_drg_rslt_id", "drvr_lic_type_id", "drvr_lic_cls_id",
)

UNIT_FEATURES = (
    "unit_desc_id", "veh_body_styl_id", "veh_hnr_fl", "veh_parked_fl", "first_harm_evt_inv_id",
    "veh_trvl_dir_id", "contrib_factr_1_id", "veh_dmag_area_1_id",
)

DERIVED_FEATURES = ("age_band", "dmag_level", "alcohol_factor")

MISSING = "<missing>"

HOLDOUT_REMAINDER = 7


def is_holdout(crash_id: str = "crash_id") -> F.Column:
    return F.pmod(F.col(crash_id), F.lit(10)) == HOLDOUT_REMAINDER


def unit_attributes(units: DataFrame) -> DataFrame:
    """One row per (crash, unit number) with the unit's feature columns.

    A unit filed more than once contributes, per column, its largest value,
    so the join to persons never multiplies person rows.
    """
    dmag = F.greatest(first_digit("veh_dmag_scl_1_id"), first_digit("veh_dmag_scl_2_id"))
    return (units.where(F.col("unit_nbr").isNotNull())
                 .groupBy("crash_id", "unit_nbr")
                 .agg(*[F.max(c).alias(c) for c in UNIT_FEATURES],
                      F.max(dmag).cast("string").alias("dmag_level"),
                      F.max(contains_any_ignore_case(FACTOR_COLUMNS, ALCOHOL_WORDS).cast("int"))
                       .cast("string").alias("alcohol_factor")))


def person_features(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Persons with their own and their unit's features; every person row kept once."""
    people = (persons.withColumn("_age", clean_int("prsn_age"))
                     .withColumn("age_band", age_band("_age")).drop("_age"))
    joined = people.join(unit_attributes(units), ["crash_id", "unit_nbr"], "left")
    categorical = PERSON_FEATURES + UNIT_FEATURES + DERIVED_FEATURES
    return joined.withColumns({c: F.coalesce(F.col(c), F.lit(MISSING)) for c in categorical})


def _fit(training: DataFrame, label: str, family: str, weight: str | None = None) -> PipelineModel:
    """Fit a logistic regression in which every value of a categorical column is a feature.

    A row's values are looked up all at once, as words ``column=value`` of one vocabulary. To
    index, encode and join up each column by itself takes many times as long. A value that the
    training rows don't hold has no feature. The encoded rows are written once, as the regression
    reads them more than once.
    """
    categorical = list(PERSON_FEATURES + UNIT_FEATURES + DERIVED_FEATURES)
    found = StringIndexer(inputCols=categorical, outputCols=[f"{c}_idx" for c in categorical])
    vocabulary = [f"{c}={value}" for c, values in zip(categorical, found.fit(training).labelsArray)
                  for value in values]
    words = ", ".join(f"concat('{c}=', {c})" for c in categorical)
    encoder = PipelineModel(stages=[
        SQLTransformer(statement=f"SELECT *, array({words}) AS words FROM __THIS__"),
        CountVectorizerModel.from_vocabulary(vocabulary, "words", "features", binary=True)])
    weights = {"weightCol": weight} if weight else {}
    encoded = encoder.transform(training).select("features", label, *weights.values())
    regression = LogisticRegression(featuresCol="features", labelCol=label, family=family,
                                    regParam=0.001, maxIter=25, tol=1e-5, **weights)
    return PipelineModel(stages=[*encoder.stages,
                                 regression.fit(stored(encoded, "encoded-persons"))])


def labelled_persons(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Persons with a known severity level, their features, and severity labels."""
    severity = F.col("prsn_injry_sev_id")
    level = F.lit(None).cast("double")
    for i, name in reversed(list(enumerate(SEVERITY_ORDER))):
        level = F.when(severity == name, F.lit(float(i))).otherwise(level)
    return (person_features(persons.where(severity.isin(*SEVERITY_ORDER)), units)
            .withColumn("severity_level", level)
            .withColumn("killed", (severity == "KILLED").cast("double")))


def with_class_weights(training: DataFrame, label: str) -> DataFrame:
    """Add ``class_weight``: rows / (classes x rows of the class), so each class weighs the same.

    The weight table has one row per class (five severity levels), which is
    what makes broadcasting it safe.
    """
    counts = training.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    everything = Window.partitionBy()
    weights = counts.select(
        label,
        (F.sum("_n").over(everything) / (F.count(F.lit(1)).over(everything) * F.col("_n")))
        .alias("class_weight"))
    return training.join(F.broadcast(weights), label)


def stored_examples(persons: DataFrame, units: DataFrame) -> DataFrame:
    """:func:`labelled_persons`, written once with the columns that the models need.

    Fitting reads its input several times, and would match persons and units anew each time.
    """
    columns = ("crash_id", "unit_nbr", "prsn_nbr", "prsn_injry_sev_id", "severity_level", "killed",
               *PERSON_FEATURES, *UNIT_FEATURES, *DERIVED_FEATURES)
    return stored(labelled_persons(persons, units).select(*columns), "labelled-persons")


def fit_fatality_model(training: DataFrame) -> PipelineModel:
    """Fit P(killed) on labelled persons."""
    return _fit(training, "killed", "binomial")


def fatality_risk_model(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Train on persons outside the holdout; score every holdout person with P(killed)."""
    data = stored_examples(persons, units)
    model = fit_fatality_model(data.where(~is_holdout()))
    scored = model.transform(data.where(is_holdout()))
    return scored.select("crash_id", "unit_nbr", "prsn_nbr",
                         vector_to_array("probability")[1].alias("p_killed"))


def injury_severity_model(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Train a five-level severity classifier outside the holdout; predict each holdout person.

    Classes are weighted by inverse frequency, so the rare severe levels are
    not drowned by the uninjured majority. Returns the recorded and the
    predicted severity, and the predicted level's probability.
    """
    data = stored_examples(persons, units)
    training = with_class_weights(data.where(~is_holdout()), "severity_level")
    model = _fit(training, "severity_level", "multinomial", "class_weight")
    scored = model.transform(data.where(is_holdout()))
    predicted = F.lit(None).cast("string")
    for i, name in reversed(list(enumerate(SEVERITY_ORDER))):
        predicted = F.when(F.col("prediction") == float(i), F.lit(name)).otherwise(predicted)
    return scored.select("crash_id", "unit_nbr", "prsn_nbr", "prsn_injry_sev_id",
                         predicted.alias("predicted_severity"),
                         F.array_max(vector_to_array("probability")).alias("confidence"))
