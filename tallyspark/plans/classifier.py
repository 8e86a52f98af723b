"""Predict whether a flight arrives on time from its schedule, trained on earlier years.

Categorical schedule features (carrier, origin, destination, route, month,
weekday, departure hour) are replaced by their smoothed on-time rate among the
training flights, read from one table of rates by key; together with the
distance they feed a logistic regression. Where these features rank the last
training years no better than the carrier's rate does, the regression uses that
rate alone. Test flights are the last years. The score is compared with a
baseline that scores each test flight by its carrier's training on-time rate;
both are measured by the area under the ROC curve, computed by Spark's evaluator
without binning (ties count half).
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.operators import flights as fl
from tallyspark.session import cut_lineage

LAST_TRAIN_YEAR = 2006
FIRST_TEST_YEAR = 2007
# Weight of the overall rate in each smoothed key rate, in flights.
PRIOR_FLIGHTS = 50.0

KEY_NAMES = ["carrier", "carrier_recent", "carrier_month", "origin", "dest", "route", "month", "weekday", "hour"]
# The "recent" rates use only the last training years, to follow carriers that change over time.
RECENT_YEARS = 3
# L1 penalty of the regression: keeps only features that help on the training years.
REG_PARAM = 0.002
# Training rows are split into this many folds; a row's key rates come from the other folds.
FOLDS = 5
# The full set of features must beat the carrier's rate in each of this many last training years.
VALIDATION_YEARS = 3
OVERALL = "overall"
DELIVERY = ["source_file", "line_no", "loaded_at"]


def _key_exprs() -> dict[str, F.Column]:
    return {
        "carrier": F.col("unique_carrier"),
        "carrier_recent": F.col("unique_carrier"),
        "carrier_month": F.concat_ws("|", F.col("unique_carrier"), F.col("month_i").cast("string")),
        "origin": F.col("origin"),
        "dest": F.col("dest"),
        "route": F.concat_ws(">", F.coalesce("origin", F.lit("")), F.coalesce("dest", F.lit(""))),
        "month": F.col("month_i").cast("string"),
        "weekday": F.col("day_of_week_i").cast("string"),
        "hour": F.floor(F.col("crs_dep_time_i") / 100).cast("string"),
    }


FEATURE_FIELDS = ["year", "month", "day_of_week", "crs_dep_time", "distance"]


def labelled_flights(records: DataFrame) -> DataFrame:
    """Flights with a known delay and all schedule fields present, with ``label`` 1 when on time."""
    rows = fl.on_time_rows(records, FEATURE_FIELDS)
    for f in FEATURE_FIELDS:
        rows = rows.where(F.col(f"{f}_i").isNotNull())
    rows = rows.withColumn("label", F.col("on_time").cast("double"))
    for name, expr in _key_exprs().items():
        rows = rows.withColumn(f"k_{name}", expr)
    fold = F.pmod(F.xxhash64(*DELIVERY), F.lit(FOLDS))
    # The other fields of a line would be kept and shuffled with every row.
    return rows.select(*DELIVERY, "year_i", "distance_i", "label", *(f"k_{name}" for name in KEY_NAMES), fold.alias("fold"))


def _logit(p: F.Column) -> F.Column:
    q = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(q / (1 - q))


@dataclass(frozen=True)
class OnTimeModel:
    """A fitted regression with the rate tables that its features are read from."""

    rates: DataFrame  # name, value, rate; the name OVERALL holds the rate of all training flights
    regression: PipelineModel

    def save(self, path: str) -> None:
        """Write both parts under ``path``, replacing an earlier model there."""
        self.rates.write.mode("overwrite").parquet(os.path.join(path, "rates"))
        self.regression.write().overwrite().save(os.path.join(path, "regression"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> OnTimeModel:
        rates = spark.read.parquet(os.path.join(path, "rates"))
        return cls(rates, PipelineModel.load(os.path.join(path, "regression")))

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``score``, the probability of being on time, to rows of ``labelled_flights``."""
        scored = self.regression.transform(_encode(rows, self.rates, self._keys()))
        return scored.select(*rows.columns, vector_to_array("probability")[1].alias("score"))

    def _keys(self) -> list[str]:
        used = self.regression.stages[0].getInputCols()
        return [name for name in KEY_NAMES if f"e_{name}" in used]


def _key_rates(train: DataFrame, keys: list[str], prior_flights: float, by_fold: bool = False) -> DataFrame:
    """On-time rate of each value of each key, drawn towards the overall rate by ``prior_flights``.

    With ``by_fold``, each fold gets the rates of the other folds' flights.
    """
    overall, last_year = train.agg(F.avg("label"), F.max("year_i")).first()
    recent = F.col("year_i") > F.lit((last_year or 0) - RECENT_YEARS)
    entries = [
        F.struct(F.lit(name).alias("name"), (F.when(recent, F.col(f"k_{name}")) if name.endswith("_recent") else F.col(f"k_{name}")).alias("value"))
        for name in keys
    ]
    seen = train.select("label", "fold", F.inline(F.array(*entries))).where(F.col("value").isNotNull())
    sums = seen.groupBy("name", "value", "fold").agg(F.sum("label").alias("s"), F.count(F.lit(1)).alias("n"))
    if by_fold:
        same = Window.partitionBy("name", "value")
        sums = sums.select(
            "name", "value", "fold", (F.sum("s").over(same) - F.col("s")).alias("s"), (F.sum("n").over(same) - F.col("n")).alias("n")
        )
    else:
        sums = sums.groupBy("name", "value").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
    overall = 0.5 if overall is None else overall
    rate = F.try_divide(F.col("s") + F.lit(prior_flights * overall), F.col("n") + F.lit(prior_flights))
    rates = sums.select("name", "value", *(["fold"] if by_fold else []), rate.alias("rate"))
    whole = train.sparkSession.createDataFrame([(OVERALL, overall)], "name string, rate double")
    return cut_lineage(rates.unionByName(whole, allowMissingColumns=True))


def _encode(rows: DataFrame, rates: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``e_<key>`` features: the logit of the key's rate, or of the overall rate for unseen values."""
    overall = rates.where(F.col("name") == OVERALL).first()["rate"]
    by = ["fold"] if "fold" in rates.columns else []
    for name in keys:
        own = rates.where(F.col("name") == name).select(F.col("value").alias(f"k_{name}"), *by, F.col("rate").alias("_r"))
        rows = rows.join(own, [f"k_{name}", *by], "left")
        rows = rows.withColumn(f"e_{name}", _logit(F.coalesce("_r", F.lit(overall)))).drop("_r")
    return rows.withColumn("distance_log", F.log1p(F.greatest(F.col("distance_i").cast("double"), F.lit(0.0))))


def _fit_schedule(train: DataFrame) -> OnTimeModel:
    """Regression on all schedule features; a flight's own label never enters its features."""
    rows = _encode(train, _key_rates(train, KEY_NAMES, PRIOR_FLIGHTS, by_fold=True), KEY_NAMES)
    features = [*(f"e_{name}" for name in KEY_NAMES), "distance_log"]
    rows = rows.select("label", *features).persist()  # read by each stage of the regression, joined once
    regression = _regression(features, REG_PARAM).fit(rows)
    rows.unpersist()
    return OnTimeModel(_key_rates(train, KEY_NAMES, PRIOR_FLIGHTS), regression)


def _fit_carrier(train: DataFrame) -> OnTimeModel:
    """Regression on the carrier's plain rate alone, which ranks flights as that rate does."""
    rates = _key_rates(train, ["carrier"], 0.0)
    return OnTimeModel(rates, _regression(["e_carrier"], 0.0).fit(_encode(train, rates, ["carrier"])))


def _regression(features: list[str], penalty: float) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(
                featuresCol="features", labelCol="label", maxIter=100, regParam=penalty, elasticNetParam=1.0
            ),
        ]
    )


def _auc(df: DataFrame, score: str) -> float:
    """Area under the ROC curve; rows of equal score and label are counted first and sorted as one."""
    counts = df.groupBy(score, "label").agg(F.count(F.lit(1)).cast("double").alias("n"))
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol="label", weightCol="n", metricName="areaUnderROC", numBins=0)
    return float(ev.evaluate(counts))


def _with_carrier_rate(train: DataFrame, rows: DataFrame) -> DataFrame:
    """Add ``baseline``: the carrier's on-time rate among ``train`` (overall rate for unseen carriers)."""
    rates = train.groupBy("k_carrier").agg(F.avg("label").alias("baseline"))
    overall = train.agg(F.avg("label")).first()[0]
    return rows.join(rates, "k_carrier", "left").withColumn(
        "baseline", F.coalesce("baseline", F.lit(overall if overall is not None else 0.5))
    )


def fit(train: DataFrame) -> OnTimeModel:
    """The model for later flights, fitted on labelled rows.

    The full set of features is used if, fitted without the last training years, it ranks the
    flights of each of them better than the carrier's rate does; otherwise the carrier alone.
    """
    last = train.agg(F.max("year_i")).first()[0]
    if last is None:
        raise ValueError("no labelled flights to learn from")
    early = train.where(F.col("year_i") <= last - VALIDATION_YEARS)
    if early.isEmpty():
        return _fit_carrier(train)
    later = train.where(F.col("year_i") > last - VALIDATION_YEARS)
    judged = _with_carrier_rate(early, _fit_schedule(early).score(later)).persist()
    years = [r["year_i"] for r in judged.select("year_i").distinct().collect()]
    of_year = [judged.where(F.col("year_i") == year) for year in years]
    better = all(_auc(rows, "score") > _auc(rows, "baseline") for rows in of_year)
    judged.unpersist()
    return _fit_schedule(train) if better else _fit_carrier(train)


def _metrics(train: DataFrame, scored: DataFrame) -> DataFrame:
    n_test = scored.count()
    auc, baseline = (_auc(scored, "score"), _auc(scored, "baseline")) if n_test else (None, None)
    return train.sparkSession.createDataFrame(
        [(train.count(), n_test, auc, baseline)], "n_train bigint, n_test bigint, auc double, baseline_auc double"
    )


def _train_and_test(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows = labelled_flights(records)
    return rows.where(F.col("year_i") <= LAST_TRAIN_YEAR).persist(), rows.where(F.col("year_i") >= FIRST_TEST_YEAR)


def on_time_classifier(records: DataFrame) -> DataFrame:
    """One row: n_train, n_test, auc of the model and auc of the carrier-rate baseline."""
    train, test = _train_and_test(records)
    scored = _with_carrier_rate(train, fit(train).score(test)).persist()
    metrics = _metrics(train, scored)
    train.unpersist()
    scored.unpersist()
    return metrics


def train_on_time_classifier(records: DataFrame, model_path: str, scores_path: str) -> DataFrame:
    """Fit and save the model, write one score per test flight, return the metrics."""
    train, test = _train_and_test(records)
    model = fit(train)
    model.save(model_path)
    scored = _with_carrier_rate(train, model.score(test))
    scored.select(*DELIVERY, "label", "score", "baseline").write.mode("overwrite").parquet(scores_path)
    metrics = _metrics(train, records.sparkSession.read.parquet(scores_path))
    train.unpersist()
    return metrics
