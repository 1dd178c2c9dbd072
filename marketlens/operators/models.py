"""Cross-validated model selection with MLlib regressors."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import storage_root


def default_candidates(seed: int = 42):
    """Named candidate regressors."""
    return {
        "random_forest": RandomForestRegressor(seed=seed, numTrees=50),
        "linear": LinearRegression(),
        "gbt": GBTRegressor(seed=seed, maxIter=20),
    }


def rank_regressors(df: DataFrame, features: list[str], label: str, folds: int = 3, seed: int = 42,
                    candidates=None) -> DataFrame:
    """Mean MSE of each candidate over ``folds`` folds, best first; the best is refit on all rows.

    Folds are assigned by a hash of the row, so the split is reproducible
    and distributed.  The result has one row per candidate, with ``refit_mse``
    (training error of the refit) on the best.
    """
    candidates = candidates or default_candidates(seed)
    storage_root(df.sparkSession)
    data = df.select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features],
                     F.col(label).cast("double").alias("label"))
    data = data.withColumn("fold", (F.abs(F.xxhash64(*features, "label")) % folds).cast("int")).checkpoint()
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    evaluator = RegressionEvaluator(metricName="mse", labelCol="label")
    rows = []
    fitted = {}
    for name, model in candidates.items():
        cv = CrossValidator(estimator=Pipeline(stages=[assembler, model]), estimatorParamMaps=ParamGridBuilder().build(),
                            evaluator=evaluator, foldCol="fold", seed=seed)
        res = cv.fit(data)
        rows.append((name, float(res.avgMetrics[0])))
        fitted[name] = res.bestModel
    best = min(rows, key=lambda r: r[1])[0]
    refit = evaluator.evaluate(fitted[best].transform(data))
    spark = df.sparkSession
    out = spark.createDataFrame([(n, m, None) for n, m in rows], "model string, cv_mse double, refit_mse double")
    out = out.withColumn("refit_mse", F.when(F.col("model") == best, F.lit(refit)))
    # One row per candidate: ranked in a single partition.
    return out.withColumn("rank", F.row_number().over(Window.orderBy("cv_mse", "model")).cast("int"))
