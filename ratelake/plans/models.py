"""Rating models: can a listing's rating be predicted from its encoded features?

Training rows are the rated curated listings with six features in a fixed order.
The split is a hash of the row's id, so a row lands on the same side on every run
and under any partitioning. Least squares is solved exactly from one distributed
pass of normal-equation sums; the forest is MLlib's distributed tree learner. All
metrics come from one aggregate over the scored rows; only model parameters and
scalars reach the driver.

The city mean among the features includes the row's own rating and is computed
before the split, so test metrics are optimistic. Rows curated with `others_only` leave
it out; the feature list is a parameter too.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    LinearRegression,
    LinearRegressionModel,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from ratelake.operators.filters import is_rated, rated_filter
from ratelake.operators.quality import dlq_valid
from ratelake.plans.curate import CURATE_LISTINGS_SQL as _CURATED
from ratelake.plans.curate import curate_listings, encode_listing, listing_rows
from ratelake.schemas import FEATURE_COLUMNS, LABEL_COLUMN

SPLIT_SEED = 42
TRAIN_FRACTION = 0.8
FOREST_TREES = 50
FOREST_DEPTH = 5
FOREST_BINS = 32
FOREST_SEED = 42


def assemble_features(
    curated: DataFrame, features: Sequence[str] = FEATURE_COLUMNS, label: str = LABEL_COLUMN
) -> DataFrame:
    """Rated rows as (row_id, features array<double> in order, label)."""
    rated = rated_filter(curated)
    return rated.select(
        "row_id",
        F.array(*[F.col(c).cast("double") for c in features]).alias("features"),
        F.col(label).cast("double").alias("label"),
    )


def split_side(row_id, seed: int = SPLIT_SEED, train_fraction: float = TRAIN_FRACTION):
    """'train' when the first 8 hex digits of md5('<seed>:<row_id>'), read as an
    unsigned integer, are below train_fraction * 2^32; else 'test'."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), row_id.cast("string")))
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.when(h < F.lit(train_fraction * 2**32), F.lit("train")).otherwise(F.lit("test"))


def split_rows(rows: DataFrame, seed: int = SPLIT_SEED, train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    return rows.withColumn("split", split_side(F.col("row_id"), seed, train_fraction))


def _vectors(rows: DataFrame) -> DataFrame:
    """Features as an MLlib vector (a JVM-side conversion of the array)."""
    return rows.withColumn("vector", array_to_vector(F.col("features"))).drop("features")


@dataclass
class PreparedSplit:
    """Assembled training rows, split and persisted once for the fits and evaluations."""

    rows: DataFrame
    n_rated: int
    n_train: int
    n_test: int
    features: list[str]

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("split") == "train").drop("split")

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("split") == "test").drop("split")

    def release(self) -> None:
        self.rows.unpersist()


def prepare_split(
    curated: DataFrame,
    features: Sequence[str] = FEATURE_COLUMNS,
    seed: int = SPLIT_SEED,
    train_fraction: float = TRAIN_FRACTION,
) -> PreparedSplit:
    """Assemble, split and persist the training rows; both sides are counted in
    one aggregate over the persisted rows."""
    rows = _vectors(split_rows(assemble_features(curated, features), seed, train_fraction))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    n_train, n_test = rows.agg(
        F.count_if(F.col("split") == "train"), F.count_if(F.col("split") == "test")
    ).first()
    return PreparedSplit(rows, n_train + n_test, int(n_train), int(n_test), list(features))


def fit_linear(train: DataFrame) -> LinearRegressionModel:
    """Ordinary least squares with an intercept and no penalty, solved exactly."""
    lr = LinearRegression(
        featuresCol="vector",
        labelCol="label",
        predictionCol="prediction",
        solver="normal",
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=False,
    )
    return lr.fit(train)


def fit_forest(train: DataFrame) -> RandomForestRegressionModel:
    """50 regression trees of depth at most 5, variance impurity, 32 bins, bootstrap."""
    rf = RandomForestRegressor(
        featuresCol="vector",
        labelCol="label",
        predictionCol="prediction",
        numTrees=FOREST_TREES,
        maxDepth=FOREST_DEPTH,
        maxBins=FOREST_BINS,
        impurity="variance",
        bootstrap=True,
        seed=FOREST_SEED,
    )
    return rf.fit(train)


def predictions(model, test: DataFrame) -> DataFrame:
    """(row_id, label, prediction) for the held-out rows; predictions are not clipped."""
    return model.transform(test).select("row_id", "label", F.col("prediction").cast("double"))


def metrics(scored: DataFrame) -> tuple[int, float | None, float | None]:
    """(n, rmse, r2) in one aggregate; r2 = 1 - SSE/SST, null without rows or spread."""
    err = F.col("label") - F.col("prediction")
    n, mse, var = scored.agg(
        F.count(F.lit(1)), F.avg(err * err), F.var_pop("label")
    ).first()
    rmse = None if mse is None else float(mse) ** 0.5
    r2 = None if mse is None or not var else 1.0 - float(mse) / float(var)
    return int(n), rmse, r2


def _one_row(spark: SparkSession, schema: StructType, values: list) -> DataFrame:
    return spark.createDataFrame([tuple(values)], schema)


def _pairs(
    spark: SparkSession, names: Sequence[str], values: Sequence[float] | None, value_name: str
) -> DataFrame:
    """One row per feature with its value (null for every feature when there is none)."""
    schema = StructType([StructField("feature", StringType()), StructField(value_name, DoubleType())])
    vals = [None] * len(names) if values is None else [float(v) for v in values]
    return spark.createDataFrame(list(zip(names, vals)), schema)


def linear_prediction(model: LinearRegressionModel, features: Sequence[str] = FEATURE_COLUMNS) -> Column:
    """The model's prediction as an expression over the feature columns, not clipped."""
    weighted = [F.lit(float(w)) * F.col(c) for c, w in zip(features, model.coefficients)]
    return sum(weighted, F.lit(float(model.intercept)))


def forecast_unrated(curated: DataFrame, features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """The rating that each unrated listing can expect, by least squares on all rated ones.

    Predictions are not clipped, and null if no listing is rated. The curated rows are
    read twice, once for the fit and once for the forecast; only the fitted weights pass
    from one to the other.
    """
    rated = _vectors(assemble_features(curated, features))
    expected = F.lit(None).cast("double")
    if not rated.isEmpty():
        expected = linear_prediction(fit_linear(rated), features)
    return curated.where(~is_rated()).select(
        "row_id", "restaurant_name", "country", "city", expected.alias("predicted_rating")
    )


def forest_importance_pct(model: RandomForestRegressionModel) -> list[float]:
    """Importances as percentages (each tree normalised to 1, averaged, x 100)."""
    return [100.0 * float(v) for v in model.featureImportances.toArray()]


# ---- queries over a data folder -------------------------------------------------------


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated curated listings as (row_id, features, label)."""
    return assemble_features(curate_listings(spark, data_dir))


def train_test_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """(row_id, 'train' or 'test') for every training row."""
    rated = rated_filter(encode_listing(dlq_valid(listing_rows(spark, data_dir))))
    return split_rows(rated).select("row_id", "split")


def _prepared(spark: SparkSession, data_dir: str) -> PreparedSplit:
    return prepare_split(curate_listings(spark, data_dir))


SCORED_SCHEMA = StructType(
    [
        StructField("row_id", LongType()),
        StructField("label", DoubleType()),
        StructField("prediction", DoubleType()),
    ]
)


def _fit(fit, prep: PreparedSplit):
    """The fitted model, or None when there is no training row to fit on."""
    return fit(prep.train) if prep.n_train else None


def _scored(model, prep: PreparedSplit) -> DataFrame:
    if model is None:
        return prep.rows.sparkSession.createDataFrame([], SCORED_SCHEMA)
    return predictions(model, prep.test)


def _metrics(model, prep: PreparedSplit) -> tuple[int, float | None, float | None]:
    if model is None:
        return prep.n_test, None, None
    return metrics(predictions(model, prep.test))


def _linear_params(model) -> tuple[float | None, list[float] | None]:
    if model is None:
        return None, None
    return float(model.intercept), [float(c) for c in model.coefficients]


def _importances(model) -> list[float] | None:
    return None if model is None else forest_importance_pct(model)


def unrated_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expected rating of every curated listing that has none."""
    return forecast_unrated(curate_listings(spark, data_dir))


def trained_linear_model(spark: SparkSession, data_dir: str) -> LinearRegressionModel | None:
    """The least-squares model of the training rows, or None if there are none."""
    prep = _prepared(spark, data_dir)
    model = _fit(fit_linear, prep)
    prep.release()
    return model


def linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """n_train, intercept and the six coefficients of least squares on the train rows."""
    prep = _prepared(spark, data_dir)
    intercept, coefficients = _linear_params(_fit(fit_linear, prep))
    prep.release()
    schema = StructType(
        [
            StructField("n_train", LongType()),
            StructField("intercept", DoubleType()),
            StructField("coefficients", ArrayType(DoubleType())),
        ]
    )
    return _one_row(spark, schema, [prep.n_train, intercept, coefficients])


def linear_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature with its fitted linear coefficient."""
    prep = _prepared(spark, data_dir)
    _, coefficients = _linear_params(_fit(fit_linear, prep))
    prep.release()
    return _pairs(spark, prep.features, coefficients, "coefficient")


def linear_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows scored by the linear model."""
    prep = _prepared(spark, data_dir)
    model = _fit(fit_linear, prep)
    prep.release()
    return _scored(model, prep)


def linear_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the linear model on the held-out rows (null without them)."""
    prep = _prepared(spark, data_dir)
    n, rmse, _ = _metrics(_fit(fit_linear, prep), prep)
    prep.release()
    schema = StructType(
        [StructField("model", StringType()), StructField("n_test", LongType()), StructField("rmse", DoubleType())]
    )
    return _one_row(spark, schema, ["linear", n, rmse])


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50-tree forest's settings, train size and held-out RMSE and R^2."""
    prep = _prepared(spark, data_dir)
    _, rmse, r2 = _metrics(_fit(fit_forest, prep), prep)
    prep.release()
    schema = StructType(
        [
            StructField("n_trees", IntegerType()),
            StructField("max_depth", IntegerType()),
            StructField("n_train", LongType()),
            StructField("test_rmse", DoubleType()),
            StructField("test_r2", DoubleType()),
        ]
    )
    return _one_row(spark, schema, [FOREST_TREES, FOREST_DEPTH, prep.n_train, rmse, r2])


def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows scored by the forest (mean of its trees)."""
    prep = _prepared(spark, data_dir)
    model = _fit(fit_forest, prep)
    prep.release()
    return _scored(model, prep)


def forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature with the forest's importance for it, in percent."""
    prep = _prepared(spark, data_dir)
    importances = _importances(_fit(fit_forest, prep))
    prep.release()
    return _pairs(spark, prep.features, importances, "importance_pct")


def linear_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole linear job: counts, held-out metrics and the fitted weights."""
    prep = _prepared(spark, data_dir)
    model = _fit(fit_linear, prep)
    _, rmse, r2 = _metrics(model, prep)
    intercept, coefficients = _linear_params(model)
    prep.release()
    schema = StructType(
        [
            StructField("n_rated", LongType()),
            StructField("n_train", LongType()),
            StructField("n_test", LongType()),
            StructField("rmse", DoubleType()),
            StructField("r2", DoubleType()),
            StructField("intercept", DoubleType()),
            StructField("coefficients", ArrayType(DoubleType())),
        ]
    )
    values = [prep.n_rated, prep.n_train, prep.n_test, rmse, r2, intercept, coefficients]
    return _one_row(spark, schema, values)


def forest_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole forest job: counts, held-out metrics and percentage importances."""
    prep = _prepared(spark, data_dir)
    model = _fit(fit_forest, prep)
    _, rmse, r2 = _metrics(model, prep)
    prep.release()
    schema = StructType(
        [
            StructField("n_rated", LongType()),
            StructField("n_train", LongType()),
            StructField("n_test", LongType()),
            StructField("rmse", DoubleType()),
            StructField("r2", DoubleType()),
            StructField("importances", ArrayType(DoubleType())),
        ]
    )
    values = [prep.n_rated, prep.n_train, prep.n_test, rmse, r2, _importances(model)]
    return _one_row(spark, schema, values)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear model and forest trained and scored on one shared split."""
    prep = _prepared(spark, data_dir)
    rows = []
    for name, fit in (("linear", fit_linear), ("forest", fit_forest)):
        _, rmse, r2 = _metrics(_fit(fit, prep), prep)
        rows.append((name, prep.n_train, prep.n_test, rmse, r2))
    prep.release()
    schema = StructType(
        [
            StructField("model", StringType()),
            StructField("n_train", LongType()),
            StructField("n_test", LongType()),
            StructField("rmse", DoubleType()),
            StructField("r2", DoubleType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


# ---- the same results in SQL (DuckDB) -----------------------------------------------------------


TRAINING_ROWS_SQL = f"""
SELECT row_id,
       [CAST(total_reviews_count AS DOUBLE), CAST(price_level_num AS DOUBLE),
        CAST(is_claimed AS DOUBLE), CAST(is_veg_friendly AS DOUBLE),
        CAST(is_gluten_free AS DOUBLE), city_avg_rating] AS features,
       avg_rating AS label
FROM ({_CURATED}) WHERE avg_rating > 0
"""

TRAIN_TEST_SIDES_SQL = f"""
SELECT row_id,
       CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(row_id AS VARCHAR)), 1, 8)) AS UBIGINT)
                 < 0.8 * 4294967296 THEN 'train' ELSE 'test' END AS split
FROM ({_CURATED}) WHERE avg_rating > 0
"""
