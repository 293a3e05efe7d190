"""How well earlier listings predict the ratings of new restaurants, month by month.

For every month a model is fitted on all listings landed before it and tried on the
restaurants that appear in it. One feature is the mean rating of the other listings in
the city, which changes with each month for every past listing. The fits still need only
one pass over the rows: a listing's mean of others is a linear function of its own rating
once the city's sum and count are known, so a city's share of the normal equations
follows from sums of products per city and month. Each month's equations are the running
total of the changes in those shares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelake.operators.filters import is_rated
from ratelake.operators.group_stats import join_group_table
from ratelake.operators.quality import dlq_valid
from ratelake.plans.curate import encode_listing, listing_rows
from ratelake.session import checkpointed

KNOWN_FEATURES = ["price_level_num", "is_claimed", "is_veg_friendly", "is_gluten_free"]
# What products are summed of: the intercept, the known features and the rating.
TERMS = len(KNOWN_FEATURES) + 2
PRODUCTS = [f"product_{i}_{j}" for i in range(TERMS) for j in range(TERMS)]
CITY_SUMS = ["n_rows", "ratings", *PRODUCTS]


def utc_month(time: Column) -> Column:
    day = F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int"))
    return F.trunc(day, "month")


def city_sums(rows: DataFrame) -> DataFrame:
    """Per city and month, sums over all of the city's rows up to the month's end.

    `n_rows` and `ratings` count every row, the products only rated ones. `rows_before`
    and `ratings_before` end with the month before, and `next_month` is the city's next
    month with rows.
    """
    terms = [F.lit(1.0), *map(F.col, KNOWN_FEATURES), F.col("avg_rating")]
    products = [F.coalesce(F.sum(F.when(is_rated(), a * b)), F.lit(0.0)) for a in terms for b in terms]
    monthly = rows.groupBy("city", "month").agg(
        F.count(F.lit(1)).cast("double").alias("n_rows"),
        F.sum("avg_rating").alias("ratings"),
        *[p.alias(name) for p, name in zip(products, PRODUCTS)],
    )
    by_month = Window.partitionBy("city").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)
    before = by_month.rowsBetween(Window.unboundedPreceding, -1)
    return monthly.select(
        "city",
        "month",
        F.lead("month").over(by_month).alias("next_month"),
        F.sum("n_rows").over(before).alias("rows_before"),
        F.sum("ratings").over(before).alias("ratings_before"),
        *[F.sum(c).over(so_far).alias(c) for c in CITY_SUMS],
    )


def equations(products: np.ndarray, ratings: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Normal equations with the right side as last column, from sums of products.

    The last term changes from the rating to the mean of others: (ratings - own) / others.
    """
    change = np.tile(np.eye(TERMS), (len(products), 1, 1))
    change[:, -1, 0], change[:, -1, -1] = ratings / others, -1 / others
    mixed = change @ products
    return np.concatenate([mixed @ change.transpose(0, 2, 1), mixed[:, :, -1:]], axis=2)


def changes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each city's figures as changes: added in their month, taken back in the city's next.

    A listing that is alone in its city is compared with all others, whose sum is known
    only in the end; products of such listings are added up on their own.
    """
    for frame in frames:
        products = frame[PRODUCTS].to_numpy(float).reshape(-1, TERMS, TERMS)
        rows, ratings = frame["n_rows"].to_numpy(), frame["ratings"].to_numpy()
        alone = (rows == 1)[:, None, None]
        shares = np.where(alone, 0, equations(products, ratings, np.maximum(rows - 1, 1)))
        figures = np.concatenate(
            [np.stack([rows, ratings], 1)]
            + [part.reshape(len(frame), -1) for part in (shares, np.where(alone, products, 0))],
            axis=1,
        )
        table = pd.concat(
            [pd.DataFrame(figures, index=frame["month"]), pd.DataFrame(-figures, index=frame["next_month"])]
        )
        table = table[table.index.notna()]
        long = table.groupby(level=0).sum().rename_axis("month").reset_index().melt("month", var_name="place")
        yield long.astype({"place": "int32", "value": "float64"})


def solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each month's model from the total of the changes before it."""
    for frame in frames:
        models = []
        for month, figures in zip(frame["month"], frame["figures"]):
            rows, ratings, *rest = figures
            shares = np.reshape(rest[: TERMS * (TERMS + 1)], (TERMS, TERMS + 1))
            alone = np.reshape(rest[TERMS * (TERMS + 1) :], (1, TERMS, TERMS))
            total = shares + equations(alone, np.array([ratings]), np.array([max(rows - 1, 1)]))[0]
            left, right = total[:, :-1], total[:, -1]
            scale = 1 / np.sqrt(np.maximum(np.diag(left), 1e-9))
            weights = scale * np.linalg.lstsq(left * np.outer(scale, scale), right * scale, rcond=1e-11)[0]
            trained = round(left[0, 0])
            models.append((month, trained, right[0] / max(trained, 1), ratings / max(rows, 1), weights))
        yield pd.DataFrame(models, columns=["month", "n_train", "baseline", "mean_of_all", "weights"])


def monthly_models(sums: DataFrame) -> DataFrame:
    """For each month the model of all rows before it, if at least two of them are rated."""
    before = Window.partitionBy("place").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        sums.select("month", "next_month", *CITY_SUMS)
        .mapInPandas(changes, "month date, place int, value double")
        .groupBy("month", "place")
        .agg(F.sum("value").alias("value"))
        .withColumn("value", F.sum("value").over(before))
        .where("value is not null")
    )
    figures = F.transform(F.sort_array(F.collect_list(F.struct("place", "value"))), lambda f: f["value"])
    return (
        totals.groupBy("month")
        .agg(figures.alias("figures"))
        .mapInPandas(
            solve, "month date, n_train long, baseline double, mean_of_all double, weights array<double>"
        )
        .where("n_train >= 2")
    )


def backtest(lines: DataFrame) -> DataFrame:
    """Per month: rows fitted, new rows, and the error of the model and of a plain mean.

    New rows are rated ones whose listing no line of an earlier month has. Rows without a
    listing_ref can't be told to be new, but they are learned from.
    """
    lines = lines.withColumn("month", utc_month(F.col("landed_at")))
    rows = checkpointed(
        encode_listing(dlq_valid(lines), ["month", "listing_ref"]).select(
            "month", "listing_ref", "city", "avg_rating", *KNOWN_FEATURES
        )
    )
    sums = checkpointed(city_sums(rows))
    first = lines.where("listing_ref is not null").groupBy("listing_ref").agg(F.min("month").alias("month"))
    new = rows.where(is_rated()).join(first, ["listing_ref", "month"], "left_semi")
    new = join_group_table(new, sums.select("city", "month", "rows_before", "ratings_before"), ["city", "month"])
    # One row per calendar month.
    scored = new.join(F.broadcast(monthly_models(sums)), "month")
    around = F.coalesce(F.col("ratings_before") / F.col("rows_before"), "mean_of_all")
    terms = [F.lit(1.0), *map(F.col, KNOWN_FEATURES), around]
    prediction = sum((F.get("weights", F.lit(i)) * term for i, term in enumerate(terms)), F.lit(0.0))
    error = lambda expected: F.sqrt(F.avg((F.col("avg_rating") - expected) ** 2))
    return scored.groupBy("month").agg(
        F.first("n_train").alias("n_train"),
        F.count(F.lit(1)).alias("n_new"),
        error(prediction).alias("rmse"),
        error(F.col("baseline")).alias("baseline_rmse"),
    )


def new_listing_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly test over all listing lines."""
    return backtest(listing_rows(spark, data_dir))
