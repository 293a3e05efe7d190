"""Exploration of the raw listing source: size and schema, the rating's summary and
histogram, correlations of the encoded features and the rating's spread per price
level. The exploration reads raw rows, with no validation and no imputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelake.functions.encoding import binary_flag, ordinal_encode
from ratelake.functions.numbers import parse_number
from ratelake.operators import profiling
from ratelake.operators.quality import complete_cases
from ratelake.plans.curate import SQL_NUMBER, listing_rows
from ratelake.schemas import CORRELATION_COLUMNS, FLAG_RULES

QUANTILE_PROBABILITIES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
# Rank error allowed to the review-count quantiles, as a fraction of the row count.
QUANTILE_RANK_ERROR = 0.001


def raw_encoded(rows: DataFrame) -> DataFrame:
    """Raw rows encoded as the exploration does: numbers parsed (no imputation), the
    price level matched exactly without stripping, flags as in curation."""
    return rows.select(
        "row_id",
        "price_level",
        parse_number(F.col("avg_rating")).alias("avg_rating"),
        parse_number(F.col("total_reviews_count")).alias("total_reviews_count"),
        ordinal_encode(F.col("price_level"), strip=False).alias("price_level_num"),
        *[binary_flag(F.col(src), true).alias(dst) for src, dst, true in FLAG_RULES],
    )


def rating_values(rows: DataFrame) -> DataFrame:
    """The raw rating under the number rule (null when not a number)."""
    return rows.select(parse_number(F.col("avg_rating")).alias("avg_rating"))


def report(rows: DataFrame) -> DataFrame:
    """The whole exploration of raw listing rows as one long table: (section, item,
    value). Sections: size (rows, columns), rating summary, histogram bin counts,
    feature correlations and per-price-level box statistics."""
    profile = profiling.table_profile(rows)
    size = profile.limit(1).select(
        F.inline(
            F.array(
                F.struct(F.lit("rows").alias("item"), F.col("n_rows").cast("double").alias("value")),
                F.struct(F.lit("columns").alias("item"), F.col("n_columns").cast("double").alias("value")),
            )
        )
    ).select(F.lit("size").alias("section"), "item", "value")
    summary = profiling.describe_numeric(rating_values(rows), "avg_rating").select(
        F.lit("rating_summary").alias("section"), F.col("statistic").alias("item"), "value"
    )
    hist = profiling.histogram(rating_values(rows), "avg_rating", bins=10).select(
        F.lit("rating_histogram").alias("section"),
        F.format_string("bin %d [%s, %s]", "bin", "bin_lo", "bin_hi").alias("item"),
        F.col("count").cast("double").alias("value"),
    )
    encoded = raw_encoded(rows)
    corr = profiling.correlation_matrix(
        complete_cases(encoded, CORRELATION_COLUMNS), CORRELATION_COLUMNS
    ).select(
        F.lit("correlation").alias("section"),
        F.concat_ws(" ~ ", "col_a", "col_b").alias("item"),
        F.col("corr").alias("value"),
    )
    boxes = profiling.box_stats(encoded, "price_level", "avg_rating")
    stats = ["n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers"]
    box_rows = boxes.select(
        F.lit("price_level_box").alias("section"),
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.concat(F.lit("'"), F.col("price_level"), F.lit(f"' {s}")).alias("item"),
                        F.col(s).cast("double").alias("value"),
                    )
                    for s in stats
                ]
            )
        ),
    )
    return size.unionByName(summary).unionByName(hist).unionByName(corr).unionByName(box_rows)


# ---- queries over a data folder -------------------------------------------------------


def listing_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and each column's type of the raw listing source."""
    return profiling.table_profile(listing_rows(spark, data_dir))


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, nulls, mean, std, min, quartiles and max of the raw rating."""
    return profiling.describe_numeric(rating_values(listing_rows(spark, data_dir)), "avg_rating")


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ratings counted in ten equal-width bins over the observed range."""
    return profiling.histogram(rating_values(listing_rows(spark, data_dir)), "avg_rating", bins=10)


def correlation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exploration-encoded raw rows complete in the six correlation columns."""
    encoded = raw_encoded(listing_rows(spark, data_dir))
    return complete_cases(encoded, CORRELATION_COLUMNS).select("row_id", *CORRELATION_COLUMNS)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of the six correlation columns."""
    return profiling.correlation_matrix(correlation_rows(spark, data_dir), CORRELATION_COLUMNS)


def price_level_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of the raw rating per raw price level."""
    encoded = raw_encoded(listing_rows(spark, data_dir))
    return profiling.box_stats(encoded, "price_level", "avg_rating")


def price_level_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose rating lies outside the whiskers of their price level."""
    encoded = raw_encoded(listing_rows(spark, data_dir))
    return profiling.box_outliers(encoded, "price_level", "avg_rating", keep=["row_id"])


def review_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of the raw review count, within a stated rank error."""
    counts = listing_rows(spark, data_dir).select(
        parse_number(F.col("total_reviews_count")).alias("total_reviews_count")
    )
    return profiling.approx_quantiles(
        counts, "total_reviews_count", QUANTILE_PROBABILITIES, QUANTILE_RANK_ERROR
    )


def explore_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole exploration of the folder's raw listing source, as one report."""
    return report(listing_rows(spark, data_dir))


# ---- the same results in SQL (DuckDB) ----------------------------------------------------------


def _n(c: str) -> str:
    return SQL_NUMBER.format(c=c)


_RAW_ENCODED_SQL = f"""
SELECT row_id, price_level,
       {_n('avg_rating')} AS avg_rating,
       {_n('total_reviews_count')} AS total_reviews_count,
       CASE price_level WHEN '$' THEN 1 WHEN '$$ - $$$' THEN 2 WHEN '$$$$' THEN 3 ELSE 0 END
         AS price_level_num,
       CASE WHEN claimed = 'Claimed' THEN 1 ELSE 0 END AS is_claimed,
       CASE WHEN vegetarian_friendly = 'Y' THEN 1 ELSE 0 END AS is_veg_friendly,
       CASE WHEN gluten_free = 'Y' THEN 1 ELSE 0 END AS is_gluten_free
FROM listing_rows
"""

LISTING_TABLE_PROFILE_SQL = """
SELECT column_name, CAST(ordinal_position AS INTEGER) AS position,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string'
            WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp'
            ELSE lower(data_type) END AS data_type,
       (SELECT count(*) FROM listing_rows) AS n_rows,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'listing_rows')
            AS INTEGER) AS n_columns
FROM information_schema.columns WHERE table_name = 'listing_rows'
"""

RATING_SUMMARY_SQL = f"""
WITH v AS (SELECT {_n('avg_rating')} AS x FROM listing_rows),
s AS (SELECT count(x) AS n, count(*) - count(x) AS nulls, avg(x) AS mean,
             stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM v),
r AS (SELECT x, row_number() OVER (ORDER BY x) - 1 AS i FROM v WHERE x IS NOT NULL),
q AS (SELECT max(CASE WHEN i = floor((s.n - 1) * 0.25 + 0.5) THEN x END) AS q1,
             max(CASE WHEN i = floor((s.n - 1) * 0.5 + 0.5) THEN x END) AS q2,
             max(CASE WHEN i = floor((s.n - 1) * 0.75 + 0.5) THEN x END) AS q3
      FROM r, s)
SELECT * FROM (
  SELECT 'count' AS statistic, CAST(n AS DOUBLE) AS value FROM s UNION ALL
  SELECT 'null_count', CAST(nulls AS DOUBLE) FROM s UNION ALL
  SELECT 'mean', mean FROM s UNION ALL
  SELECT 'std', sd FROM s UNION ALL
  SELECT 'min', lo FROM s UNION ALL
  SELECT '25%', q1 FROM q UNION ALL
  SELECT '50%', q2 FROM q UNION ALL
  SELECT '75%', q3 FROM q UNION ALL
  SELECT 'max', hi FROM s)
"""

RATING_HISTOGRAM_SQL = f"""
WITH v AS (SELECT {_n('avg_rating')} AS x FROM listing_rows WHERE {_n('avg_rating')} IS NOT NULL),
b AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 11)),
c AS (SELECT CAST(least(floor(10 * (x - lo) / (hi - lo)) + 1, 10) AS INTEGER) AS bin,
             count(*) AS n FROM v, b GROUP BY 1)
SELECT bins.bin, lo + (bins.bin - 1) * (hi - lo) / 10 AS bin_lo,
       lo + bins.bin * (hi - lo) / 10 AS bin_hi, coalesce(c.n, 0) AS count
FROM bins CROSS JOIN b LEFT JOIN c ON bins.bin = c.bin
"""

CORRELATION_ROWS_SQL = f"""
SELECT row_id, avg_rating, total_reviews_count, price_level_num, is_claimed,
       is_veg_friendly, is_gluten_free
FROM ({_RAW_ENCODED_SQL})
WHERE avg_rating IS NOT NULL AND total_reviews_count IS NOT NULL
"""

FEATURE_CORRELATIONS_SQL = f"""
WITH c AS ({CORRELATION_ROWS_SQL}),
l AS (
  SELECT row_id, 'avg_rating' AS name, CAST(avg_rating AS DOUBLE) AS v FROM c UNION ALL
  SELECT row_id, 'total_reviews_count', CAST(total_reviews_count AS DOUBLE) FROM c UNION ALL
  SELECT row_id, 'price_level_num', CAST(price_level_num AS DOUBLE) FROM c UNION ALL
  SELECT row_id, 'is_claimed', CAST(is_claimed AS DOUBLE) FROM c UNION ALL
  SELECT row_id, 'is_veg_friendly', CAST(is_veg_friendly AS DOUBLE) FROM c UNION ALL
  SELECT row_id, 'is_gluten_free', CAST(is_gluten_free AS DOUBLE) FROM c)
SELECT a.name AS col_a, b.name AS col_b,
       CASE WHEN a.name = b.name THEN
              CASE WHEN stddev_samp(a.v) > 0 THEN 1.0 END
            ELSE covar_samp(a.v, b.v) / nullif(stddev_samp(a.v) * stddev_samp(b.v), 0) END AS corr
FROM l a JOIN l b ON a.row_id = b.row_id
GROUP BY a.name, b.name
"""

PRICE_LEVEL_BOXES_SQL = f"""
WITH v AS (SELECT price_level AS g, avg_rating AS x FROM ({_RAW_ENCODED_SQL})
           WHERE price_level IS NOT NULL AND avg_rating IS NOT NULL),
q AS (SELECT g, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS med,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY g)
SELECT q.g AS price_level, q.n, q.q1, q.med AS median, q.q3,
       least(min(CASE WHEN v.x >= q.q1 - 1.5 * (q.q3 - q.q1) THEN v.x END), q.q1) AS whisker_lo,
       greatest(max(CASE WHEN v.x <= q.q3 + 1.5 * (q.q3 - q.q1) THEN v.x END), q.q3) AS whisker_hi,
       count(*) FILTER (WHERE v.x < q.q1 - 1.5 * (q.q3 - q.q1) OR v.x > q.q3 + 1.5 * (q.q3 - q.q1))
         AS n_outliers
FROM v JOIN q ON v.g = q.g
GROUP BY q.g, q.n, q.q1, q.med, q.q3
"""

PRICE_LEVEL_OUTLIERS_SQL = f"""
WITH e AS ({_RAW_ENCODED_SQL}),
b AS ({PRICE_LEVEL_BOXES_SQL})
SELECT e.row_id, e.price_level, e.avg_rating
FROM e JOIN b ON e.price_level = b.price_level
WHERE e.avg_rating < b.whisker_lo OR e.avg_rating > b.whisker_hi
"""
