"""ratelake: restaurant-listing ETL, lake, message streams, profiling and rating models on Spark."""

__version__ = "0.1.0"
