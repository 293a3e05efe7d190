"""Command-line entry: run one job against explicit paths.

    python -m ratelake etl --listings <table> --root <folder> [--commits <table>]
    python -m ratelake etl --csv <folder> --root <folder>
    python -m ratelake backfill --listings <table> --root <folder> [--commits <table>]
    python -m ratelake consume --root <folder> (--topic-path <folder> | --kafka <servers>) [--follow]
    python -m ratelake train --lake <folder> [--commit-log <folder>]
    python -m ratelake explore --listings <table>

`--root` holds the job's state: commit log, lake, dead-letter store, stage, a
folder topic (unless `--kafka` is given) and stream checkpoints. It must be on
storage every executor can reach. The session comes from `spark-submit` or the
environment; only the outputs' summaries are printed.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import DataFrame, SparkSession

from ratelake.plans import explore as explore_plans
from ratelake.plans import incremental as I
from ratelake.plans import models
from ratelake.plans.audits import scan_committed
from ratelake.plans.landing_etl import landing_etl
from ratelake.sources import lake as lake_io
from ratelake.sources.landing_csv import landing_files
from ratelake.sources.topic import FolderTopic, KafkaTopic
from ratelake.streaming import consumer


def _topic(args) -> FolderTopic | KafkaTopic:
    if getattr(args, "kafka", None):
        return KafkaTopic(args.kafka)
    path = getattr(args, "topic_path", None) or f"{args.root}/topic"
    return FolderTopic(path)


def _log(spark: SparkSession, args) -> I.CommitLog:
    history = spark.read.parquet(args.commits) if getattr(args, "commits", None) else None
    return I.CommitLog(spark, f"{args.root}/commit_log", history)


def print_table(rows: DataFrame) -> None:
    """Print a summary with all its rows."""
    rows.show(max(1, rows.count()), truncate=False)


def run_etl(spark: SparkSession, args) -> None:
    cap = None if args.publish_cap < 0 else args.publish_cap
    if args.csv:
        etl = landing_etl(landing_files(spark, args.csv), args.root, _topic(args), cap)
    else:
        rows = spark.read.parquet(args.listings)
        etl = I.IncrementalEtl(
            rows, _log(spark, args), I.EtlPaths.under(args.root), _topic(args), cap
        )
    result = etl.run()
    plan = result.plan
    if not plan.has_data:
        print(f"no new rows at offset {plan.start_row}")
        return
    print(f"batch {plan.batch_id}: rows {plan.start_row}..{plan.end_row - 1} ({plan.n_rows} lines)")
    print(f"published {result.published.sent}, left out by the cap {result.published.left_out}")
    print_table(lake_io.lake_partition_counts(result.batch_rows).orderBy("country"))


def run_backfill(spark: SparkSession, args) -> None:
    rows = I.backfill_lake(spark.read.parquet(args.listings), _log(spark, args), I.EtlPaths.under(args.root))
    print_table(rows.groupBy("batch_id").count().orderBy("batch_id"))


def run_consume(spark: SparkSession, args) -> None:
    trigger = consumer.Trigger(available_now=not args.follow, interval=args.interval)
    paths = consumer.ConsumerPaths.under(args.root)
    consumer.run_consumer(spark, _topic(args), paths, trigger, args.max_per_trigger)
    print_table(consumer.read_counts(spark, paths.counts).orderBy("country"))


def run_train(spark: SparkSession, args) -> None:
    if args.commit_log:
        curated = scan_committed(spark, args.lake, I.CommitLog(spark, args.commit_log))
    else:
        curated = lake_io.scan_lake(spark, args.lake)
    prep = models.prepare_split(curated)
    for name, fit in (("linear", models.fit_linear), ("forest", models.fit_forest)):
        model = fit(prep.train)
        n, rmse, r2 = models.metrics(models.predictions(model, prep.test))
        print(f"{name}: train {prep.n_train}, test {n}, rmse {rmse}, r2 {r2}")
        if name == "linear":
            weights = list(model.coefficients)
        else:
            weights = models.forest_importance_pct(model)
        for feature, w in zip(prep.features, weights):
            print(f"  {feature}: {w:.6f}")
    prep.release()


def run_explore(spark: SparkSession, args) -> None:
    print_table(explore_plans.report(spark.read.parquet(args.listings)))


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="ratelake", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)
    etl = sub.add_parser("etl", help="process the rows after the committed offset, then commit")
    source = etl.add_mutually_exclusive_group(required=True)
    source.add_argument("--listings", help="listing_rows Parquet table")
    source.add_argument("--csv", help="folder of CSV exports; each run takes the new files")
    etl.add_argument("--root", required=True, help="shared folder for log, lake, stage, topic")
    etl.add_argument("--commits", help="earlier commit log (ingest_commits table), read only")
    etl.add_argument("--kafka", help="bootstrap servers; publish to Kafka instead of the folder topic")
    etl.add_argument("--publish-cap", type=int, default=-1, help="send at most so many rows; -1, the default, sends all")
    etl.set_defaults(run=run_etl)
    back = sub.add_parser("backfill", help="rebuild the lake from every committed increment")
    back.add_argument("--listings", required=True, help="listing_rows Parquet table")
    back.add_argument("--root", required=True, help="shared folder for the rebuilt lake")
    back.add_argument("--commits", help="commit log (ingest_commits table), read only")
    back.set_defaults(run=run_backfill)
    cons = sub.add_parser("consume", help="audit feed, niche CSV export and country counts")
    cons.add_argument("--root", required=True, help="shared folder for sinks and checkpoints")
    cons.add_argument("--topic-path", help="folder topic to read")
    cons.add_argument("--kafka", help="bootstrap servers of the topic's broker")
    cons.add_argument("--follow", action="store_true", help="keep running until a query stops")
    cons.add_argument("--interval", default="10 seconds")
    cons.add_argument("--max-per-trigger", type=int)
    cons.set_defaults(run=run_consume)
    train = sub.add_parser("train", help="fit and compare the rating models on the lake")
    train.add_argument("--lake", required=True)
    train.add_argument("--commit-log", help="read only batches committed in this log")
    train.set_defaults(run=run_train)
    expl = sub.add_parser("explore", help="profile the raw listing source")
    expl.add_argument("--listings", required=True, help="path of a listing_rows Parquet table")
    expl.set_defaults(run=run_explore)
    return p


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(levelname)s %(name)s: %(message)s")
    spark = SparkSession.builder.appName(f"ratelake-{args.command}").getOrCreate()
    args.run(spark, args)


if __name__ == "__main__":
    main(sys.argv[1:])
