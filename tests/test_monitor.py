import numpy as np
import pytest

from ratelake.plans import monitor
from ratelake.plans.messages import decoded_sql
from ratelake.plans.models import linear_fit, trained_linear_model
from ratelake.schemas import FEATURE_COLUMNS
from ratelake.session import new_run_dir, read_table
from ratelake.sources.topic import FolderTopic
from support import data_dir, duck


def expected(spark, folder):
    """The daily figures by scoring the decoded messages directly."""
    fit = linear_fit(spark, folder).first()
    sql = decoded_sql("floor(epoch(timestamp) / 86400) AS day", "topic_messages")
    rows = duck(folder).execute(f"SELECT * FROM ({sql}) WHERE avg_rating > 0").df()
    rows = rows.dropna(subset=FEATURE_COLUMNS)
    rows["prediction"] = fit.intercept + rows[FEATURE_COLUMNS].to_numpy(float) @ np.array(fit.coefficients)
    result = {}
    for day, own in rows.groupby("day"):
        error = own["avg_rating"] - own["prediction"]
        figures = [len(own), own["avg_rating"].mean(), own["prediction"].mean(), (error**2).mean() ** 0.5]
        result[int(day)] = pytest.approx(figures)
    return result


def by_day(table):
    import datetime as dt

    return {(r.day - dt.date(1970, 1, 1)).days: list(r)[1:] for r in table.collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_figures_equal_a_direct_calculation(spark, scale):
    folder = data_dir(scale)
    assert by_day(monitor.daily_model_error(spark, folder)) == expected(spark, folder)


def test_restarts_and_micro_batches_do_not_matter(spark):
    folder, root = data_dir("sf0.001"), new_run_dir(spark, "monitor")
    messages = read_table(spark, folder, "topic_messages")
    trained_linear_model(spark, folder).save(f"{root}/model")
    topic = FolderTopic(f"{root}/topic")
    for part in range(4):
        messages.where(f"offset % 4 = {part}").coalesce(1).write.mode("append").parquet(topic.path)
        if part % 2:
            figures = monitor.monitor_model(spark, topic, f"{root}/model", root, max_per_trigger=1)
    assert by_day(figures) == expected(spark, folder)
