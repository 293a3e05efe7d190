import pytest

from ratelake.plans.streams import STORED_MESSAGES_SQL, stored_messages
from ratelake.schemas import TOPIC_RECORD_SCHEMA
from ratelake.sources.topic import FolderTopic
from ratelake.streaming import message_store
from ratelake.streaming.consumer import decoded_stream, start_console
from support import assert_same_rows, data_dir

# Made-up messages: (key, value) with copies far apart and bodies that are no objects.
GOOD = [(None, b'{"country":"Spain","avg_rating":4.5}'), (b"k", b'{"country":"Spain","avg_rating":4.5}'),
        (b"", b'{"country":"Spain","avg_rating":4.5}'), (None, b'{"avg_rating":4.5,"country":"Spain"}'),
        (None, b'{"country":""}'), (None, b"{}"), (None, b'{"other":1}')]
BAD = [(None, None), (None, b""), (b"k", None), (None, b"{oops"), (None, b"[1]"), (None, b"null"),
       (None, b'{"country":"It')]


def add_segment(spark, path, messages, first):
    rows = [(k, v, "curated_restaurants", 0, first + i, None, 0) for i, (k, v) in enumerate(messages)]
    spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(path)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_store_equals_sql(spark, name):
    assert_same_rows(stored_messages(spark, data_dir(name)), STORED_MESSAGES_SQL, data_dir(name))


def test_each_message_is_stored_once_across_batches_and_restarts(spark, tmp_path):
    path, root = str(tmp_path / "topic"), str(tmp_path / "store")
    for first, messages in enumerate([GOOD + BAD, GOOD[:2] + BAD[:3]]):
        add_segment(spark, path, messages, 100 * first)
    message_store.run_message_store(spark, FolderTopic(path), root, max_per_trigger=1)
    add_segment(spark, path, GOOD[::-1] + BAD, 1000)
    add_segment(spark, path, [(None, b'{"country":"Italy"}')] + GOOD, 2000)
    message_store.run_message_store(spark, FolderTopic(path), root, max_per_trigger=1)

    stored = message_store.read_messages(spark, root)
    countries = [r.country for r in stored.collect()]
    assert sorted(countries, key=str) == ["", "Italy", None, None, "Spain", "Spain", "Spain", "Spain"]
    bad = message_store.read_bad_messages(spark, root).collect()
    as_bytes = lambda x: None if x is None else bytes(x)
    assert sorted(((as_bytes(r.key), as_bytes(r.value)) for r in bad), key=str) == sorted(BAD, key=str)
    italy = stored.where("country = 'Italy'")
    assert len(italy.inputFiles()) >= 1 and italy.count() == 1


def test_a_batch_that_runs_again_replaces_its_own_output(spark, tmp_path):
    path, root = str(tmp_path / "topic"), str(tmp_path / "store")
    add_segment(spark, path, GOOD, 0)
    message_store.run_message_store(spark, FolderTopic(path), root)
    n = message_store.read_messages(spark, root).count()
    # The stream's state as after a crash between the writes and the batch's commit.
    commit = tmp_path / "store" / "checkpoint" / "commits" / "0"
    commit.rename(tmp_path / "commit-of-batch-0")
    (commit.parent / ".0.crc").rename(tmp_path / "crc-of-batch-0")
    message_store.run_message_store(spark, FolderTopic(path), root)
    assert message_store.read_messages(spark, root).count() == n == len(GOOD)


def test_unfinished_batches_are_not_read(spark, tmp_path):
    path, root = str(tmp_path / "topic"), str(tmp_path / "store")
    assert message_store.read_messages(spark, root).count() == 0
    add_segment(spark, path, GOOD, 0)
    message_store.run_message_store(spark, FolderTopic(path), root)
    whole = spark.read.parquet(f"{root}/messages/batch=0/country=Spain")
    whole.write.parquet(f"{root}/messages/batch=1/country=Spain")  # no marker in batch=1 itself
    assert message_store.read_messages(spark, root).count() == len(GOOD)


def test_the_feed_can_be_watched_on_the_console(spark, tmp_path):
    path, root = str(tmp_path / "topic"), str(tmp_path / "store")
    add_segment(spark, path, GOOD, 0)
    feed = start_console(decoded_stream(spark, FolderTopic(path)), str(tmp_path / "checkpoint"))
    feed.awaitTermination()
    assert "ConsoleTable" in feed.lastProgress["sink"]["description"]
    assert feed.lastProgress["numInputRows"] == len(GOOD)
    message_store.run_message_store(spark, FolderTopic(path), root, console=True)
    assert message_store.read_messages(spark, root).count() == len(GOOD)
