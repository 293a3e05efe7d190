"""Message decoding and the stream jobs' final results against SQL statements."""

from __future__ import annotations

import pytest

from support import assert_same_rows, data_dir
from ratelake.plans import messages as M
from ratelake.plans import streams as S

CASES = [
    (M.decoded_messages, M.DECODED_MESSAGES_SQL),
    (S.subscribed_records, S.SUBSCRIBED_RECORDS_SQL),
    (S.audit_feed, S.AUDIT_FEED_SQL),
    (S.niche_stream, S.NICHE_STREAM_SQL),
    (S.niche_csv_export, S.NICHE_CSV_EXPORT_SQL),
    (S.streamed_country_counts, S.STREAMED_COUNTRY_COUNTS_SQL),
    (S.stream_consumer, S.STREAMED_COUNTRY_COUNTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, scale, query, sql):
    sf = data_dir(scale)
    assert_same_rows(query(spark, sf), sql, sf)
