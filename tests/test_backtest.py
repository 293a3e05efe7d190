"""The monthly test of predictions for new listings, against fitting every month directly."""

import numpy as np
import pandas as pd
import pytest

from ratelake.plans import backtest as B
from ratelake.plans.curate import ENCODED_VALID_SQL
from support import data_dir, duck


def direct(folder):
    """Month -> figures, by building each month's training table row by row."""
    con = duck(folder)
    origin = "SELECT row_id, listing_ref, landed_at FROM listing_rows"
    rows = con.execute(f"SELECT * FROM ({ENCODED_VALID_SQL}) JOIN ({origin}) USING (row_id)").df()
    lines = con.execute("SELECT listing_ref, landed_at FROM listing_rows").df()
    for table in (rows, lines):
        table["month"] = pd.to_datetime(table["landed_at"], utc=True).dt.strftime("%Y-%m-01")
    rows["city"] = rows["city"].map(lambda c: "" if pd.isna(c) else f"={c}")
    first = lines.dropna(subset="listing_ref").groupby("listing_ref")["month"].min()
    found = {}
    for month in sorted(set(rows["month"])):
        past, new = rows[rows["month"] < month], rows[rows["month"] == month]
        new = new[(new["avg_rating"] > 0) & (new["listing_ref"].map(first) == month)]
        fitted = past[past["avg_rating"] > 0]
        if len(new) == 0 or len(fitted) < 2:
            continue
        cities = past.groupby("city")["avg_rating"].agg(["sum", "count"])

        def table(part, in_past):
            own = part["avg_rating"].to_numpy() * in_past
            s = part["city"].map(cities["sum"]).fillna(0).to_numpy() - own
            n = part["city"].map(cities["count"]).fillna(0).to_numpy() - in_past
            rest = (past["avg_rating"].sum() - own) / (len(past) - in_past)
            around = np.where(n > 0, s / np.maximum(n, 1), rest)
            return np.column_stack([np.ones(len(part)), part[B.KNOWN_FEATURES].to_numpy(float), around])

        x, y = table(fitted, 1), fitted["avg_rating"].to_numpy()
        weights, _, rank, _ = np.linalg.lstsq(x, y, rcond=None)
        rmse = np.sqrt(np.mean((new["avg_rating"] - table(new, 0) @ weights) ** 2))
        plain = np.sqrt(np.mean((new["avg_rating"] - y.mean()) ** 2))
        found[month] = len(fitted), len(new), rmse if rank == B.TERMS else None, plain
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_months_equal_direct_fits(spark, scale):
    folder = data_dir(scale)
    got = {str(r.month): r for r in B.new_listing_backtest(spark, folder).collect()}
    want = direct(folder)
    assert want and set(got) == set(want)
    for month, (n_train, n_new, rmse, plain) in want.items():
        row = got[month]
        assert (row.n_train, row.n_new, row.baseline_rmse) == (n_train, n_new, pytest.approx(plain))
        # With features that depend on each other any solution is right.
        assert rmse is None or row.rmse == pytest.approx(rmse, rel=1e-6)


def test_no_lines_no_months(spark):
    from ratelake.schemas import RAW_SCHEMA

    assert B.backtest(spark.createDataFrame([], RAW_SCHEMA)).count() == 0
