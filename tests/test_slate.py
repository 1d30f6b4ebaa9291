import datetime as dt

import numpy as np
import pytest

from marquee.operators.kernels import exact_quantiles
from marquee.sources.tables import SCHEMAS


def at(day, hour=0):
    return dt.datetime(2026, 1, day, hour)


def request_rows(spark, rows):
    """Made-up scoring requests; fields that a row does not name are null."""
    names = SCHEMAS["score_requests"].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS["score_requests"])


@pytest.fixture(scope="module")
def log(spark):
    """Made-up requests and predictions: a film scored over two days, a rejected one, and an unknown request."""
    reqs = request_rows(spark, [
        {"request_id": 1, "title": "Moon", "release_date": "2027-05-01", "received_at": at(1), "budget": 5.0},
        {"request_id": 1, "title": "Moon", "release_date": "2027-05-01", "received_at": at(1), "budget": 5.0},
        {"request_id": 2, "title": "MOON", "release_date": "2027", "received_at": at(1, 5), "budget": -1.0},
        {"request_id": 3, "title": " ", "received_at": at(2)},
        {"request_id": 4, "title": "Sun", "received_at": at(2)},
    ])
    predictions = spark.createDataFrame(
        [(1, at(1, 1), "a", 0.9, 0.5), (1, at(1, 2), "a", 0.1, 0.5), (2, at(3), "b", 0.7, 0.5), (3, at(3), "b", 0.7, 0.5), (9, at(3), "b", 0.7, 0.5)],
        SCHEMAS["predictions"])
    return reqs, predictions


def test_quantiles_equal_numpy(spark):
    rng = np.random.default_rng(3)
    rows = [(g, None if x > 2 else float(round(x, 1))) for g in ("a", None) for x in rng.normal(size=200)]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.0, 0.01, 0.5, 0.95, 1.0]
    for r in exact_quantiles(df, ["g"], "x", probs).collect():
        assert np.allclose(r.quantiles, np.quantile([x for g, x in rows if g == r.g and x is not None], probs))
    assert np.allclose(exact_quantiles(df, [], "x", probs).first()[0], np.quantile([x for _, x in rows if x is not None], probs))
