"""Release positions stay exact when one date holds most rows."""

import datetime as dt

from marquee.operators.splits import release_positions


def test_positions_follow_date_then_key_with_a_hot_date(spark):
    # made-up rows: 300 of 340 films share one release date; keys are spread over several magnitudes
    hot = dt.date(2010, 1, 1)
    rows = [(k * 7 + 1, hot) for k in range(300)] + [(k * 1000 + 3, dt.date(2000 + k % 15, 1 + k % 12, 1)) for k in range(39)]
    rows.append((999_999_999, None))
    df = spark.createDataFrame(rows, "id long, release_date date")
    got = {r["id"]: r["position"] for r in release_positions(df).collect()}
    order = sorted(rows, key=lambda r: (r[1] is not None, r[1] or dt.date.min, r[0]))
    assert got == {r[0]: i for i, r in enumerate(order)}
