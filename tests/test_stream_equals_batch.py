"""Scoring requests as a stream gives exactly the batch scores, retries and bad rows included."""

from folders import data_dir

from marquee.plans.pipelines import batch_score
from marquee.streaming.requests import stream_score


def test_stream_scores_equal_batch_scores(spark):
    root = data_dir("odd")
    cols = ["request_id", "probability", "hit", "threshold", "model_version"]
    batch = batch_score(spark, root).select(*cols)
    stream = stream_score(spark, root).select(*cols)
    assert batch.count() == stream.count() > 0
    assert batch.exceptAll(stream).count() == 0 and stream.exceptAll(batch).count() == 0
