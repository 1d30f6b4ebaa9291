"""A file of older requests that arrives after a restart is stored, and retries are not."""

import os
import tempfile

from folders import data_dir
from marquee.sources.tables import read_table
from marquee.streaming import requests as streams


def test_late_files_are_kept_and_retries_dropped(spark):
    table = read_table(spark, data_dir("sf0.001"), "score_requests").dropDuplicates(["request_id"]).orderBy("received_at")
    rows = table.collect()
    late, recent = rows[: len(rows) // 2], rows[len(rows) // 2 :]
    source, out = tempfile.mkdtemp(prefix="late-", dir="/tmp"), tempfile.mkdtemp(prefix="late-", dir="/tmp")
    for part in (recent, late + recent[:20]):
        spark.createDataFrame(part, table.schema).coalesce(1).write.mode("append").parquet(source)
        accepted, rejected = streams.ingest(spark, source, out)
    stored = [r.request_id for d in (accepted, rejected) if os.path.exists(d) for r in spark.read.parquet(d).collect()]
    assert sorted(stored) == sorted(r.request_id for r in rows)
