from marquee.llm.blocks import bucketed


def test_bucketed_rows_join_without_a_shuffle_and_leave_no_table(spark, capsys):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left, right = (bucketed(spark.range(n).selectExpr("id", "id * 2 as twice"), "id", "some_blocks") for n in (100, 60))
        joined = left.join(right, "id")
        joined.explain()
        assert "Join" in (plan := capsys.readouterr().out) and "Exchange" not in plan
        assert joined.count() == 60
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("some_blocks")]
