"""Plan shape checks: pruned scans, pushed filters, one parse, no costly joins."""

from streamtally.plans import alerts, routing


def final_plan(df):
    df.write.format("noop").mode("overwrite").save()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def test_changelog_plan(spark, sf001):
    plan = final_plan(alerts.alert_changelog(spark, sf001))
    assert plan.count("ArrowEvalPython") == 1
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "SortMergeJoin"):
        assert bad not in plan
    scan = alerts._messages(spark, sf001).where("topic = 'device-alerts'").select("partition", "offset", "value",
                                                                                  "append_time")
    explained = scan._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,device-alerts)]" in explained
    assert "create_time" not in explained and "key" not in explained.split("ReadSchema")[-1]


def test_time_formats_read_four_columns(spark, sf001):
    plan = final_plan(alerts.alert_time_formats(spark, sf001))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert schema == "struct<topic:string,partition:int,offset:bigint,append_time:timestamp>"
    assert "ArrowEvalPython" not in plan


def test_routing_is_map_only(spark, sf001):
    plan = final_plan(routing.deliveries(spark, sf001))
    assert "Exchange" not in plan and "Join" not in plan
    assert "ArrowEvalPython" not in plan


def test_snapshot_has_no_range_join(spark, sf001):
    plan = final_plan(alerts.alert_running_snapshot(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_snapshot_rows_are_not_shuffled(spark, sf001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the counts were a large table
    try:
        snapshot = alerts.alert_running_snapshot(spark, sf001)
        plan = final_plan(snapshot)
        assert "SortMergeJoin" not in plan
        assert snapshot.rdd.getNumPartitions() == 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
