"""Physical plan shape: one exchange for traffic totals, no Python in the flow codec."""

from flowtally.plans import documents as D, messages as M
from flowtally.schemas import MESSAGE_SCHEMA
from flowtally.sources.messages import without_copies


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_traffic_by_ip_has_one_shuffle(spark, sf_small):
    plan = _plan(D.traffic_by_ip(spark, sf_small))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_sum" in plan


def test_flow_codec_runs_in_the_jvm(spark, sf_small):
    for df in (M.flow_enrichment_backfill(spark, sf_small), M.enrich_flows(spark, sf_small)):
        plan = _plan(df)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
        assert df._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


def test_whole_records_lose_their_copies_without_a_shuffle_of_payloads(spark, scratch):
    rows = [("t", p, o, None, f'{{"host":"{p}-{o}"}}', None) for p in range(3) for o in range(50)]
    path = f"{scratch}/flow_messages.parquet"
    spark.createDataFrame(rows + rows[:7] + rows[:3], MESSAGE_SCHEMA).repartition(8).write.parquet(path)
    columns = ["topic", "kafka_partition", "msg_offset", "value"]
    stored = spark.read.parquet(path)
    kept = without_copies(stored, columns)
    expected = sorted((*r[:3], r[4]) for r in rows)
    assert sorted(tuple(r) for r in kept.collect()) == expected
    exchanges = [line for line in _plan(kept).splitlines() if "Exchange hashpartitioning" in line]
    assert not any("value" in line for line in exchanges)
    assert sorted(tuple(r) for r in without_copies(stored, columns, max_broadcast_rows=2).collect()) == expected


def test_enrichment_never_shuffles_flows_by_address(spark, sf_small):
    plan = _plan(M.enrich_flows(spark, sf_small))
    assert "SortMergeJoin" not in plan
    assert plan.count("BroadcastHashJoin") == 4


def test_every_report_parses_its_json_once(spark, sf_small):
    import inspect

    from flowtally.plans import analytics, capacity, documents, logs, people, trips

    modules = (documents, M, logs, people, trips, analytics, capacity)
    checked = 0
    for module in modules:
        for name, fn in vars(module).items():
            if (name.startswith("_") or name.endswith("_job") or not inspect.isfunction(fn)
                    or fn.__module__ != module.__name__
                    or list(inspect.signature(fn).parameters)[:2] != ["spark", "data_dir"]):
                continue
            df = fn(spark, sf_small)
            df.write.format("noop").mode("overwrite").save()
            plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
            assert plan.count("from_json") + plan.count("jsontostructs") <= 1, name
            checked += 1
    assert checked > 40
