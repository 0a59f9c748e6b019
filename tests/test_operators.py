import random
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import rows
from tests.support.compare import assert_same_rows, get_physical_plan
from wickwork.functions.clock import HOUR, MINUTE, with_ceiling, with_floor
from wickwork.functions.numbers import is_above
from wickwork.operators import checks, chunks
from wickwork.operators.components import connected_components
from wickwork.operators.joins import join_lookup
from wickwork.operators.ranking import with_rank
from wickwork.operators.smoothing import compute_decayed_sums


@pytest.fixture
def series(spark):
    """Three days of readings, including a null key, null values and empty chunks."""
    rng = random.Random(3)
    readings = [
        (key, rows.at(minute), rng.choice([None, None, rng.random()]))
        for key, count in (("busy", 900), ("rare", 3), (None, 40))
        for minute in rng.sample(range(3 * rows.MINUTES_PER_DAY), count)
    ]
    return spark.createDataFrame(
        readings, "key string, time timestamp_ntz, value double"
    )


@pytest.mark.parametrize("include_current", [True, False])
def test_running_aggregates_match_unchunked_window(series, include_current):
    aggregates = {
        "total": chunks.running_sum("value"),
        "peak": chunks.running_max("value"),
        "latest": chunks.running_last("value"),
    }
    window = Window.partitionBy("key").orderBy("time")
    window = window.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    builtin_aggs = [F.sum("value"), F.max("value"), F.last("value", ignorenulls=True)]
    assert_same_rows(
        chunks.running(
            series, ["key"], "time", aggregates, include_current=include_current
        ),
        series.withColumns(
            {name: agg.over(window) for name, agg in zip(aggregates, builtin_aggs)}
        ),
    )


def test_chunk_overlap_covers_full_window_frame(series):
    chunking = chunks.Chunking(
        ["key"], "time", length=HOUR, before=90 * MINUTE, after=7 * MINUTE
    )
    frame = (
        "RANGE BETWEEN INTERVAL 90 MINUTES PRECEDING AND INTERVAL 7 MINUTES FOLLOWING"
    )

    def with_total(df, partition_keys):
        total_expr = f"sum(value) OVER (PARTITION BY {partition_keys} ORDER BY time {frame}) AS total"
        return df.selectExpr("*", total_expr)

    chunked_df = chunking.own_rows(
        with_total(chunking.spread(series), "key, chunk_start")
    )
    assert_same_rows(chunked_df.drop("chunk_start"), with_total(series, "key"))


def test_run_spans_days_and_ends_at_missing_minute(spark):
    minutes = [(rows.at(minute),) for minute in range(100, 4000) if minute != 3500]
    ticks_df = spark.createDataFrame(minutes, "tick timestamp_ntz")
    runs_df = chunks.with_run_start(ticks_df, [], "tick", lambda previous: F.lit(True))
    run_lengths = dict(runs_df.groupBy("run_start").count().collect())
    assert run_lengths == {rows.at(100): 3400, rows.at(3501): 499}


@pytest.mark.parametrize("decay", [0.01, 13 / 14])
def test_decayed_sums_match_recurrence_across_blocks(spark, decay):
    rng = random.Random(5)
    terms = [0.0 if 2000 < step < 2130 else rng.random() for step in range(5000)]
    steps_df = spark.createDataFrame(list(enumerate(terms)), "step long, value double")
    sums = (
        compute_decayed_sums(steps_df, [], "step", ["value"], decay)
        .orderBy("step")
        .collect()
    )
    expected = list(accumulate(terms, lambda acc, x: decay * acc + x))
    assert [row.value for row in sums] == pytest.approx(expected, rel=1e-10, abs=0)


def test_floor_and_ceiling_ignore_dst_gap(spark):
    base_minute = rows.MINUTES_PER_DAY + 150
    timestamps = [(rows.at(base_minute, seconds),) for seconds in (0, 1e-6, 59.999999)]
    floored_df = with_floor(
        spark.createDataFrame(timestamps, "t timestamp_ntz"), "down", "t", MINUTE
    )
    minute = rows.at(base_minute)
    next_minute = rows.at(base_minute + 1)
    assert rows.values(with_ceiling(floored_df, "up", "t", MINUTE), "down", "up") == [
        (minute, minute),
        (minute, next_minute),
        (minute, next_minute),
    ]


def test_is_above_is_false_for_rounding_error_and_null(spark):
    pairs = [("0.1D + 0.2D", 0.3), ("NULL", 1), ("70.001D", 70)]
    assert spark.range(1).select([is_above(*pair) for pair in pairs]).first() == (
        0,
        0,
        1,
    )


@pytest.mark.parametrize(
    "limit, join", [(10**6, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(spark, limit, join):
    facts_df = spark.range(900).selectExpr("IF(id % 3 = 0, 0, id % 50) AS key", "id")
    lookup_df = spark.range(40).selectExpr("id AS key", "string(id) AS name")
    joined_df = join_lookup(facts_df, lookup_df, ["key"], limit)
    assert join in get_physical_plan(joined_df)
    assert_same_rows(joined_df, facts_df.join(lookup_df, "key", "left"))


def test_ranks_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ranked_df = with_rank(session.range(500).repartition(3), [F.desc("id")])
    assert rows.values(ranked_df, "id", "rank_no") == [(n, 500 - n) for n in range(500)]


def test_long_chain_and_star_form_two_connected_components(spark):
    chain = random.Random(7).sample(range(120), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (7000, 7000),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "node int, other int")
    )
    expected = dict.fromkeys(range(1, 120), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )
    assert dict(components_df.collect()) == expected


def test_checks_count_failures_per_rule_and_nulls_fail_only_not_null(spark):
    models = {
        "child": spark.createDataFrame(
            [(v,) for v in (1, 1, 1, 2, -3, -3, None, None)], "v int"
        ),
        "parent": spark.createDataFrame([(1,), (1,), (9,), (None,)], "id int"),
        "empty": spark.createDataFrame([], "v int"),
    }
    rules = [
        checks.NOT_NULL,
        checks.UNIQUE,
        checks.expression("> 1"),
        checks.accepted_values("1", "-3"),
        checks.relationships("parent", "id"),
    ]
    results_df = checks.run_checks(
        models, checks.build_checks(child={"v": rules}, empty={"v": rules})
    )
    failures = {
        (row.model, row.check_name): row.failures for row in results_df.collect()
    }
    assert [failures["child", rule.name] for rule in rules] == [2, 2, 5, 1, 3]
    assert [failures["empty", rule.name] for rule in rules] == [0] * 5


@pytest.mark.parametrize(("keys", "repeated"), [("abc", 0), ("aaabbc", 2)])
def test_unique_check_is_exact_despite_hash_collisions(
    spark, monkeypatch, keys, repeated
):
    monkeypatch.setattr(checks, "_digest", lambda value: "7L")
    df = spark.createDataFrame([(key,) for key in [*keys, None, None]], "id string")
    table_checks = checks.build_checks(table={"id": [checks.UNIQUE, checks.NOT_NULL]})
    results_df = checks.run_checks({"table": df}, table_checks)
    assert [row.failures for row in results_df.collect()] == [repeated, 2]


def test_unique_check_compares_only_hashes_when_keys_are_distinct(spark, monkeypatch):
    def record_plan_and_collect(result_df):
        plans.append(get_physical_plan(result_df))
        return original_collect(result_df)

    df = spark.range(100).selectExpr("md5(string(id)) AS id")
    plans, original_collect = [], type(df).collect
    monkeypatch.setattr(type(df), "collect", record_plan_and_collect)
    table_checks = checks.build_checks(table={"id": [checks.UNIQUE]})
    assert checks.count_failures({"table": df}, table_checks, {"table": "NULL"}) == {}
    assert len(plans) == 1 and "value, null, digest, xxhash64(" in plans[0]
