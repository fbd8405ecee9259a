"""Jobs over the time order of clicks, against plain loops on made-up clicks with one address that holds many."""

import datetime
import os
import random

from clicksift.operators import history
from clicksift.plans import history_jobs
from clicksift.streaming.click_bursts import read_click_bursts, start_click_bursts

START = datetime.datetime(2026, 3, 28, 20)  # the clocks of many places change in the night that follows


def made_up_clicks(n=400, seed=1):
    rnd = random.Random(seed)
    at = lambda: START + datetime.timedelta(seconds=rnd.choice([rnd.randrange(40_000), 3600 * rnd.randrange(11)]), microseconds=rnd.choice([0, 0, 500_000]))
    return [(i, rnd.choice([7, 7, rnd.randrange(20)]), rnd.randrange(2), at()) for i in range(n)]


def frame(spark, rows):
    return spark.createDataFrame(rows, "app int, ip long, device int, click_time timestamp_ntz").repartition(3)


def test_gaps_equal_a_search_over_all_clicks(spark):
    rows = made_up_clicks()
    for range_seconds in (3600, 86_400):
        found = {r.app: r for r in history.click_gaps(frame(spark, rows), range_seconds=range_seconds).collect()}
        assert len(found) == len(rows)
        for i, ip, device, at in rows:
            others = [(t - at).total_seconds() for j, p, d, t in rows if (p, d) == (ip, device) and j != i]
            assert found[i].seconds_since_previous == min((-s for s in others if s <= 0), default=None)
            assert found[i].seconds_to_next == min((s for s in others if s >= 0), default=None)


def test_rolling_counts_equal_a_count_over_all_clicks(spark):
    rows = made_up_clicks(seed=2)
    found = {r.app: r.clicks_before for r in history.rolling_click_counts(frame(spark, rows)).collect()}
    assert found == {i: sum(p == ip and 0 < (at - t).total_seconds() <= 3600 for _, p, _, t in rows) for i, ip, _, at in rows}


def test_rolling_counts_shuffle_each_click_once(spark):
    plan = history.rolling_click_counts(frame(spark, made_up_clicks(seed=2)))._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" in plan and "Join" not in plan


def runs_by_loop(rows, pause=600):
    out, last = [], {}
    for at, ip in sorted((at, ip) for _, ip, _, at in rows):
        if ip in last and (at - last[ip][2]).total_seconds() <= pause:
            last[ip][2:] = [at, last[ip][3] + 1]
        else:
            last[ip] = [ip, at, at, 1]
            out.append(last[ip])
    return sorted(map(tuple, out))


def test_runs_do_not_depend_on_how_clicks_are_split(spark):
    rows = made_up_clicks(seed=3)
    runs = lambda part: history.click_runs(frame(spark, part), range_seconds=7200)
    assert sorted(map(tuple, runs(rows).collect())) == runs_by_loop(rows)
    joined = history.merge_runs(runs(rows[::3]).union(runs(rows[1::3])).union(runs(rows[2::3])))
    assert sorted(map(tuple, joined.collect())) == runs_by_loop(rows)


def test_late_and_repeated_clicks_correct_earlier_bursts(spark, scratch):
    rows = made_up_clicks(n=90, seed=4)
    clicks, out, state = (os.path.join(scratch, name) for name in ("ingested/clicks", "bursts", "state"))
    for number, part in enumerate((rows[30:60], rows[:45], rows[45:])):  # half of the second part has been there before
        batch = frame(spark, part).selectExpr("ip", "app", "device", "1 AS os", "1 AS channel", "click_time")
        batch.write.parquet(f"{clicks}/batch={number}")
        start_click_bursts(spark, os.path.dirname(clicks), out, state).awaitTermination()
    assert sorted(map(tuple, read_click_bursts(spark, out).collect())) == [r for r in runs_by_loop(rows) if r[3] > 1]


def test_rates_leave_out_the_rows_own_fold(spark, small_dir, scratch):
    rows = history_jobs.out_of_fold_rates(spark, small_dir, f"{scratch}/rates").collect()
    for code in ("app", "channel"):
        counts = {}
        for r in rows:
            held = counts.setdefault(r[code], {}).setdefault(r.fold, [0, 0])
            held[0] += 1
            held[1] += r.is_attributed
        for r in rows:
            n, positive = (sum(c[k] for fold, c in counts[r[code]].items() if fold != r.fold) for k in (0, 1))
            assert r[f"{code}_rate"] == (positive / n if n else None)
        written = {r.value: r.rate for r in spark.read.parquet(f"{scratch}/rates").where(f"feature = '{code}'").collect()}
        assert written == {value: sum(c[1] for c in folds.values()) / sum(c[0] for c in folds.values()) for value, folds in counts.items()}
    assert {r.fold for r in rows} == set(range(5))
