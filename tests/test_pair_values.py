"""The month-end history of pair values, and hub notices from a stream that stops and restarts."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from sharedcare.operators.pairs import pair_versions
from sharedcare.plans import pair_history
from sharedcare.plans.common import inputs
from sharedcare.streaming import alerts


def test_month_ends_equal_a_replay_of_all_loads(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = pair_versions(inputs(spark, folder).pairs()).withColumn("at", F.unix_micros("loaded_at")).collect()
    low = lambda x: -(2**40) if x is None else x
    month = lambda at: (d := datetime.fromtimestamp(at / 1e6, timezone.utc)).year * 12 + d.month - 1
    order = sorted(rows, key=lambda r: (r["at"], low(r["patient_count"]), low(r["average_day_wait"])))
    last, want = month(order[-1]["at"]), {}
    for year in {r["pair_year"] for r in rows}:
        loads = [r for r in order if r["pair_year"] == year]
        held, i = {}, 0
        for m in range(month(loads[0]["at"]), last + 1):
            before = dict(held)
            while i < len(loads) and month(loads[i]["at"]) == m:
                held[loads[i]["from_npi"], loads[i]["to_npi"]] = (loads[i]["patient_count"], loads[i]["average_day_wait"])
                i += 1
            want[year, f"{m // 12}-{m % 12 + 1:02}-01"] = (len(held), sum(p or 0 for p, _ in held.values()), sum(held[k] != v for k, v in before.items()))
    found = {(r["pair_year"], str(r["month"])): tuple(r)[2:] for r in pair_history.pair_values_as_of(spark, folder).collect()}
    assert found == want


def test_a_hub_is_noticed_once_and_at_the_right_time(spark, tmp_path):
    start = datetime(2016, 1, 1)
    rows = [(f"s{i % 9}", ("hub ", "b", "s1")[i % 3], "11", "1", 2015 + i % 2, start + timedelta(hours=i)) for i in range(200)]
    rows += [(None, "hub", "11", "1", 2015, start), (" ", "hub", "11", "1", 2015, start), ("hub", "hub", "11", "1", 2015, start)]
    schema = "from_npi string, to_npi string, patient_count string, average_day_wait string, pair_year int, loaded_at timestamp"
    seen, want = defaultdict(dict), {}
    for sender, to, _, _, year, at in sorted(rows, key=lambda r: r[5]):
        to = to.strip()
        if sender and sender.strip() and sender != to:
            senders = seen[to, year]
            senders.setdefault(sender, at)
            if len(senders) == 3:
                want.setdefault((to, year), at)
    landing, target, progress = (str(tmp_path / x) for x in ("landing", "target", "progress"))
    counts = []
    for since, until in ((0, 4), (4, 14), (14, 15), (15, 200)):
        part = [r for r in rows if start + timedelta(hours=since) <= r[5] < start + timedelta(hours=until)]
        spark.createDataFrame(part, schema).write.mode("append").parquet(landing)
        alerts.start_hub_alerts(spark, landing, target, progress, senders=3).awaitTermination()
        counts.append(alerts.read_notices(spark, target).count())
    found = alerts.read_notices(spark, target).collect()
    assert len(found) == len(want) and {(r["npi"], r["pair_year"]): r["hub_at"] for r in found} == want
    assert counts == sorted(counts) and 0 < counts[1] < counts[-1]


def test_senders_that_wait_are_written_once_and_do_not_hide_new_ones(spark, tmp_path):
    start = datetime(2016, 1, 1)
    schema = "from_npi string, to_npi string, patient_count string, average_day_wait string, pair_year int, loaded_at timestamp"
    landing, target, progress = (str(tmp_path / x) for x in ("landing", "target", "progress"))
    # The second load begins with the three senders that are known, over and over.
    for hours, senders in ((0, ["a", "b", "c"]), (10, ["a", "b", "c"] * 3 + ["d", "e"])):
        rows = [(s, "hub", "11", "1", 2015, start + timedelta(hours=hours + i)) for i, s in enumerate(senders)]
        spark.createDataFrame(rows, schema).write.mode("append").parquet(landing)
        alerts.start_hub_alerts(spark, landing, target, progress, senders=4).awaitTermination()
    assert [tuple(r) for r in alerts.read_notices(spark, target).collect()] == [("hub", 2015, start + timedelta(hours=19))]
    assert sorted(os.listdir(f"{target}/senders")) == ["copy=0", "copy=1"]
