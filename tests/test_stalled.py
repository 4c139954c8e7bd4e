"""Alerts for stalled transactions, against plain Python.  All changes are made up."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from lakeledger.streaming.stalled import CHANGE, StalledTransactions

START = dt.datetime(2024, 1, 1)


def made_up_changes():
    draw = random.Random(5)
    rows = [(f"T{draw.randrange(12)}", START + dt.timedelta(days=draw.randrange(60)), f"f{draw.randrange(3)}",
             f"h{n}", draw.choice(["pendiente", "pendiente", "aprobado", "rechazado"])) for n in range(90)]
    # One that waits exactly the limit, one that a second change of the same time keeps pending.
    rows += [("limit", START, "f", "a", "pendiente"), ("limit", START + dt.timedelta(days=7), "f", "b", "aprobado"),
             ("tie", START, "f", "a", "pendiente"), ("tie", START + dt.timedelta(days=30), "f", "a", "aprobado"),
             ("tie", START + dt.timedelta(days=30), "f", "b", "pendiente")]
    return sorted(rows + rows[:5], key=lambda r: r[1])


def expected(rows, days=7):
    end, by_key, out = max(r[1] for r in rows), defaultdict(dict), set()
    for key, time, file, digest, status in rows:
        by_key[key][time] = max(by_key[key].get(time, ("", "", "")), (file, digest, status))
    for key, moments in by_key.items():
        since = None
        for time, (_, _, status) in [*sorted(moments.items()), (None, (None, None, None))]:
            if status == "pendiente":
                since = since or time
            elif since:
                if (time or end) - since > dt.timedelta(days=days):
                    out.add((key, since, since + dt.timedelta(days=days), time, status))
                since = None
    return out


@pytest.mark.parametrize("cuts", [[], [31, 47], [10, 11, 52, 80]])
def test_alerts_are_the_same_for_every_split(spark, tmp_path, cuts):
    rows = made_up_changes()
    watch = StalledTransactions(spark, str(tmp_path))
    for batch, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(rows)])):
        for _ in range(2):                                    # every batch is repeated
            watch.add(spark.createDataFrame(rows[a:b], CHANGE), batch)
    got = [tuple(r) for r in watch.report().collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows)


def test_an_alert_comes_before_the_settlement(spark, tmp_path):
    watch = StalledTransactions(spark, str(tmp_path))
    day = [START + dt.timedelta(days=n) for n in range(20)]
    watch.add(spark.createDataFrame([("A", day[0], "f", "h", "pendiente"), ("B", day[7], "f", "h", "aprobado")],
                                    CHANGE), 0)
    assert watch.report().count() == 0                        # the clock stands at the limit
    watch.add(spark.createDataFrame([("B", day[8], "f", "h", "aprobado")], CHANGE), 1)
    assert [tuple(r) for r in watch.report().collect()] == [("A", day[0], day[7], None, None)]
    watch.add(spark.createDataFrame([], CHANGE), 2)
    watch.add(spark.createDataFrame([("A", day[9], "f", "h", "rechazado")], CHANGE), 3)
    assert [tuple(r) for r in watch.report().collect()] == [("A", day[0], day[7], day[9], "rechazado")]
    with pytest.raises(ValueError):
        watch.add(spark.createDataFrame([("C", day[1], "f", "h", "aprobado")], CHANGE), 4)
