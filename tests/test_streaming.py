"""Streaming jobs on small invented deliveries: restarts, late rows and corrections."""

import datetime as dt
import os

from pyspark.sql import functions as F
from cohortforge.streaming import jobs as streams


def _land(spark, rows, schema, folder, n):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{n:05d}"))


class _State:
    def __init__(self):
        self.exists, self.get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def test_alert_state_keeps_only_readings_that_can_matter():
    import pandas as pd

    state = _State()
    # Ten years of weekly low readings for one invented patient.
    days = pd.date_range("2010-01-01", "2019-12-31", freq="7D")
    out = list(streams._alert_update(("1",), iter([pd.DataFrame({"EMPI": "1", "Date": days})]), state))
    assert out[0].alert_date[0] == pd.Timestamp("2010-02-05")
    assert len(state.get[0]) <= 6 and state.get[1] == len(days)
    # A late, older reading moves both dates earlier.
    late = pd.DataFrame({"EMPI": ["1"], "Date": [pd.Timestamp("2009-12-20")]})
    out = list(streams._alert_update(("1",), iter([late]), state))
    assert (out[0].first_low[0], out[0].alert_date[0]) == (pd.Timestamp("2009-12-20"),
                                                           pd.Timestamp("2010-01-22"))
    assert out[0].low_readings[0] == len(days) + 1


def _counting(spark):
    """A counter and a function that passes a text on and counts every call."""
    calls = spark.sparkContext.accumulator(0)

    def count(text):
        calls.add(1)
        return text
    return calls, F.udf(count).asNondeterministic()
