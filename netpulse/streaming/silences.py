"""Silent routers, found from keyed stream state.

The state of a router is the time of its last push and the few pushes that the
watermark hasn't reached yet.  A timer in event time wakes it when its silence has
lasted too long, so an incident opens without another push of that router, and no
earlier push is read again.  Pushes may come in any order within the watermark's
delay; older ones change nothing.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from netpulse.plans.incidents import UNREACHABLE_SECONDS

LATE = "10 minutes"
_STATE = "last long, open boolean, waiting array<long>"
_FOUND = "router_id long, started long, ended long"


def _watched(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    last, opened, waiting = state.get if state.exists else (None, False, [])
    waiting = sorted({*waiting, *(int(at) for batch in batches for at in batch["at"])})
    now, limit = 1000 * state.getCurrentWatermarkMs(), UNREACHABLE_SECONDS * 1_000_000
    found = []
    while waiting and waiting[0] <= now:
        at = waiting.pop(0)
        if last is not None and at <= last:
            continue
        if last is not None and at - last > limit:
            found.append((key[0], last, at))
        last, opened = at, False
    if last is not None and not opened and now - last > limit:
        found.append((key[0], last, None))
        opened = True
    state.update((last, opened, waiting))
    # Timers go off once the watermark is past them.
    wake = [waiting[0] // 1000 - 1] if waiting else []
    wake += [(last + limit) // 1000] if last is not None and not opened else []
    if wake:
        state.setTimeoutTimestamp(max(now // 1000 + 1, min(wake)))
    if found:
        yield pd.DataFrame(found, columns=["router_id", "started", "ended"]).astype("Int64")


def router_silences(pushes: DataFrame, late: str = LATE) -> DataFrame:
    """Silences (router_id, started_at, ended_at) of a stream of accepted pushes (router_id, time).

    One that goes on has no end; when it ends, it is given out again with the end.
    """
    found = (
        pushes.select("router_id", "time", F.unix_micros("time").alias("at"))
        .withWatermark("time", late)
        .groupBy("router_id")
        .applyInPandasWithState(_watched, _FOUND, _STATE, "append", GroupStateTimeout.EventTimeTimeout)
    )
    return found.select("router_id", F.timestamp_micros("started").alias("started_at"), F.timestamp_micros("ended").alias("ended_at"))


# As for line diffs, the function goes to Python workers by value, so executors
# need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
