"""Lasting changes of a service's error rate."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logframe.functions import parsing
from logframe.operators.analytics import with_host

#: Costs closer than this count as equal.
EQUAL = 1e-9


def _information(errors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Minus twice the log-likelihood of periods with one error rate each."""
    total = errors + others
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = [np.where(x > 0, x * np.log(x / total), 0.0) for x in (errors, others)]
    return -2 * (parts[0] + parts[1])


def steady_periods(errors: np.ndarray, entries: np.ndarray, shortest: int = 7) -> list[int]:
    """The first day of each period in the cheapest division of a daily history.

    A period costs its information plus 3 ln(days) for being there. Each day
    keeps the best division of the days before it, so the best one of all is
    found without trying every division. Of equal costs, fewer periods win,
    then the one whose second period begins earliest, and so on.
    """
    days = len(entries)
    if days < 2 * shortest:
        return [0]
    e, n = (np.append(0.0, np.cumsum(x)) for x in (errors, entries))
    price = 3 * np.log(days)
    cost = np.full(days + 1, np.inf)
    cost[0] = 0.0
    begins: list[list[int]] = [[] for _ in range(days + 1)]
    for end in range(shortest, days + 1):
        start = np.arange(0, end - shortest + 1)
        whole = cost[start] + price + _information(e[end] - e[start], (n[end] - n[start]) - (e[end] - e[start]))
        cost[end] = whole.min()
        near = np.flatnonzero(whole <= cost[end] + EQUAL * max(1.0, abs(cost[end])))
        begins[end] = min(([*begins[s], int(s)] for s in near), key=lambda b: (len(b), b))
    return begins[days]


def error_rate_shifts(lines: DataFrame, files: DataFrame, hosts: DataFrame, shortest: int = 7) -> DataFrame:
    """``(service, period_start, period_end, entries, errors, error_rate, rate_change)``:
    each service's history cut into periods of steady error rate.

    Days without lines don't count as days, and a period has ``shortest`` of
    them at least, unless the whole history is shorter. Lines are first counted
    by service and day, so a service's history is as long as the calendar,
    however many lines it has.
    """
    timed = lines.where("log_timestamp is not null").select("file_id", "log_level", F.to_date("log_timestamp").alias("day"))
    daily = with_host(timed, files, hosts, host_cols=("service",)).groupBy("service", "day").agg(
        F.count("*").alias("entries"), F.count_if(parsing.is_error_class("log_level")).alias("errors")
    )

    def periods(history: pd.DataFrame) -> pd.DataFrame:
        history = history.sort_values("day", ignore_index=True)
        starts = steady_periods(history["errors"].to_numpy(float), history["entries"].to_numpy(float), shortest)
        number = np.searchsorted(starts, np.arange(len(history)), "right")
        found = history.groupby(number).agg(period_start=("day", "first"), period_end=("day", "last"), entries=("entries", "sum"), errors=("errors", "sum"))
        rate = found["errors"] / found["entries"]
        return found.assign(service=history["service"].iloc[0], error_rate=rate, rate_change=rate.diff())

    schema = "service string, period_start date, period_end date, entries bigint, errors bigint, error_rate double, rate_change double"
    found = daily.groupBy("service").applyInPandas(periods, schema)
    # pandas marks the missing change of a first period as not a number.
    return found.withColumn("rate_change", F.when(~F.isnan("rate_change"), F.col("rate_change")))
