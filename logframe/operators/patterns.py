"""Patterns among message templates: which fail together and which follow each other.

Both are mined by Spark ML's distributed algorithms (FP-growth and PrefixSpan)
over the template sets of host windows and the template sequences of user
sessions.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logframe.functions import masking, parsing
from logframe.operators.analytics import named_sessions
from logframe.operators.joins import bounded_broadcast
from logframe.sources.tables import materialize


def _least_share(least_share: float, rows: int) -> float:
    """The share that mining rounds up to the least count: ``least_share`` of
    ``rows``, and two at least."""
    least = max(2, math.ceil(least_share * rows - 1e-9))
    return min((least - 0.5) / max(rows, 1), 1.0)


def templates_failing_together(lines: DataFrame, files: DataFrame, minutes: int = 10, least_share: float = 0.001) -> DataFrame:
    """``(antecedent, consequent, windows, confidence, lift)``: rules from some
    error templates of a host to a further one within the same ``minutes``.

    A set of templates counts if ``least_share`` of all windows with an error
    hold it, and two at least. Each such set gives one rule for each of its
    templates as consequent; the others are the antecedent, in order.
    """
    errors = lines.where(F.col("log_timestamp").isNotNull() & parsing.is_error_class("log_level"))
    placed = errors.select("file_id", "log_timestamp", masking.template("log_message").alias("template")).join(bounded_broadcast(files.select("file_id", "host_id")), "file_id")
    sets = placed.groupBy("host_id", F.window("log_timestamp", f"{minutes} minutes")).agg(F.collect_set("template").alias("items"))
    windows = materialize(sets.select("items"), "error-windows")
    total = windows.count()
    share = _least_share(least_share, total)
    found = FPGrowth(itemsCol="items", minSupport=share).fit(windows).freqItemsets
    frequent = materialize(found.select(F.array_sort("items").alias("items"), "freq"), "frequent-templates")

    one_out = frequent.where(F.size("items") > 1).select(F.col("freq").alias("windows"), "items", F.explode("items").alias("consequent"))
    rules = one_out.select("windows", "consequent", F.array_remove("items", F.col("consequent")).alias("antecedent"))
    before = frequent.select(F.col("items").alias("antecedent"), F.col("freq").alias("of_antecedent"))
    single = frequent.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("of_consequent"))
    confidence = F.col("windows") / F.col("of_antecedent")
    joined = rules.join(before, "antecedent").join(single, "consequent")
    return joined.select("antecedent", "consequent", "windows", confidence.alias("confidence"), (confidence / (F.col("of_consequent") / F.lit(float(total or 1)))).alias("lift"))


def template_sequences(lines: DataFrame, max_gap_seconds: int = 1800, longest: int = 4, least_share: float = 0.01) -> DataFrame:
    """``(pattern, sessions, share)``: lists of two to ``longest`` templates that
    recur, in that order, in the sessions of users, with or without other lines
    between. A pattern counts if ``least_share`` of the sessions with at least
    two lines hold it, and two at least.
    """
    step = F.struct("log_timestamp", "file_id", "line_no", masking.template("log_message").alias("template"))
    sessions = named_sessions(lines, max_gap_seconds, "log_message").groupBy("user_id", "run_start").agg(F.array_sort(F.collect_list(step)).alias("steps"))
    sequences = materialize(sessions.where(F.size("steps") > 1).select(F.transform("steps", lambda s: F.array(s["template"])).alias("sequence")), "template-sequences")
    total = sequences.count()
    share = _least_share(least_share, total)
    found = PrefixSpan(minSupport=share, maxPatternLength=longest).findFrequentSequentialPatterns(sequences)
    patterns = found.where(F.size("sequence") > 1)
    return patterns.select(F.flatten("sequence").alias("pattern"), F.col("freq").alias("sessions"), (F.col("freq") / F.lit(float(total or 1))).alias("share"))
