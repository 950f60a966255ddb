"""Removal of log entries that name people who asked for it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logframe.functions import masking
from logframe.functions.text import ASCII_SPACE
from logframe.operators.joins import bounded_broadcast

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def named_people(message) -> Column:
    """The people a message names, without repeats: ``user:<id>`` and ``email:<address>``."""
    text = F.col(message) if isinstance(message, str) else message
    users = F.transform(masking.named_users(text), lambda u: F.concat(F.lit("user:"), u))
    addresses = F.regexp_extract_all(text, F.lit(masking.EMAIL), F.lit(0))
    return F.array_distinct(F.concat(users, F.transform(addresses, lambda a: F.concat(F.lit("email:"), F.translate(a, UPPER, LOWER)))))


def requested_people(requests: DataFrame) -> DataFrame:
    """``(request_id, person)`` for each user id and address that a request gives."""
    user = F.concat(F.lit("user:"), F.col("user_id").cast("string"))
    address = F.translate(F.btrim("email", F.lit(ASCII_SPACE)), UPPER, LOWER)
    people = F.array(user, F.concat(F.lit("email:"), F.nullif(address, F.lit(""))))
    return requests.select("request_id", F.explode(people).alias("person")).where("person is not null")


def people_in_messages(archive: DataFrame, requests: DataFrame) -> DataFrame:
    """``(log_message, entries, request_ids)``: the distinct messages that name
    a requested person, how many entries hold each, and for whom it goes."""
    messages = archive.select("log_message").where(F.size(named_people("log_message")) > 0).groupBy("log_message").agg(F.count("*").alias("entries"))
    named = messages.select("log_message", "entries", F.explode(named_people("log_message")).alias("person"))
    matched = named.join(bounded_broadcast(requested_people(requests)), "person")
    return matched.groupBy("log_message", "entries").agg(F.collect_set("request_id").alias("request_ids"))


def without_people(archive: DataFrame, matched: DataFrame) -> DataFrame:
    """``archive`` without the messages in ``matched``; entries that name nobody
    pass by the join, and NULL messages stay."""
    names_someone = F.coalesce(F.size(named_people("log_message")) > 0, F.lit(False))
    kept = archive.where(names_someone).join(matched.select("log_message"), "log_message", "left_anti")
    return archive.where(~names_someone).unionByName(kept)


def erased_per_request(matched: DataFrame, requests: DataFrame) -> DataFrame:
    """``(request_id, entries)``: how many entries named the person of each request."""
    counts = matched.select(F.explode("request_ids").alias("request_id"), "entries").groupBy("request_id").agg(F.sum("entries").alias("entries"))
    return requests.select("request_id").distinct().join(counts, "request_id", "left").select("request_id", F.coalesce("entries", F.lit(0)).alias("entries"))
