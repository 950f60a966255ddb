"""Word reports with the library's own word lists."""

from logframe.functions.english import default_word_lists, lemmas
from logframe.operators import words
from logframe.plans import text_jobs

DROPPED = "the a to is for available consider different get may name new via without b z".split()
UNDER_LEMMA = {"found": "find", "left": "leave", "longer": "long", "rating": "rate", "failed": "fail", "orders": "order", "retried": "retry", "stopped": "stop", "agreed": "agreed", "queries": "query", "caches": "cache", "accesses": "access"}
UNCHANGED = "successfully data pending settings credentials automated id".split()


def test_forms_count_under_their_lemma(spark):
    text = " ".join([*DROPPED, *UNDER_LEMMA, *UNCHANGED]).upper()
    got = {r.word: r["count"] for r in words.word_counts(spark.createDataFrame([(text,)], "log_message string"), *default_word_lists(spark)).collect()}
    assert got == dict.fromkeys([*UNDER_LEMMA.values(), *UNCHANGED], 1)
    assert not {"successfully", "settings", "credentials"} & lemmas().keys()


def test_report_needs_no_word_tables(spark, data_dir):
    rows = text_jobs.word_report_default_lists(spark, f"{data_dir}/sf0.001").collect()
    assert rows == sorted(rows, key=lambda r: (-r["count"], r.word)) and len(rows) > 50
    assert not {r.word for r in rows} & {*DROPPED, "found", "left", "failed", "orders"}
