"""Command line: the four jobs of a log pipeline over paths.

    python -m logframe structure  RAW_GLOB STRUCTURED_DIR
    python -m logframe summarize  STRUCTURED_DIR REPORT_DIR [--sql FILE]
    python -m logframe count-words STRUCTURED_DIR REPORT_DIR [--lexicon PARQUET] [--stop-words PARQUET] [--drop]
    python -m logframe keywords   STRUCTURED_DIR REPORT_DIR [--lexicon PARQUET] [--stop-words PARQUET]

``structure`` turns raw ``[timestamp] level: message`` text files into the
structured Parquet table; ``summarize`` writes the labelled summary report
(or the result of the SQL in ``--sql`` over the view ``structured_logs``);
``count-words`` writes word frequencies, most frequent first; ``keywords``
writes the key phrases of every message. Without a lexicon or a stop-word table
the library's own English lists are used. Reports are CSV with a header. The
same module runs under ``spark-submit``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from logframe.functions.english import default_word_lists
from logframe.operators import keyphrases, structure, summary, words
from logframe.plans.archive import run_sql
from logframe.plans.common import prepare
from logframe.sources import files, reports, tables
from logframe.sources.schemas import LEXICON, STOP_WORDS


def _word_lists(spark, args):
    """The given word lists; the library's own where none is given."""
    lexicon, stops = default_word_lists(spark)
    if args.lexicon:
        lexicon = spark.read.schema(LEXICON).parquet(args.lexicon)
    if args.stop_words:
        stops = spark.read.schema(STOP_WORDS).parquet(args.stop_words)
    return lexicon, stops


def run(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="logframe", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("structure", help="raw text files to the structured Parquet table")
    p.add_argument("raw")
    p.add_argument("out")
    p = sub.add_parser("summarize", help="labelled summary report (or caller SQL) as CSV")
    p.add_argument("structured")
    p.add_argument("out")
    p.add_argument("--sql", help="file with SQL over the view structured_logs")
    helps = {"count-words": "word frequencies, most frequent first, as CSV", "keywords": "key phrases of every message as CSV"}
    for name in ("count-words", "keywords"):
        p = sub.add_parser(name, help=helps[name])
        p.add_argument("structured")
        p.add_argument("out")
        p.add_argument("--lexicon", help="Parquet table (form, lemma)")
        p.add_argument("--stop-words", help="Parquet table (word, lang)")
        if name == "count-words":
            p.add_argument("--drop", action="store_true", help="discard tokens holding # = _ / @ . instead of splitting them")
    args = parser.parse_args(argv)

    spark = prepare(SparkSession.builder.appName(f"logframe-{args.command}").getOrCreate())
    if args.command == "structure":
        raw = files.read_raw_logs(spark, args.raw)
        tables.write_structured_logs(structure.structure_logs(raw), args.out)
    elif args.command == "summarize":
        logs = tables.read_structured_logs(spark, args.structured)
        if args.sql:
            sql = " ".join(r.value for r in spark.read.text(args.sql, wholetext=True).collect())
            reports.write_report(run_sql(logs, sql), args.out)
        else:
            reports.write_report(summary.summary_report(logs), args.out)
    elif args.command == "count-words":
        lexicon, stops = _word_lists(spark, args)
        msgs = tables.read_structured_logs(spark, args.structured, ["log_message"])
        counts = words.word_counts(msgs, lexicon, stops, on_separator="drop" if args.drop else "split")
        reports.write_report(counts.orderBy(F.desc("count"), "word"), args.out)
    else:
        lexicon, stops = _word_lists(spark, args)
        msgs = tables.read_structured_logs(spark, args.structured, ["log_message"])
        reports.write_report(keyphrases.keyword_report(msgs, lexicon, stops), args.out)


if __name__ == "__main__":
    run()
