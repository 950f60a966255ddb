from logframe.sources.files import read_raw_log_files
from logframe.sources import reports


def test_raw_files_positions(spark, scratch):
    # made-up log files for the test, one with CRLF endings and non-ASCII text
    files = {"a.txt": ["[2023-01-01 00:00:00] INFO: α", "", "second"], "b.txt": ["x\r", "y ☃\r"]}
    for name, lines in files.items():
        with open(f"{scratch}/{name}", "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for line in lines))
    got = sorted((r.file_name, r.position, r.text) for r in read_raw_log_files(spark, scratch).collect())
    assert got == [("a.txt", 1, "[2023-01-01 00:00:00] INFO: α"), ("a.txt", 2, ""), ("a.txt", 3, "second"), ("b.txt", 1, "x"), ("b.txt", 2, "y ☃")]


def test_report_round_trip(spark, scratch):
    df = spark.createDataFrame([('say "hi", ok', 1.5), (" padded ", None)], "ANALYSIS STRING, VALUE DOUBLE")
    reports.write_report(df, scratch + "/r")
    back = reports.read_report(spark, scratch + "/r", "ANALYSIS STRING, VALUE DOUBLE")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
