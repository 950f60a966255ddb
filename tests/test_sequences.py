import random

from pyspark.sql import functions as F

from logframe.operators import sequences as seq


def _rows(seed=3):
    rnd = random.Random(seed)
    rows = []
    for key in range(4):
        # one key gets most rows, as a hot file would
        n = 200 if key == 0 else rnd.randint(0, 15)
        lines = sorted(rnd.sample(range(1, 1000), n))
        for ln in lines:
            rows.append((key, ln, rnd.choice([None, rnd.randint(0, 50)])))
    return rows


def test_previous_row_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k INT, n INT, v INT")
    # tiny buckets so that most predecessors lie in an earlier bucket
    got = seq.previous_row(df, ["k"], ["n"], ["v", "n"], F.floor(F.col("n") / 7)).collect()
    got = {(r.k, r.n): (r.prev_v, r.prev_n) for r in got}
    expected = {}
    for key in {r[0] for r in rows}:
        seq_rows = sorted([r for r in rows if r[0] == key], key=lambda r: r[1])
        prev = (None, None)
        for r in seq_rows:
            expected[(key, r[1])] = prev
            prev = (r[2], r[1])
    assert got == expected


def test_last_seen_fills_forward_across_buckets(spark):
    rows = _rows(5)
    df = spark.createDataFrame(rows, "k INT, n INT, v INT")
    got = {(r.k, r.n): r.last_v for r in seq.last_seen(df, ["k"], ["n"], "v", F.floor(F.col("n") / 5), "last_v").collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        last = None
        for r in sorted([r for r in rows if r[0] == key], key=lambda r: r[1]):
            if r[2] is not None:
                last = r[2]
            expected[(key, r[1])] = last
    assert got == expected
