import pytest

from logframe.operators import text as tt
from logframe.operators import words

TEXTS = [
    (0, "Disk write failed. Retrying disk writes..."),
    (1, "Lost node_id=7 at /api/jobs"),
    (2, 'Voucher "WINTER15" mailed to ann@mail.test.'),
    (3, "Café re-opened (99%)"),
    (4, "#42 10.0.0.7"),
    (5, ""),
    (6, None),
]
SPLIT = {
    0: [["disk", "write", "failed"], ["retrying", "disk", "writes"]],
    1: [["lost", "node", "id", "at", "api", "jobs"]],
    2: [["voucher", "winter", "mailed", "to", "ann", "mail", "test"]],
    3: [["café", "reopened"]],
}
DROP = {0: SPLIT[0], 1: [["lost", "at"]], 2: [["voucher", "winter", "mailed", "to"]], 3: SPLIT[3]}
LEXICON = [("failed", "fail"), ("retrying", "retry"), ("writes", "write"), ("lost", "lose"), ("jobs", "job"), ("mailed", "mail")]
STOPS = [("at", "en"), ("to", "en")]


@pytest.fixture()
def texts(spark):
    return spark.createDataFrame(TEXTS, "id INT, text STRING")


def _grouped(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r.id, r.sentence_idx, r.token_idx)):
        sents = out.setdefault(r.id, {})
        sents.setdefault(r.sentence_idx, []).append(r.token)
    return {k: [v[i] for i in sorted(v)] for k, v in out.items()}


@pytest.mark.parametrize("mode,expected", [("split", SPLIT), ("drop", DROP)])
def test_tokens_after_normalizing(spark, texts, mode, expected):
    sentences = tt.split_sentences(texts, "text", ["id"])
    toks = tt.normalize_tokens(tt.tokenize(sentences, ["id"], on_separator=mode))
    assert _grouped(toks.collect()) == expected


def test_raw_tokens_keep_case_and_order(spark):
    df = spark.createDataFrame([(1, "Lost node_id=7 at /api/jobs")], "id INT, text STRING")
    toks = tt.tokenize(tt.split_sentences(df, "text", ["id"]), ["id"]).orderBy("token_idx").collect()
    assert [t.token for t in toks] == ["Lost", "node", "id", "7", "at", "api", "jobs"]
    assert [t.token_idx for t in toks] == list(range(7))


def test_sentences_trimmed_and_dots_inside_tokens_kept(spark):
    df = spark.createDataFrame([(1, "  Host 10.0.0.7 down!  Retry v1.2 now?\nDone.\r\n")], "id INT, text STRING")
    rows = tt.split_sentences(df, "text", ["id"]).orderBy("sentence_idx").collect()
    assert [r.sentence for r in rows] == ["Host 10.0.0.7 down!", "Retry v1.2 now?", "Done."]


def test_word_counts_with_word_lists(spark, texts):
    lexicon = spark.createDataFrame(LEXICON, "form STRING, lemma STRING")
    stops = spark.createDataFrame(STOPS, "word STRING, lang STRING")
    counts = {r.word: r["count"] for r in words.word_counts(texts, lexicon, stops, text_col="text").collect()}
    assert counts.pop("disk") == 2 and counts.pop("mail") == 2 and counts.pop("write") == 2
    assert len(counts) == 13 and set(counts.values()) == {1}


def test_lexicon_rules(spark):
    # a repeated form keeps the smallest lemma; forms are trimmed and lowercased; NULL lemmas are ignored
    lexicon = spark.createDataFrame([(" Ran ", "run"), ("ran", "Race"), ("ran", None), ("gone", None)], "form STRING, lemma STRING")
    toks = spark.createDataFrame([(1, 0, 0, "ran"), (1, 0, 1, "gone"), (1, 0, 2, "x")], "id INT, sentence_idx INT, token_idx INT, token STRING")
    out = {r.token_idx: r.token for r in tt.lemmatize(toks, lexicon).collect()}
    assert out == {0: "race", 1: "gone", 2: "x"}


def test_stop_words_ignore_case_and_language(spark):
    stops = spark.createDataFrame([(" The", None), ("DER", "de")], "word STRING, lang STRING")
    toks = spark.createDataFrame([(1, 0, 0, "the"), (1, 0, 1, "der"), (1, 0, 2, "cat")], "id INT, sentence_idx INT, token_idx INT, token STRING")
    assert [r.token for r in tt.remove_stop_words(toks, stops).collect()] == ["cat"]


def test_repeated_rows_count_again(spark):
    df = spark.createDataFrame([(0, "alpha beta"), (1, "alpha beta")], "id INT, text STRING")
    empty_lex = spark.createDataFrame([], "form STRING, lemma STRING")
    empty_stop = spark.createDataFrame([], "word STRING, lang STRING")
    counts = {r.word: r["count"] for r in words.word_counts(df, empty_lex, empty_stop, text_col="text").collect()}
    assert counts == {"alpha": 2, "beta": 2}


def test_cleaning_chain_has_no_shuffle(spark, texts):
    lexicon = spark.createDataFrame(LEXICON, "form STRING, lemma STRING")
    stops = spark.createDataFrame(STOPS, "word STRING, lang STRING")
    plan = tt.clean_tokens(texts, "text", ["id"], lexicon, stops)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Python" not in plan
