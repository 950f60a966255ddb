"""Personal data in text: rule-based spans, and further ones picked by boosted trees.

E-mail addresses, IP addresses, payment card and phone numbers that follow
their rules are always found. High-recall generators propose further,
overlapping spans (spelled-out addresses, numbers in loose notation). Boosted
trees learn from rule-based spans, rewritten so that the rules miss them, how such
data looks and in what context it stands, and a threshold calibrated on documents
kept out of training decides which proposals to add. Every
step is a Spark SQL expression or DataFrame operation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logframe.sources.tables import materialize

KINDS = ("email", "ip", "card", "phone")

# A run of characters is tried from its first one, or from the end of the last
# match, and never given back, so long runs take linear time.
_LOCAL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
RULES = {
    "email": _LOCAL + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PROPOSALS = {
    "email": _LOCAL + r" ?(?:@|[(\[]at[)\]]) ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]++)*+",
    "number": r"(?<![0-9])[+(]?[0-9](?:[ ().-]{0,2}[0-9]){6,}+",
}
_CUES = r"(?i)(?:tel|phone|call|fax|mobile|card|visa|mail|contact|write|host|server|ip)\W*$"
#: Characters before a span that count as its context.
CONTEXT = 16

TREES, DEPTH = 8, 3
#: The share of rewritten spans among selected proposals that the threshold must keep.
PRECISION = 0.98

FEATURES = ("digits", "groups", "plus", "dots", "dashes", "spaces", "brackets", "at", "before_kind", "after_kind", "cue")


def located(text: Column, pattern: str) -> Column:
    """The matches of a pattern with start and end in characters, and the text around each."""
    none = F.array().cast("array<struct<start: int, end: int, value: string, before: string, after: string>>")
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    def add(done: Column, i: Column) -> Column:
        start = done["at"] + F.length(F.get(gaps, i))
        value = F.get(values, i)
        span = F.struct(
            start.alias("start"),
            (start + F.length(value)).alias("end"),
            value.alias("value"),
            F.right(F.get(gaps, i), F.lit(CONTEXT)).alias("before"),
            F.left(F.get(gaps, i + 1), F.lit(1)).alias("after"),
        )
        return F.struct((start + F.length(value)).alias("at"), F.concat(done["found"], F.array(span)).alias("found"))

    first = F.struct(F.lit(0).alias("at"), none.alias("found"))
    places = F.aggregate(F.sequence(F.lit(0), F.size(values) - 1), first, add, lambda done: done["found"])
    return F.when(F.size(values) > 0, places).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    n = F.length(_digits(value))
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return n.between(12, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return n.between(9, 15)
    return F.lit(True)


def _spans_of(text: Column, number: int, kind: str) -> Column:
    found = F.filter(located(text, RULES[kind]), lambda s: _valid(kind, s["value"]))
    return F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(number).alias("kind"), s["end"].alias("end")))


def rule_spans(text: Column) -> Column:
    """Array of the rule-based spans: start, number of the kind, and end."""
    return F.array_sort(F.concat(*[_spans_of(text, number, kind) for number, kind in enumerate(KINDS)]))


def _side(character: Column) -> Column:
    """0 for white space or the text's edge, 1 for a letter or digit, 2 for a sign."""
    return F.when(character.rlike(r"^\s*$"), 0).when(character.rlike(r"[\p{L}\p{N}]"), 1).otherwise(2)


def _count(value: Column, characters: str) -> Column:
    return F.length(value) - F.length(F.translate(value, characters, ""))


def _described(kind: str, s: Column) -> Column:
    """A proposed span with its likely kind and its features."""
    value = s["value"]
    digits = F.length(_digits(value))
    card = (digits > 15) | _valid("card", value)
    number = F.when(_count(value, ".") == 3, 1).when(card, 2).otherwise(3)
    features = {
        "digits": F.least(digits, F.lit(20)),
        "groups": F.least(F.size(F.split(value, "[^0-9]+")), F.lit(8)),
        "plus": value.startswith("+"),
        "dots": F.least(_count(value, "."), F.lit(4)),
        "dashes": F.least(_count(value, "-"), F.lit(4)),
        "spaces": F.least(_count(value, " "), F.lit(4)),
        "brackets": F.least(_count(value, "()[]"), F.lit(4)),
        "at": value.contains("@"),
        "before_kind": _side(F.right(s["before"], F.lit(1))),
        "after_kind": _side(s["after"]),
        "cue": s["before"].rlike(_CUES),
    }
    guess = F.lit(0) if kind == "email" else number
    return F.struct(s["start"].alias("start"), guess.cast("int").alias("kind"), s["end"].alias("end"), *[features[f].cast("int").cast("double").alias(f) for f in FEATURES])


def _describe(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda s: _described(kind, s))


def proposals(text: Column) -> Column:
    """Array of proposed spans with the features of their format and context."""
    return F.concat(*[_describe(located(text, pattern), kind) for kind, pattern in PROPOSALS.items()])


def _overlaps(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def _rewritten(kind: str, value: Column) -> Column:
    """Array of a rule-based span's text in notations that the rules miss."""
    if kind == "email":
        return F.array(F.replace(value, F.lit("@"), F.lit("(at)")))
    if kind == "card":
        return F.array(F.concat_ws(" ", value, value), F.repeat(_digits(value), 2))
    return F.array(F.substr(value, F.lit(2)))


def _made_examples(text: Column) -> Column:
    """Proposals for rewritten rule-based spans, each in the context of the original."""

    def examples(kind: str, s: Column) -> Column:
        return F.transform(_rewritten(kind, s["value"]), lambda v: F.struct(F.length(s["before"]).alias("at"), F.concat(s["before"], v, s["after"]).alias("text")))

    def proposed(kind: str) -> Column:
        valid = F.filter(located(text, RULES[kind]), lambda s: _valid(kind, s["value"]))
        generator = "email" if kind == "email" else "number"
        made = F.flatten(F.transform(valid, lambda s: examples(kind, s)))
        return F.flatten(F.transform(made, lambda m: F.filter(_describe(located(m["text"], PROPOSALS[generator]), generator), lambda p: p["end"] > m["at"])))

    return F.concat(*map(proposed, ("email", "card", "phone")))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _cards_in(run: Column, start: Column) -> Column:
    """The valid cards in a run of digits too long for one, from left to right.

    A card ends where a group of digits does, or where another card follows.
    """
    none = F.array().cast("array<struct<start: int, kind: int, end: int>>")

    def step(done: Column, _: Column) -> Column:
        return _with(F.substr(run, done["at"] + 1), lambda rest: _with(card_at(rest), lambda card: moved(done, rest, card)))

    def card_at(rest: Column) -> Column:
        sizes = F.array(*map(F.lit, (16, 15, 14, 13, 19, 18, 17, 12)))
        heads = F.transform(sizes, lambda n: F.regexp_substr(rest, F.concat(F.lit("^(?:[0-9][ ().-]*){"), n - 1, F.lit("}[0-9]"))))
        return F.coalesce(F.length(F.get(F.filter(heads, lambda h: _valid("card", h) & ends(F.substr(rest, F.length(h) + 1))), F.lit(0))), F.lit(0))

    def ends(after: Column) -> Column:
        return ~after.rlike("^[0-9]") | _valid("card", after)

    def moved(done: Column, rest: Column, size: Column) -> Column:
        skipped = F.length(F.regexp_extract(rest, "^(?:[0-9]+|[^0-9]+)", 0))
        span = F.struct((start + done["at"]).alias("start"), F.lit(2).alias("kind"), (start + done["at"] + size).alias("end"))
        found = F.when(size > 0, F.concat(done["found"], F.array(span))).otherwise(done["found"])
        return F.struct((done["at"] + F.when(size > 0, size).otherwise(skipped)).alias("at"), found.alias("found"))

    groups = F.sequence(F.lit(1), 2 * F.size(F.split(run, "[^0-9]+")) + F.floor(F.length(run) / 12).cast("int"))
    return F.aggregate(groups, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda done: done["found"])


def _added(text: Column, s: Column) -> Column:
    """The spans to add for a selected proposal: itself, or the valid cards in a long run of digits."""
    whole = F.array(F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return F.when(s["kind"] == 2, _cards_in(F.substr(text, s["start"] + 1, s["end"] - s["start"]), s["start"])).otherwise(whole)


def _tree_score(node, span: Column) -> Column:
    """A fitted regression tree as a nested CASE over a span's features."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    goes_left = span[FEATURES[split.featureIndex()]] <= float(split.threshold())
    return F.when(goes_left, _tree_score(node.leftChild(), span)).otherwise(_tree_score(node.rightChild(), span))


class SpanModel:
    """Boosted trees over span features, with the score from which a span is selected."""

    def __init__(self, trees: list, threshold: float):
        self.trees, self.threshold = trees, threshold

    def selects(self, span: Column) -> Column:
        score = sum((_tree_score(root, span) * weight for root, weight in self.trees), F.lit(0.0))
        return score >= self.threshold


def train(docs: DataFrame) -> SpanModel | None:
    """Fit on all documents; None where no proposal, or only one label, is found.

    Rule-based spans rewritten so that the rules miss them are the positive
    examples, proposals that overlap no rule-based span the negative ones.
    Equal feature rows are counted first, so the trees see one weighted row for
    each. A fifth of the documents is kept out to calibrate the threshold.
    """
    texts = docs.where(F.col("text").isNotNull()).select("text", (F.pmod(F.xxhash64("text", F.lit(1)), F.lit(5)) == 0).alias("held"))
    text = F.col("text")
    made = texts.select("held", F.lit(1.0).alias("label"), F.explode(_made_examples(text)).alias("span"))
    found = texts.select("held", rule_spans(text).alias("known"), F.explode(proposals(text)).alias("span"))
    others = found.where(~F.exists("known", lambda k: _overlaps(k, F.col("span")))).select("held", F.lit(0.0).alias("label"), "span")
    examples = made.union(others).select("held", "label", *[F.col(f"span.{f}").alias(f) for f in FEATURES])
    every = materialize(examples.groupBy("held", "label", *FEATURES).count().coalesce(1), "spans")
    rows, kept_out = every.where("NOT held"), every.where("held")
    if rows.select("label").distinct().count() < 2:
        return None
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, weightCol="count", seed=1, maxBins=32).fit(vectors)
    trees = [(tree._call_java("rootNode"), float(weight)) for tree, weight in zip(model.trees, model.treeWeights, strict=True)]
    unlimited = SpanModel(trees, 0.0)
    row = F.struct(*FEATURES)
    score = sum((_tree_score(root, row) * weight for root, weight in unlimited.trees), F.lit(0.0))
    scored = kept_out.groupBy(F.round(score, 6).alias("score")).agg(F.sum("count").alias("n"), F.sum(F.col("label") * F.col("count")).alias("right"))
    right = selected = 0
    threshold = float("inf")
    for r in scored.orderBy(F.desc("score")).collect():
        right, selected = right + r["right"], selected + r["n"]
        if right >= PRECISION * selected:
            threshold = r["score"] - 1e-6
    return SpanModel(trees, threshold)


def personal_data(docs: DataFrame, text_column: str = "text", rules_column: str = "rule_spans", spans_column: str = "spans") -> DataFrame:
    """``docs`` with two array columns: the rule-based spans, and those with selected proposals added.

    Spans are structs of start, kind (a position in ``KINDS``) and end, in
    characters with the end exclusive, sorted by start and kind. A proposal is
    added only where it overlaps no rule-based span, and a long run of digits as
    the valid cards in it. Null and empty texts have
    none. The whole text is searched; columns that have the names of the new
    ones are replaced, others stay as they are.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    model = train(docs.select(F.col(text_column).alias("text")))
    found = docs.withColumns({rules_column: rule_spans(text), spans_column: proposals(text)})
    known = F.col(rules_column)
    if model is None:
        return found.withColumn(spans_column, known)
    chosen = F.filter(spans_column, lambda s: ~F.exists(known, lambda k: _overlaps(k, s)) & model.selects(s))
    added = F.flatten(F.transform(chosen, lambda s: _added(text, s)))
    return found.withColumn(spans_column, F.array_sort(F.array_union(known, added)))
