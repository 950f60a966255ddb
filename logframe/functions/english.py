"""Word lists for jobs that are given none: English lemmas and stop words that suit logs.

Regular forms follow from their words by rule; only irregular ones are listed.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from logframe.sources.schemas import LEXICON, STOP_WORDS

#: Irregular form and lemma.
IRREGULAR = """
began begin, begun begin, broke break, broken break, built build, chose choose, chosen choose, caught catch,
came come, dealt deal, drew draw, drawn draw, fell fall, fallen fall, felt feel, found find, gave give, given give,
went go, gone go, grew grow, grown grow, held hold, kept keep, knew know, known know, left leave, lost lose,
made make, meant mean, met meet, paid pay, ran run, running run, saw see, seen see, sold sell, sent send,
shown show, shut shut, slept sleep, spent spend, stood stand, stuck stick, took take, taken take, told tell,
thought think, understood understand, wrote write, written write,
better good, best good, worse bad, worst bad, faster fast, fastest fast, higher high, highest high, larger large,
largest large, longer long, longest long, lower low, lowest low, older old, oldest old, shorter short, slower slow,
smaller small, children child, indices index, people person
"""

#: Verbs with regular forms, and those that double their last letter.
VERBS = """
accept access add allow analyze apply approve archive arrive assign attach attempt authenticate authorize block call
cancel change check clean clear click close collect complete compress configure confirm connect consume copy crash
create decline decode decrease delay delete deliver deny deploy detect disable disconnect discard download
dispatch enable encode encounter encrypt end enter evict exceed execute exhaust expect expire export extract fail fetch
fill finish flush generate handle happen ignore import increase index initialize insert install invalidate launch listen
load lock match merge migrate monitor move notify occur open order pass place poll process publish purchase queue rate
reach read receive recover redirect refuse register reject release reload remove rename render renew replace reply
report request require reset resize resolve respond restart restore resume retry return review rotate save scale scan
schedule search select serve ship sign skip start store submit subscribe succeed suspend sync terminate test timeout
trigger unlock update upgrade upload use validate verify view wait warn write
"""
DOUBLING = "abort admit begin commit drop get log map plan plug put run set shut ship skip stop submit swap trap trim"

#: Nouns whose plurals count under their singular.
NOUNS = """
account address alert application attempt batch byte cache certificate client cluster connection container cookie core
customer database day device directory disk document domain email endpoint entry error event exception field file folder
header host hour image instance invoice issue item job key limit line link log message metric minute module network node
object package packet page parameter partition password payment permission policy port product profile project query queue
record replica report request resource response result role row rule second segment server service session shard signal
snapshot socket stream table task thread ticket token topic transaction user value version volume warning worker
"""

#: Words without meaning in log statistics, besides the general English ones.
LOG_STOP_WORDS = "available consider different get may name new via without"


def _with_s(word: str) -> str:
    if word.endswith(("s", "x", "z", "ch", "sh")):
        return f"{word}es"
    return f"{word[:-1]}ies" if word.endswith("y") and word[-2] not in "aeiou" else f"{word}s"


def _verb_forms(verb: str, doubled: bool) -> tuple[str, str, str]:
    stem = verb + verb[-1] if doubled else verb.removesuffix("e") if not verb.endswith("ee") else verb
    past = f"{verb[:-1]}ied" if verb.endswith("y") and verb[-2] not in "aeiou" else f"{stem}ed"
    return _with_s(verb), past, f"{stem}ing"


def lemmas() -> dict[str, str]:
    """Each known inflected form with its dictionary form."""
    doubling = set(DOUBLING.split())
    forms = {_with_s(noun): noun for noun in NOUNS.split()}
    for verb in {*VERBS.split(), *doubling}:
        forms |= dict.fromkeys(_verb_forms(verb, verb in doubling), verb)
    return forms | dict(pair.split() for pair in IRREGULAR.replace("\n", " ").split(",") if pair.strip())


def default_word_lists(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """A lexicon ``(form, lemma)`` and stop words ``(word, lang)``."""
    letters = map(chr, range(ord("a"), ord("z") + 1))
    stops = [*StopWordsRemover.loadDefaultStopWords("english"), *LOG_STOP_WORDS.split(), *letters]
    return spark.createDataFrame([*lemmas().items()], LEXICON), spark.createDataFrame([(w, "en") for w in stops], STOP_WORDS)
