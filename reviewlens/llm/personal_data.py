"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns with checks (digits, ranges, check digit) find what is certain. Loose patterns
propose further spans, which may overlap: addresses with ``(at)``, IPv6, cards with other marks
between their digits, phone numbers without a country code. Gradient-boosted trees score each
proposal by its format and the words around it, and those above their kind's threshold are added.

The trees learn from examples that are made from formats and sentences listed here, so the model
is the same for every corpus. They are turned into SQL expressions: texts are read once, and nothing
leaves the row of its document.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.session import store

KINDS = ("email", "ip", "card", "phone")
#: Characters looked at on each side of a proposed span, up to the next one.
CONTEXT = 40
#: Made-up examples that the trees learn from, and the share held out to set the thresholds.
EXAMPLES, HELD_OUT = 6000, 0.25
#: Share of held-out wrong spans of a kind that may pass its threshold.
PASSED = 0.005

# Possessive quantifiers and a start only at the edge of a run keep the time linear in a text's length.
_LOCAL = r"[A-Za-z0-9._%+-]"
EXACT = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_NAME, _AT, _DOT = r"[\p{L}\p{N}._%+-]", r" ?[\[({] ?(?:at|AT|@) ?[\])}] ?", r" ?[\[({] ?(?:dot|DOT|\.) ?[\])}] ?"
_PART = r"[\p{L}\p{N}-]++"
LOOSE = {
    "email": rf"(?<!{_NAME}){_NAME}{{1,64}}+(?:@|{_AT}| (?:at|AT) (?={_PART} (?:dot|DOT) )){_PART}(?:(?:\.|{_DOT}| (?:dot|DOT) ){_PART})++",
    "ip": r"(?<![0-9A-Za-z:])(?:(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])|[0-9]{1,3}(?:[\[(]\.[\])][0-9]{1,3}){3})",
    "card": r"(?<![0-9])[0-9](?:[ ./_\xA0-]{0,2}[0-9]){12,18}+(?![0-9])",
    "phone": r"(?<![0-9\p{L}])\(?(?:\+|00)?[0-9]{2,5}\)?(?:[ ./\xA0-]{1,2}\(?[0-9]{2,5}\)?){1,5}+(?![0-9])",
}
DIGITS = {"email": (0, 99), "ip": (1, 99), "card": (13, 19), "phone": (7, 15)}

#: Words in front of a span that speak for its kind, in four languages.
SIGNS = {
    "email": "mail|contact|write|reach|correo|courriel|schreib",
    "ip": r"\bip\b|address|server|host|client|login|adresse|servidor",
    "card": "card|visa|credit|debit|amex|karte|carte|tarjeta",
    "phone": "phone|tel|call|mobile|cell|fax|whatsapp|anruf|appel|llam|móvil",
}
#: Words in front of numbers that are no personal data.
OTHERS = r"order|invoice|version|isbn|item|\bref|serial|total|price|date|score|page|sha|token|uuid|part|bestell|rechnung|commande|factura|pedido"

# Formats of made-up examples: # is a digit, x a hexadecimal one, ~ the digit that makes the check sum right, ! the one after it.
RIGHT = {
    "email": ["ann.lee##(at)mail#.example.com", "bob## at mail dot example dot com", "jörg.weiß@mail#.example.com", "c_d [at] example [dot] org",
              "info{at}example.net", "maría##@correo.example.es", "jürgen#@example.com", "zoë@example.net"],
    "ip": ["20##:db8:0:x#::#x", "fe80::x#x#:xxff:fexx:x##x", "20##:0db8:85a3:0000:0000:8a2e:0370:7xxx", "1##[.]1##[.]#[.]1#", "10(.)#(.)##(.)1#"],
    "card": ["4###.####.####.###~", "5###/####/####/###~", "4###  ####  ####  ###~", "37##.######.####~", "4###_####_####_###~"],
    "phone": ["(5##) 555-####", "5##-555-####", "5##.555.####", "0## #### ####", "00## ## ### ## ##", "0### / ### ## ##", "(0##) ###-##-##", "06 ## ## ## ##"],
}
WRONG = {
    "email": ["look@this.and.that.###", "x@#.#.#", "rate@##.##", "a@b.##"],
    "ip": ["1#:3#:4#", "0#:1#:2#", "#:#:#", "xx:xx:xx:xx:xx:xx", "2:1:#"],
    "card": ["###############!", "#### #### #### ###!", "####.####.####.###!", "###-#-##-######-!", "20##-0#-1# 1#-2#-3#.##!", "#########.#######!", "#############!"],
    "phone": ["20##-0#-1#", "1#.0#.20##", "19##-20##", "##.###.###", "### ### ###", "#### #### #### ###", "##-####-##", "1#/1#/20##", "###.###.##", "20##/##/##", "#####-####"],
}
SENTENCES = {
    "signs": {"email": ["my mail is {}, thanks", "contact {} for details", "schreib an {} bitte"], "ip": ["login from ip {} failed", "the server {} is down", "adresse {}"],
              "card": ["paid with card {} today", "visa {} expires soon", "tarjeta {}"], "phone": ["call {} after six", "tel. {} or come by", "phone: {}", "mobile {}"]},
    "plain": ["we got {} in the end", "then {} and more", "{}", "so it was {}.", "it says {} there"],
    "others": ["order {} has shipped", "invoice {} is due", "version {} is out", "isbn {} in print", "total {} so far", "part {} is missing", "date {} at noon"],
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over a value that is worked out once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _sums_before(lengths: Column, block: int = 256) -> Column:
    """For each place of an array, the sum of all values before it, by way of sums of blocks."""
    total = lambda some: F.aggregate(some, F.lit(0), lambda a, b: a + b)
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(lengths) / block).cast("int")), lambda b: total(F.slice(lengths, b * block + 1, block)))
    return let(blocks, lambda each: let(
        F.transform(each, lambda _, b: total(F.slice(each, 1, b))), lambda before: F.transform(
            lengths, lambda _, i: before[F.floor(i / block).cast("int")] + total(F.slice(lengths, F.floor(i / block).cast("int") * block + 1, i % block)))))


def matches(text: Column, kind: str, pattern: str) -> Column:
    """Every match of a pattern: ``kind``, ``start`` and ``end`` in characters, ``said`` and what stands
    on its ``left`` and ``right``."""
    def placed(hits: Column) -> Column:
        return let(F.split(text, pattern, -1), lambda gaps: let(_sums_before(F.zip_with(
            gaps, hits, lambda gap, hit: F.char_length(gap) + F.coalesce(F.char_length(hit), F.lit(0)))), lambda before: F.transform(
                hits, lambda hit, i: let(before[i] + F.char_length(gaps[i]), lambda start: F.struct(
                    F.lit(kind).alias("kind"), start.alias("start"), (start + F.char_length(hit)).alias("end"), hit.alias("said"),
                    F.right(gaps[i], F.lit(CONTEXT)).alias("left"), F.left(gaps[i + 1], F.lit(CONTEXT)).alias("right"))))))

    none = F.array().cast("array<struct<kind:string,start:int,end:int,said:string,left:string,right:string>>")
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda hits: F.when(F.size(hits) > 0, placed(hits)).otherwise(none))


def _digits(said: Column) -> Column:
    return F.regexp_replace(said, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def exact_spans(text: Column) -> Column:
    """What the strict patterns find and their checks confirm."""
    def small(part: Column) -> Column:
        number = F.ltrim(part, F.lit("0"))
        return (F.char_length(number) <= 3) & (F.coalesce(number.try_cast("int"), F.lit(0)) <= 255)

    checks = {
        "email": lambda s: F.lit(True),
        "ip": lambda s: F.forall(F.split(s["said"], r"\."), small),
        "card": lambda s: let(_digits(s["said"]), lambda d: F.char_length(d).between(13, 19) & _luhn(d)),
        "phone": lambda s: F.char_length(_digits(s["said"])).between(9, 15),
    }
    return F.concat(*[F.filter(matches(text, kind, EXACT[kind]), checks[kind]) for kind in KINDS])


def proposed_spans(text: Column) -> Column:
    """What the loose patterns propose, if it has a likely number of digits."""
    def likely(low: int, high: int) -> Callable[[Column], Column]:
        return lambda s: F.char_length(_digits(s["said"])).between(low, high)

    return F.concat(*[F.filter(matches(text, kind, LOOSE[kind]), likely(*DIGITS[kind])) for kind in KINDS])


def features(span: Column) -> list[Column]:
    """Format and context of a span as numbers."""
    said, left, right = span["said"], F.lower(span["left"]), span["right"]
    groups = F.filter(F.split(said, "[^0-9]+"), lambda g: g != "")
    own = F.lit(False)
    for kind, words in SIGNS.items():
        own = F.when(span["kind"] == kind, left.rlike(words)).otherwise(own)
    marks = F.regexp_replace(said, r"[\p{L}0-9]", "")
    numbers = [
        F.array_position(F.array(*map(F.lit, KINDS)), span["kind"]), F.char_length(said), F.char_length(_digits(said)), F.size(groups),
        F.char_length(F.coalesce(F.get(groups, 0), F.lit(""))), F.char_length(F.coalesce(F.get(groups, F.size(groups) - 1), F.lit(""))),
        _luhn(F.concat(F.lit("0"), _digits(said))), said.rlike(r"^\(?(\+|0)"), said.rlike(r"[(\[{]"), F.size(F.array_distinct(F.split(marks, ""))),
        F.char_length(marks), said.rlike(r"(?<![0-9])(19|20)[0-9]{2}(?![0-9])"), said.rlike("[0-9A-Fa-f]{3,4}:|::"), said.rlike(r"[\p{L}]{2,}[^\p{L}]*$"),
        said.rlike(r"[^\x00-\x7F\xA0]"),
        own, left.rlike(OTHERS), left.rlike(r"[\p{L}\p{N}=\"'#$€/_]$") | right.rlike(r"^[\p{L}\p{N}/_%€$]"),
    ]
    return [number.cast("double") for number in numbers]


def _examples(spark: SparkSession) -> DataFrame:
    """``text, kind, label, held_out``: sentences around made-up spans, right and wrong ones."""
    rows = [(kind, 1.0, sentence.format(shape)) for kind in KINDS for shape in RIGHT[kind]
            for sentence in SENTENCES["signs"][kind] * 2 + SENTENCES["plain"]]
    rows += [(kind, 0.0, sentence.format(shape)) for kind in KINDS for shape in WRONG[kind] for sentence in SENTENCES["plain"] + SENTENCES["others"]]
    rows += [(kind, 0.0, sentence.format(shape)) for kind in ("card", "phone") for shape in RIGHT[kind] for sentence in SENTENCES["others"]]
    shapes = F.from_json(F.lit(json.dumps([{"kind": k, "label": v, "shape": t} for k, v, t in rows])), "array<struct<kind:string,label:double,shape:string>>")
    drawn = lambda n, *seed: F.pmod(F.xxhash64("id", *seed), F.lit(n)).cast("int")
    made = spark.range(0, EXAMPLES, 1, 1).select("id", F.get(shapes, (F.col("id") % len(rows)).cast("int")).alias("s")).select("id", "s.*")
    filled = F.array_join(F.transform(F.split("shape", ""), lambda c, i: F.when(c == "#", drawn(10, i).cast("string")).when(
        (c == "x") & F.col("kind").isin("ip"), F.lower(F.hex(drawn(16, i)))).otherwise(c)), "")
    last = F.filter(F.sequence(F.lit(0), F.lit(9)), lambda d: _luhn(F.concat(_digits(F.regexp_extract("text", "^[^~!]*", 0)), d.cast("string"))))[0]
    return (made.withColumn("text", filled).withColumn("text", F.when(F.col("text").rlike("[~!]"), F.replace(
                F.replace("text", F.lit("~"), last.cast("string")), F.lit("!"), ((last + 1) % 10).cast("string"))).otherwise(F.col("text")))
            .select("text", "kind", "label", (drawn(1000, F.lit("part")) < HELD_OUT * 1000).alias("held_out")))


def _tree(lines: list[str], given: Column) -> Column:
    """A tree as Spark prints it, line by line, as an expression over an array of features."""
    line = lines.pop(0).strip()
    if line.startswith("Predict:"):
        return F.lit(float(line.split(":")[1]))
    feature, bound = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = _tree(lines, given)
    lines.pop(0)  # the Else of the same test
    return F.when(given[int(feature)] <= float(bound), low).otherwise(_tree(lines, given))


def train(spark: SparkSession) -> Callable[[Column], Column]:
    """Learn the trees and thresholds; returns a test of whether a proposed span is personal data."""
    names = [f"f{i}" for i in range(len(features(F.col("s"))))]
    spans = _examples(spark).select("kind", "label", "held_out", F.explode(F.filter(proposed_spans(F.col("text")), lambda s: s["kind"] == F.col("kind"))).alias("s"))
    rows = store(spans.select("kind", "label", "held_out", F.array(*features(F.col("s"))).alias("f"))
                 .select("*", *[F.col("f")[i].alias(name) for i, name in enumerate(names)]), "span-examples").coalesce(1)
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(rows.where("not held_out"))
    model = GBTClassifier(maxIter=15, maxDepth=4, stepSize=0.3, seed=1).fit(vectors)
    trees = [(weight, tree.toDebugString.strip().split("\n")[1:]) for weight, tree in zip(model.treeWeights, model.trees, strict=True)]

    def score(given: Column) -> Column:
        margin = sum((F.lit(weight) * _tree(list(lines), given) for weight, lines in trees), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * margin))

    wrong = rows.where("held_out and label = 0").groupBy("kind").agg(F.percentile(score(F.col("f")), F.lit(1 - PASSED)).alias("score")).collect()
    bounds = {row["kind"]: max(0.5, row["score"]) for row in wrong}

    def passes(span: Column) -> Column:
        bound = F.lit(1.0)
        for kind in KINDS:
            bound = F.when(span["kind"] == kind, bounds.get(kind, 0.5)).otherwise(bound)
        return let(F.array(*features(span)), score) > bound

    return passes


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``exact_spans`` and ``added_spans`` to documents: arrays of ``kind, start, end, said, left, right``.

    Offsets count characters, the end is exclusive. Spans of one kind among the exact ones don't overlap;
    added ones may, but none lies inside an exact one. Null text is empty. Texts are searched whole.
    """
    passes = train(docs.sparkSession)
    said = F.coalesce(F.col(text), F.lit(""))
    exact = exact_spans(said)
    both = let(exact, lambda sure: F.struct(sure.alias("sure"), F.filter(proposed_spans(said), lambda s: ~F.exists(
        sure, lambda e: (e["start"] <= s["start"]) & (s["end"] <= e["end"])) & passes(s)).alias("more")))
    return docs.withColumn("exact_spans", both).withColumn("added_spans", F.col("exact_spans.more")).withColumn("exact_spans", F.col("exact_spans.sure"))


def redact(found: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by one in which each span, or run of overlapping ones, is its kind in brackets."""
    spans = F.array_sort(F.transform(F.concat("exact_spans", "added_spans"), lambda s: F.struct(s["start"], (-s["end"]).alias("end"), s["kind"])))
    said = F.coalesce(F.col(text), F.lit(""))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    joined = F.aggregate(spans, start, lambda done, s: F.when(s["start"] < done["at"], F.struct(F.greatest(done["at"], -s["end"]).alias("at"), done["parts"].alias("parts")))
                         .otherwise(F.struct((-s["end"]).alias("at"), F.array_append(done["parts"], F.concat(
                             F.substr(said, done["at"] + 1, s["start"] - done["at"]), F.lit("["), s["kind"], F.lit("]"))).alias("parts"))),
                         lambda done: F.concat(F.array_join(done["parts"], ""), F.substr(said, done["at"] + 1)))
    return found.withColumn(text, joined)


def report_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every text of the ``documents`` table."""
    found = find_personal_data(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(F.array_sort(F.transform(spans, lambda s: F.struct(
        F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("n"), s["start"], s["end"], s["kind"]))),
        lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.col("exact_spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("exact_spans")), 256).alias("base_sha256"),
                        listed(F.concat("exact_spans", "added_spans")).alias("spans"))
