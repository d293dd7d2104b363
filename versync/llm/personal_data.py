"""Personal data: generators propose spans, boosted trees score them, calibrated thresholds choose.

Everything runs as Spark expressions in one pass over the texts: the trees, trained by Spark ML on
labelled examples, become nested conditions that score the candidates inside each row.
"""

from __future__ import annotations

import random
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from versync.llm.common import table

KINDS = ("email", "ip", "card", "phone")

# Strict formats.  Each starts where a run of its characters starts (or where the last match ended)
# and never gives characters back, so that long runs cost no more than their length.
_MAIL = "[A-Za-z0-9._%+-]"
STRICT = {
    "email": rf"(?:(?<!{_MAIL})|\G){_MAIL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"

# Loose formats: spelled-out mail addresses, colon-separated host addresses in full or shortened by
# ::, cards with other separators, a mistyped digit or more digits beside them, and phone numbers
# without a country code or next to other numbers.
_HEX = "[0-9a-f]{1,4}"
LOOSE = {
    "email": r"(?i)(?<![a-z0-9._-])[a-z0-9._-]{1,64}+ ?(?:\[at\]|\(at\)|\{at\}) ?[a-z0-9-]{1,63}+(?: ?(?:\[dot\]|\(dot\)|\{dot\}|\.) ?[a-z0-9-]{2,63}){1,4}",
    "ip": rf"(?i)(?<![0-9a-f:])(?:{_HEX}:){{7}}{_HEX}(?![0-9a-f:])"
          rf"|(?<![0-9a-z_])(?:{_HEX}(?::{_HEX}){{0,6}}::(?:{_HEX}(?::{_HEX}){{0,5}})?|(?<!:)::{_HEX}(?::{_HEX}){{0,6}})(?![0-9a-z_:])",
    "card": r"(?<![0-9A-Za-z])(?:[0-9]{4}(?:[ ./_-][0-9]{4}){3}|[0-9]{13,19})(?![0-9A-Za-z])",
    "phone": r"(?<![0-9A-Za-z+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,5}\)|0[0-9]{1,4})[ ./-]?[0-9]{2,4}(?:[ ./-][0-9]{2,4}){1,3}(?![0-9A-Za-z])"
             r"|(?<![0-9A-Za-z+])(?=(?:[0-9][ ./-]?){7})[1-9][0-9]{0,4}(?:(?:[ ./-][0-9]{2,4}){2,4}|[ /-][0-9]{6,8})(?![0-9A-Za-z])",
}
# Dates, round amounts and qualified names in program code look alike, but are never personal.
_LOOKALIKE = ("(?i)^(?:(?:19|20)[0-9]{2}[ ./-][01]?[0-9][ ./-][0-3]?[0-9]|[0-3]?[0-9][ ./-][0-3]?[0-9][ ./-](?:19|20)[0-9]{2}"
              "|[0-9]{1,3}(?:[ .][0-9]{3})*[ .]000|[a-f]*::[a-f]*)$")
_FOR = {"email": "mail|contact|write|reach", "ip": "host|server|addr|client|login", "card": "card|visa|credit|pay|charge",
        "phone": "phone|tel|call|mobile|fax|ring|whatsapp"}
_AGAINST = "order|invoice|version|isbn|serial|part|ref|tracking|model|case|page|section|build"
CONTEXT = 40
# Matches whose positions are gathered at once.
CHUNK = 128


def may_hold(text: Column, kind: str, loose: bool) -> Column:
    """A cheap test that spares most texts the search for a format."""
    signs = {("email", False): ["@"], ("email", True): ["at]", "at)", "at}", "AT]", "AT)", "AT}"],
             ("phone", False): ["+"], ("ip", True): [":"]}.get((kind, loose), [])
    signed = [F.contains(text, F.lit(sign)) for sign in signs]
    return reduce(lambda a, b: a | b, signed) if signed else F.col("_has_digits_")


def found(text: Column, pattern: str, gate: Column) -> Column:
    """All matches of ``pattern`` as (start, end, value), in code points.

    The gaps between matches are what a split by the same pattern leaves, so their lengths give
    the positions.  Matches are placed in chunks, since a list is copied whenever it grows.
    """
    pairs = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"),
                         F.slice(F.split(text, pattern, -1), 1, F.regexp_count(text, F.lit(pattern))).alias("gap"))
    span = "struct<start:int,end:int,value:string>"
    none = F.expr(f"CAST(array() AS array<{span}>)")
    chunks = F.transform(F.sequence(F.lit(1), F.greatest(F.size(pairs), F.lit(1)), F.lit(CHUNK)), lambda first: F.slice(pairs, first, CHUNK))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        match = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["chunk"], F.array(match)).alias("chunk"), state["done"].alias("done"))

    steps = F.aggregate(
        chunks, F.struct(F.lit(0).alias("at"), F.expr(f"CAST(array() AS array<array<{span}>>)").alias("done")),
        lambda state, chunk: F.aggregate(
            chunk, F.struct(state["at"].alias("at"), none.alias("chunk"), state["done"].alias("done")), add,
            lambda end: F.struct(end["at"].alias("at"), F.concat(end["done"], F.array(end["chunk"])).alias("done"))),
        lambda state: F.flatten(state["done"]))
    return F.when(gate & F.regexp_like(text, F.lit(pattern)), steps).otherwise(none)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(value: Column) -> Column:
    """Whether the digits of ``value`` pass the checksum of card numbers."""
    plain = F.transform(F.split(F.reverse(digits(value)), ""), lambda c: F.coalesce(c.try_cast("int"), F.lit(0)))
    weighed = F.transform(plain, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(weighed, F.lit(0), lambda total, d: total + d) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    """Whether a strict match holds: address parts up to 255, card length and checksum, phone length."""
    size = F.length(digits(value))
    return {"email": F.lit(True), "ip": F.regexp_like(value, F.lit(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
            "card": F.when(size.between(12, 19), luhn(value)).otherwise(False), "phone": size.between(9, 15)}[kind]


def _features(kind: str, before: Column, value: Column, after: Column) -> list[Column]:
    """Format and context of a candidate, as numbers; ``before`` and ``after`` are the text around it."""
    number = digits(value)
    flag = lambda condition: F.when(condition, 1.0).otherwise(0.0)
    return [F.lit(float(KINDS.index(kind))), F.length(value).cast("double"), F.length(number).cast("double"),
            F.size(F.array_distinct(F.split(number, ""))).cast("double"), flag(luhn(value)),
            flag(F.regexp_like(before, F.lit(f"(?i)(?:{_FOR[kind]})"))), flag(F.regexp_like(before, F.lit(f"(?i)(?:{_AGAINST})"))),
            flag(F.regexp_like(after, F.lit("^[0-9A-Za-z]"))), flag(F.startswith(value, F.lit("+"))),
            flag(F.regexp_like(value, F.lit(_LOOKALIKE)))]


def labelled_examples(count: int = 960, seed: int = 7) -> list[tuple[str, str, str, str, int]]:
    """(kind, text before, value, text after, label): invented spans in telling and misleading surroundings."""
    rng = random.Random(seed)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    groups = lambda n: ":".join(f"{rng.randrange(65536):x}" for _ in range(n))

    def checksum_fits(value: str) -> bool:
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(value))]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    make = {
        "email": lambda: f"{rng.choice(['ann', 'j.doe', 'sales7'])} [at] mail{number(rng.randrange(2))} [dot] com",
        "ip": lambda: rng.choice([groups(8), f"2001:{groups(rng.randint(1, 3))}::{groups(rng.randint(1, 3))}", f"fe80::{groups(4)}",
                                  f"2a0{number(1)}:{groups(2)}::", f"::{rng.randint(1, 9)}"]),
        "card": lambda: rng.choice([
            rng.choice([" ", ".", "-", "/"]).join(number(4) for _ in range(4)), number(16),
            next(value for last in "0123456789" if checksum_fits(value := f"{stem}{last}")) if (stem := number(15)) else ""]),
        "phone": lambda: rng.choice([f"({number(3)}) {number(3)}-{number(4)}", f"0{number(2)} {number(3)} {number(4)}",
                                     f"0{number(3)}-{number(3)}-{number(3)}", f"+1 ({number(3)}) {number(3)}-{number(4)}",
                                     *[rng.choice(" .-").join([f"{rng.randint(2, 9)}{number(sizes[0] - 1)}", *map(number, sizes[1:])])
                                       for sizes in ((3, 3, 4), (3, 3, 3), (2, 2, 2, 2), (3, 7))], f"1-{number(3)}-{number(3)}-{number(4)}"]),
    }
    name = lambda: "".join(rng.choice("abcdef") for _ in range(rng.randint(1, 4)))
    lookalike = {"ip": lambda: f"{name()}::{name()}",
                 "phone": lambda: rng.choice("./- ").join(
                     [f"{rng.randint(1, 28):02}", f"{rng.randint(1, 12):02}", f"{rng.randint(1900, 2099)}"][::rng.choice([1, -1])])}
    out = []
    for i in range(count):
        kind = KINDS[i % len(KINDS)]
        helpful, misleading = rng.choice(_FOR[kind].split("|")), rng.choice(_AGAINST.split("|"))
        setting = rng.choice(("for", "against", "none"))
        before = {"for": f"you can {helpful} us: ", "against": f"see {misleading} no. ", "none": "and then the other one was "}[setting]
        # Spelled-out addresses and host addresses speak for themselves, as do
        # country codes and right checksums; other numbers need context.
        personal = kind not in lookalike or rng.random() < 0.75
        value = (make if personal else lookalike)[kind]()
        label = personal and (setting == "for" or (setting == "none" and (
            kind in ("email", "ip") or value.startswith("+") or (value.isdigit() and checksum_fits(value)))))
        out.append((kind, before, value, rng.choice([" and more", ".", ", thanks"]), int(label)))
    return out


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees, as (weight, tree), and the least score to redact, by kind.

    A tree is a number or (feature, limit, tree up to the limit, tree above it).
    """

    trees: list[tuple]
    thresholds: dict[str, float]

    def score(self, features: Column) -> Column:
        """The trees' weighted sum for an array of features, as nested conditions."""

        def column(tree) -> Column:
            if isinstance(tree, float):
                return F.lit(tree)
            feature, limit, low, high = tree
            return F.when(features[feature] <= limit, column(low)).otherwise(column(high))

        return reduce(lambda total, part: total + part, [F.lit(weight) * column(tree) for weight, tree in self.trees])


def _parse_tree(text: str):
    """A Spark ML tree's printed description as nested tuples."""
    lines = [line.strip() for line in text.splitlines() if re.match(r"\s*(If|Predict)", line)]

    def node():
        line = lines.pop(0)
        if line.startswith("Predict"):
            return float(line.split(":")[1])
        feature, limit = re.match(r"If \(feature (\d+) <= ([-0-9.Ee]+)\)", line).groups()
        return int(feature), float(limit), node(), node()

    return node()


def train(spark: SparkSession, examples: list[tuple[str, str, str, str, int]] | None = None, precision: float = 0.95) -> SpanModel:
    """Boosts trees on two thirds of the examples; the rest sets each kind's threshold.

    The threshold is the lowest score from which at least ``precision`` of the kind's held-out
    examples are personal data; a kind without such a score proposes nothing.
    """
    rows = [(i, *example) for i, example in enumerate(examples or labelled_examples())]
    data = spark.createDataFrame(rows, "i long, kind string, before string, value string, after string, label int").coalesce(1)
    by_kind = [F.when(F.col("kind") == kind, F.array(*_features(kind, F.col("before"), F.col("value"), F.col("after"))))
               for kind in KINDS]
    data = data.select("i", "kind", F.col("label").cast("double").alias("label"), F.coalesce(*by_kind).alias("f")).cache()
    fitting = data.where("i % 3 <> 0").select("label", array_to_vector("f").alias("features"))
    model = GBTClassifier(maxIter=6, maxDepth=4, seed=1).fit(fitting)
    trees = [(weight, _parse_tree(tree.toDebugString)) for tree, weight in zip(model.trees, model.treeWeights, strict=True)]
    scored = data.where("i % 3 = 0").select("kind", "label", SpanModel(trees, {}).score(F.col("f")).alias("score")).collect()
    data.unpersist()
    thresholds = {}
    for kind in KINDS:
        own = [(row["score"], row["label"]) for row in scored if row["kind"] == kind]
        good = [s for s, _ in own if (above := [label for score, label in own if score >= s]) and sum(above) >= precision * len(above)]
        thresholds[kind] = min(good, default=float("inf"))
    return SpanModel(trees, thresholds)


def _apart(span: Column, others: Column) -> Column:
    return ~F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def find_personal_data(docs: DataFrame, model: SpanModel, name: str = "spans") -> DataFrame:
    """Adds the column ``name``: (start, kind_no, end, kind, strict) of personal data in ``text``, by start, then kind.

    Every valid strict match is there; loose matches are added if the model's score reaches their
    kind's threshold and they overlap nothing found before.  Positions are code points, the end is
    exclusive.  Null and empty texts have no spans; a column of that name is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    as_span = lambda kind, strict: lambda m: F.struct(
        m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind_no"), m["end"].alias("end"),
        F.lit(kind).alias("kind"), F.lit(strict).alias("strict"))
    holds = lambda kind: lambda m: valid(kind, m["value"])
    strict = [F.transform(F.filter(found(text, STRICT[kind], may_hold(text, kind, False)), holds(kind)), as_span(kind, True)) for kind in KINDS]
    out = docs.withColumn("_has_digits_", F.regexp_like(text, F.lit("[0-9]"))).withColumn(name, F.concat(*strict))
    for kind in KINDS:
        if model.thresholds[kind] == float("inf"):
            continue

        def chosen(m: Column) -> Column:
            before = F.substring(text, F.greatest(m["start"] - CONTEXT, F.lit(0)) + 1, F.least(m["start"], F.lit(CONTEXT)))
            features = F.array(*_features(kind, before, m["value"], F.substring(text, m["end"] + 1, F.lit(1))))
            return (F.transform(F.array(features), model.score)[0] >= model.thresholds[kind]) & _apart(m, F.col(name))

        loose = F.filter(found(text, LOOSE[kind], may_hold(text, kind, True)), chosen)
        out = out.withColumn(name, F.concat(name, F.transform(loose, as_span(kind, False))))
    return out.withColumn(name, F.array_sort(name)).drop("_has_digits_")


def redact(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Replaces personal data in ``text`` by its kind in brackets, such as [EMAIL]; other columns stay.

    Overlapping spans are replaced together, under the kind of the first.  Null texts stay null.
    """
    found_spans = find_personal_data(docs, model or train(docs.sparkSession), "_spans_")
    start = F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS array<string>)").alias("out"))
    step = lambda s, m: F.struct(
        F.greatest(s["at"], m["end"]).alias("at"),
        F.when(m["start"] < s["at"], s["out"]).otherwise(F.concat(s["out"], F.array(
            F.substring(F.col("text"), s["at"] + 1, m["start"] - s["at"]),
            F.concat(F.lit("["), F.upper(m["kind"]), F.lit("]"))))).alias("out"))
    rest = lambda s: F.concat(F.array_join(s["out"], ""), F.substring(F.col("text"), s["at"] + 1, F.length("text")))
    text = F.when(F.size("_spans_") > 0, F.aggregate("_spans_", start, step, rest)).otherwise(F.col("text"))
    return found_spans.withColumn("text", text).select(docs.columns)


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda m: F.concat_ws(":", m["kind"], m["start"], m["end"])), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Finds personal data in every document.

    Columns: doc_id; n_email, n_ip, n_card, n_phone (strict matches); base_sha256 (of the strict
    matches as kind:start:end, joined by commas); spans (strict and added ones, joined likewise).
    """
    found_spans = find_personal_data(table(spark, folder, "documents", "doc_id", "text"), train(spark))
    strict = F.filter("spans", lambda m: m["strict"])
    count = lambda kind: F.size(F.filter("spans", lambda m: m["strict"] & (m["kind"] == kind))).cast("long").alias(f"n_{kind}")
    return found_spans.select("doc_id", *map(count, KINDS), F.sha2(listed(strict), 256).alias("base_sha256"),
                              listed(F.col("spans")).alias("spans"))
