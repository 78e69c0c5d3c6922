"""Finds personal data: fixed formats, and spans that boosted trees select.

Emails, IP addresses, card numbers and phone numbers in international form are matched by
pattern, checked, and always kept. Generators with high recall propose further spans, which may
overlap: long mixes of letters and digits, keys with a prefix, national phone numbers, identity
numbers and grouped account numbers. Gradient-boosted trees score these by format and context. They
learn from proposals whose context or form gives them away, such as a value after `password=`, half
of them seen without that context, and the threshold is set on proposals they did not see.

Offsets count code points; ends are exclusive. Null and empty texts hold nothing.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.tidy import frees_shuffles

# Java patterns of the fixed formats, in the order in which spans of one start are listed. A match
# of `email` or `ip` can only start where a run of its first class does or the last match ended.
FORMATS = {
    "email": (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++"
              r"(?:\.[A-Za-z0-9-]++)++"),
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Java patterns of the proposals by the kind that a selected one gets.
PROPOSALS = [
    ("secret", r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])[A-Za-z0-9_]{12,}+"),
    ("secret", r"(?<![A-Za-z0-9])[A-Za-z]{2,10}[_-](?:[A-Za-z]{2,10}[_-])?"
               r"(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{12,}+"),
    ("phone", r"(?<![0-9+])(?:\([0-9]{2,5}\)[\x20./-]?|[0-9]{2,5}[\x20./-])[0-9]{2,4}"
              r"(?:[\x20.-]?[0-9]{2,4}){1,3}+(?![0-9])"),
    ("identity", r"(?<![0-9A-Za-z-])[0-9]{3}[\x20-][0-9]{2}[\x20-][0-9]{4}(?![0-9A-Za-z-])"),
    ("account", r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}+(?:\x20?[A-Z0-9]{1,3})?+"
                r"(?![0-9A-Za-z])"),
]
BYTE = r"0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
# What stands before a value, or its own form, that tells its kind.
GIVEN_AWAY = {
    "secret": r"(?i)(password|passwd|secret|token|api_?key)\s*[=:]\s*[\"']?$",
    "phone": r"(?i)\b(phone|tel|telephone|mobile|cell|fax|call|telefon|tél|teléfono)\b[\x20.:=]*$",
    "identity": r"(?i)\b(ssn|social security( number| no)?|identity number|id number)\b[\x20.:=#]*$",
    "account": r"(?i)\b(iban|account|konto|compte|cuenta)\b[\x20.:=#]*$",
}
KNOWN_FORM = r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36})$"
CONTEXT = 24
# Spans that are appended to a list at a time.
SPANS_AT_ONCE = 128
KINDS = list(GIVEN_AWAY)
FEATURES = ["length", "digits", "upper", "lower", "turns", "distinct", "after_mark", "digit_first",
            "prefixed", "bracket", "after_name", *(f"is_{kind}" for kind in KINDS)]


def spans(text: Column, pattern: str, kind: str) -> Column:
    """array<struct<start, end, kind, value>> of the pattern's matches from left to right."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast("array<struct<start:int,end:int,kind:string,value:string>>")
    gaps = F.split(text, pattern, -1)

    def start(at: Column) -> Column:
        return F.struct(at.alias("at"), none.alias("out"))

    def place(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.char_length(pair["gap"])
        end = begin + F.char_length(pair["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), F.lit(kind).alias("kind"),
                        pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["out"], F.array(span)).alias("out"))

    def place_block(done: Column, block: Column) -> Column:
        # A one-element list names the block's spans, so that they are placed once.
        placed = F.array(F.aggregate(block, start(done["at"]), place))
        return F.get(F.transform(placed, lambda new: F.struct(
            new["at"].alias("at"), F.concat(done["out"], new["out"]).alias("out"))), 0)

    pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found,
                       lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    # Appending copies the list, so long lists are made of blocks.
    blocks = F.transform(F.sequence(F.lit(1), F.size(found), F.lit(SPANS_AT_ONCE)),
                         lambda at: F.slice(pairs, at, F.lit(SPANS_AT_ONCE)))
    placed = F.aggregate(blocks, start(F.lit(0)), place_block)["out"]
    return F.when(F.size(found) > 0, placed).otherwise(none)


def in_order(found: Column) -> Column:
    """Spans by start, then kind as listed in `FORMATS` and `KINDS`, then end."""
    rank = F.array(*map(F.lit, dict.fromkeys((*FORMATS, *KINDS))))
    ranked = F.transform(found, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(rank, s["kind"]).alias("rank"),
        s["end"].alias("end"), s["kind"].alias("kind")))
    return F.transform(F.array_sort(ranked), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))


def luhn(value: Column) -> Column:
    digits = F.split(F.reverse(F.regexp_replace(value, "[ -]", "")), "")
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        2 * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def n_digits(value: Column) -> Column:
    return F.char_length(F.regexp_replace(value, "[^0-9]", ""))


# Whether a match of a fixed format is valid.
VALID = {
    "email": lambda span: F.lit(True),
    "ip": lambda span: span["value"].rlike(rf"^{BYTE}(\.{BYTE}){{3}}$"),
    "card": lambda span: n_digits(span["value"]).between(14, 19) & luhn(span["value"]),
    "phone": lambda span: n_digits(span["value"]).between(10, 15),
}


def fixed_spans(text: Column) -> Column:
    """Valid spans of the fixed formats, by start and then kind as listed."""
    kinds = [F.filter(spans(text, pattern, kind), VALID[kind])
             for kind, pattern in FORMATS.items()]
    return in_order(F.concat(*kinds))


def given_away() -> Column:
    """Whether the context or form of a proposal in (value, before, kind) tells that it is one."""
    named = (F.col("kind") == kind for kind in KINDS)
    said = (F.col("before").rlike(pattern) for pattern in GIVEN_AWAY.values())
    return reduce(or_, map(and_, named, said)) | F.col("value").rlike(KNOWN_FORM)


def features(rows: DataFrame) -> DataFrame:
    """Format and context features of the proposals in (value, before, kind)."""
    value = F.col("value")

    def count(letters: str) -> Column:
        return F.char_length(F.regexp_replace(value, f"[^{letters}]", "")).cast("double")

    length = F.char_length(value).cast("double")
    return rows.select(
        "*", length.alias("length"), (count("0-9") / length).alias("digits"),
        (count("A-Z") / length).alias("upper"), (count("a-z") / length).alias("lower"),
        (F.size(F.regexp_extract_all(value, F.lit("[0-9]+|[A-Za-z]+"), F.lit(0))) / length)
        .alias("turns"),
        (F.size(F.array_distinct(F.split(value, ""))) / length).alias("distinct"),
        F.col("before").rlike(r"[=:]\s*[\"']?$").cast("double").alias("after_mark"),
        value.rlike("^[0-9]").cast("double").alias("digit_first"),
        value.rlike("^[A-Za-z]+[_-]").cast("double").alias("prefixed"),
        value.rlike(r"^\(").cast("double").alias("bracket"),
        given_away().cast("double").alias("after_name"),
        *((F.col("kind") == kind).cast("double").alias(f"is_{kind}") for kind in KINDS))


def train(proposals: DataFrame, precision: float = 0.9) -> tuple[GBTClassificationModel, float] | None:
    """Trees and threshold from all proposals.

    None if the proposals give no example of either class.
    """
    rows = proposals.select("value", "before", "kind", given_away().cast("double").alias("label"))
    # Half of the given-away values lose their context, so that their form must tell.
    hidden = F.pmod(F.xxhash64("value"), F.lit(2)) == 0
    rows = rows.withColumn("before", F.when(hidden, "").otherwise(F.col("before")))
    rows = (VectorAssembler(inputCols=FEATURES, outputCol="features").transform(features(rows))
            .select("value", "label", "features").checkpoint())
    if rows.select("label").distinct().count() < 2:
        return None
    unseen = F.pmod(F.crc32("value"), F.lit(4)) == 0
    seen = rows.filter(~unseen)
    if seen.select("label").distinct().count() < 2:
        seen = rows
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=7).fit(seen)
    tenth = F.floor(20 * vector_to_array("probability")[1]) / 20
    held = (model.transform(rows.filter(unseen)).groupBy(tenth.alias("at"))
            .agg(F.sum("label").alias("right"), F.count("*").alias("n")).orderBy(F.desc("at")))
    threshold, right, n = 0.95, 0.0, 0
    for row in held.collect():  # at most 21 rows
        right, n = right + row["right"], n + row["n"]
        if right >= precision * n:
            threshold = row["at"]
    return model, max(threshold, 0.5)


@frees_shuffles
def find_personal_data(docs: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Per row: `fixed` and `spans`, arrays of (start, end, kind) sorted by start.

    `spans` holds the fixed ones and those that the trees select, of the kinds in `KINDS`; these may
    overlap each other. Ids should be unique; rows that share one share what the trees select.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    every = F.array_distinct(F.concat(*(spans(text, pattern, kind) for kind, pattern in PROPOSALS)))
    proposed = F.transform(every, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"),
        s["value"].alias("value"),
        F.substring(text, F.greatest(s["start"] + 1 - CONTEXT, F.lit(1)),
                    F.least(s["start"], F.lit(CONTEXT))).alias("before")))
    found = docs.select(F.col(id_col).alias("id"), fixed_spans(text).alias("fixed"),
                        proposed.alias("proposed")).checkpoint()
    proposals = found.select("id", F.inline("proposed"))
    trained = train(proposals)
    none = F.array().cast("array<struct<start:int,end:int,kind:string>>")
    if trained is None:
        return found.select(F.col("id").alias(id_col), "fixed", F.col("fixed").alias("spans"))
    model, threshold = trained
    scored = model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features")
                             .transform(features(proposals)))
    chosen = (scored.filter(vector_to_array("probability")[1] >= threshold).groupBy("id")
              .agg(F.collect_set(F.struct("start", "end", "kind"))
                   .alias("chosen")))
    free = F.filter("chosen", lambda c: ~F.exists("fixed", lambda s: (s["start"] < c["end"])
                                                  & (c["start"] < s["end"])))
    return (found.alias("f").join(chosen.alias("c"),
                                  F.col("f.id").eqNullSafe(F.col("c.id")), "left")
            .select(F.col("f.id").alias(id_col), "fixed",
                    in_order(F.concat("fixed", F.coalesce(free, none))).alias("spans")))


def redact(text: Column, found: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans by the first."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))

    def cut(done: Column, span: Column) -> Column:
        piece = F.concat(F.substring(text, done["at"] + 1, span["start"] - done["at"]),
                         F.lit("["), span["kind"], F.lit("]"))
        after = F.struct(span["end"].alias("at"),
                         F.concat(done["out"], F.array(piece)).alias("out"))
        inside = F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                          done["out"].alias("out"))
        return F.when(span["start"] >= done["at"], after).otherwise(inside)

    def finish(done: Column) -> Column:
        rest = F.substring(text, done["at"] + 1, F.char_length(text))
        return F.concat(F.array_join(done["out"], ""), rest)

    return F.when(F.size(found) > 0, F.aggregate(found, start, cut, finish)).otherwise(text)
