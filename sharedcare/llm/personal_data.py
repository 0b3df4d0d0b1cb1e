"""Personal data in texts: patterns propose spans, checksums confirm them, context adjusts their score.

Everything is a Spark SQL expression.  A match's position is not something
the regular-expression functions return, so it is summed up from the lengths
of the matches and of the pieces of text between them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharedcare.llm.inputs import corpus_table, unused_name

#: Characters before and after a match in which context words count.
CONTEXT_CHARS = 40
#: What a context word adds to a span's score, and the least score of a reported span.
CONTEXT_BONUS, LEAST_SCORE = 0.3, 0.5

SPAN = "struct<kind:string,start:int,end:int,score:double>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""

    def value(digit: Column, i: Column) -> Column:
        d = digit.cast("int")
        return F.when(i % 2 == 0, d).when(d > 4, d * 2 - 9).otherwise(d * 2)

    total = F.aggregate(F.transform(F.split(F.reverse(digits), ""), value), F.lit(0), lambda a, x: a + x)
    return total % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Whether an international bank account number (capitals and digits) leaves 1 modulo 97."""
    turned = F.concat(F.substring(account, 5, 100), F.substring(account, 1, 4))

    def step(rest: Column, c: Column) -> Column:
        return F.when(c.rlike("[0-9]"), (rest * 10 + F.ascii(c) - 48) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97)

    return F.aggregate(F.split(turned, ""), F.lit(0), step) == 1


def _is_card(match: Column) -> Column:
    digits = _digits(match)
    return F.length(digits).between(16, 19) & passes_luhn(digits)


def _is_ip(match: Column) -> Column:
    """Whether every part is at most 255; leading zeros do not count."""
    value = lambda part: F.ltrim(part, F.lit("0"))
    return F.forall(F.split(match, r"\."), lambda part: (F.length(value(part)) <= 3) & (F.lpad(value(part), 3, "0") <= "255"))


class Kind(NamedTuple):
    """A kind of personal data: its pattern, the check of a match, its score and its context words."""

    name: str
    pattern: str
    confirm: object
    score: float
    context: str


# The patterns take whole runs (possessive quantifiers, and a start where a run or the last match
# ends), so that no text makes them backtrack or recurse deeply.
KINDS = [
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda m: F.lit(True), 0.7, "mail|contact|write|schreib|correo|courriel",
    ),
    Kind(
        "ip",
        r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip, 0.6, "ip|host|server|address|adresse",
    ),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card, 0.7, "card|visa|credit|karte|tarjeta|carte"),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda m: F.length(_digits(m)).between(8, 15), 0.6, "phone|call|tel|fax|mobile",
    ),
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        lambda m: passes_mod97(F.replace(m, F.lit(" "), F.lit(""))), 0.7, "iban|account|bank|konto|cuenta|compte",
    ),
    Kind(
        "local_phone",
        r"(?<![0-9+().-])(?<![0-9)]\x20)\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
        lambda m: F.lit(True), 0.3, "phone|call|tel|fax|mobile",
    ),
]


def gathered(items: Column, state: dict[str, Column], step, kind: str) -> Column:
    """Go through an array with a ``state``; a struct of the last state and of ``out``, the values gathered on the way.

    ``step(state, item)`` gives the next state, whether there is a value, and the
    value, of type ``kind``.  Adding to an array copies it, so values are
    gathered in small arrays that are joined at the end.
    """
    at_once = 128
    nothing = F.array().cast(f"array<{kind}>").alias("out")
    same = lambda s: [s[name].alias(name) for name in state]

    def one(s: Column, item: Column) -> Column:
        after, found, value = step(s, item)
        return F.struct(*(after[n].alias(n) for n in state), F.when(found, F.array_append(s["out"], value)).otherwise(s["out"]).alias("out"))

    def several(s: Column, some: Column) -> Column:
        done = F.aggregate(some, F.struct(*same(s), nothing), one)
        return F.transform(F.array(done), lambda d: F.struct(*same(d), F.array_append(s["out"], d["out"]).alias("out")))[0]

    # An expression named in a lambda is computed for every element, a variable is not.
    cut = lambda all_items: F.transform(F.sequence(F.lit(1), F.size(all_items), F.lit(at_once)), lambda i: F.slice(all_items, i, at_once))
    begin = F.struct(*(v.alias(n) for n, v in state.items()), F.array().cast(f"array<array<{kind}>>").alias("out"))
    return F.aggregate(F.transform(F.array(items), cut)[0], begin, several, lambda s: F.struct(*same(s), F.flatten(s["out"]).alias("out")))


def _located(pieces: Column, matches: Column, kind: Kind) -> Column:
    """The confirmed matches of one kind as spans in code points.

    One pass over the matches and the ``pieces`` of text between them, with the
    end of the last match and the characters before it as its state.
    """
    near = lambda p: F.struct(
        F.length(p["piece"]).alias("skipped"), F.right(p["piece"], F.lit(CONTEXT_CHARS)).alias("before"),
        p["match"].alias("match"), F.length(p["match"]).alias("size"), F.left(p["after"], F.lit(CONTEXT_CHARS)).alias("after"),
    )
    rest = F.slice(pieces, 2, F.size(matches))
    found = F.transform(F.arrays_zip(F.slice(pieces, 1, F.size(matches)).alias("piece"), matches.alias("match"), rest.alias("after")), near)

    def step(state: Column, m: Column) -> tuple[dict[str, Column], Column, Column]:
        start = state["at"] + m["skipped"]
        behind = F.concat(state["behind"], m["before"])
        context = F.lower(F.concat(F.right(behind, F.lit(CONTEXT_CHARS)), F.lit(" "), m["after"]))
        score = F.lit(kind.score) + F.when(context.rlike(rf"\b(?:{kind.context})"), CONTEXT_BONUS).otherwise(0.0)
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), (start + m["size"]).alias("end"), score.alias("score"))
        after = {"at": start + m["size"], "behind": F.right(F.concat(behind, m["match"]), F.lit(CONTEXT_CHARS))}
        return after, kind.confirm(m["match"]) & (score >= LEAST_SCORE), span

    spans = gathered(found, {"at": F.lit(0), "behind": F.lit("")}, step, SPAN)["out"]
    return F.when(F.size(matches) > 0, spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def find_personal_data(docs: DataFrame, text: str = "text", into: str = "spans") -> DataFrame:
    """``docs`` with the column ``into``: the personal data of each text.

    Spans (``kind``, ``start``, ``end`` in code points, end exclusive, and
    ``score``) are ordered by kind as listed in ``KINDS``, then by start.  Spans
    of different kinds may overlap.  Context words count up to 40 characters
    before a match, and after it up to the next match of its kind.  A null or
    empty text has no spans.  A column already named ``into`` is replaced; all
    other columns and rows stay.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    names = {k.name: unused_name(docs, f"{k.name}_matches") for k in KINDS}
    found = docs.withColumns({names[k.name]: F.regexp_extract_all(whole, F.lit(k.pattern), F.lit(0)) for k in KINDS})
    spans = F.concat(*(_located(F.split(whole, k.pattern, -1), F.col(names[k.name]), k) for k in KINDS))
    return found.withColumn(into, spans).drop(*names.values())


#: Characters per block of a text that is being redacted, so that no lookup walks the whole text.
BLOCK_CHARS = 1000


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; overlapping spans are replaced once."""
    in_order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0))
    def between(blocks: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / BLOCK_CHARS).cast("int")
        last = F.floor(end / BLOCK_CHARS).cast("int")
        around = F.when(first == last, F.get(blocks, first)).otherwise(F.array_join(F.slice(blocks, first + 1, last - first + 1), ""))
        return F.coalesce(F.substring(around, start % BLOCK_CHARS + 1, end - start), F.lit(""))

    def step(done: Column, s: Column) -> tuple[dict[str, Column], Column, Column]:
        piece = F.concat(between(done["blocks"], done["at"], s["start"]), F.lit("<"), F.upper(s["kind"]), F.lit(">"))
        return {"at": F.greatest(done["at"], s["end"]), "blocks": done["blocks"]}, s["start"] >= done["at"], piece

    done = gathered(in_order, {"at": F.lit(0), "blocks": blocks}, step, "string")
    whole = F.transform(F.array(done), lambda d: F.concat(F.array_join(d["out"], ""), between(d["blocks"], d["at"], F.size(d["blocks"]) * BLOCK_CHARS)))[0]
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    base = ["email", "ip", "card", "phone"]
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return find_personal_data(docs).select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in base),
        F.sha2(written(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )
