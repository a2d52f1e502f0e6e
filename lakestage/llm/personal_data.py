"""Personal data in text: fixed patterns as seeds, then identifiers that stand in the same contexts.

Everything runs in Spark's own functions. The fixed patterns find e-mail and IP addresses, card
and phone numbers. The words around them are lexical patterns. Each round scores a pattern by the
share of known identifiers among all identifier-like words it surrounds, and a word by its
best pattern; words that reach a high confidence count as known in the next round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestage.llm.expressions import bound
from lakestage.llm.tables import stored

WORD_START = r"(?<![^\x20\x09-\x0D])"
LOCAL = "[A-Za-z0-9._%+-]"
#: Possessive forms of the plain patterns: they match the same, without trying a long run again from each character.
EMAIL = rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: A word with a digit or an at sign, which could be an identifier of any kind.
IDENTIFIER = WORD_START + r"[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+"
KINDS = ("email", "ip", "card", "phone")


def matches(text: Column, pattern: str, context: bool = False) -> Column:
    """All matches as structs of start, end (in characters) and the matched text, with the words around on request."""
    found = F.struct(F.regexp_extract_all(text, F.lit(f"({pattern})"), 1).alias("found"), F.split(text, pattern).alias("between"))

    def place(parts: Column) -> Column:
        def step(state: Column, match: Column) -> Column:
            n = F.size(state["spans"])
            start = state["at"] + F.length(F.get(parts["between"], n))
            span = [start.alias("start"), (start + F.length(match)).alias("end"), match.alias("value")]
            if context:
                before = F.regexp_extract(F.right(F.get(parts["between"], n), F.lit(100)), r"([^\x20\x09-\x0D]+)[\x20\x09-\x0D]*$", 1)
                after = F.regexp_extract(F.left(F.get(parts["between"], n + 1), F.lit(100)), r"^[\x20\x09-\x0D]*([^\x20\x09-\x0D]+)", 1)
                span += [F.lower(before).alias("before"), F.lower(after).alias("after")]
            return F.struct((start + F.length(match)).alias("at"), F.concat(state["spans"], F.array(F.struct(*span))).alias("spans"))

        kind = "struct<start:int,end:int,value:string" + (",before:string,after:string>" if context else ">")
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("spans"))
        return F.aggregate(parts["found"], start, step, lambda s: s["spans"])

    return bound(found, place)


def is_ip(value: Column) -> Column:
    part = lambda p: F.regexp_replace(p, "^0+", "")
    return F.forall(F.split(value, r"\."), lambda p: (F.length(part(p)) <= 3) & (F.coalesce(part(p).try_cast("int"), F.lit(0)) <= 255))


def is_card(value: Column) -> Column:
    """13 to 19 digits whose Luhn sum is a multiple of ten."""
    digits = F.reverse(F.regexp_replace(value, "[^0-9]", ""))
    doubled = lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)
    weights = F.transform(F.filter(F.split(digits, ""), lambda c: c != ""), lambda c, i: doubled(c.cast("int"), i))
    luhn = F.aggregate(weights, F.lit(0), lambda a, b: a + b) % 10 == 0
    return F.length(digits).between(13, 19) & luhn


def is_phone(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]", "")).between(9, 15)


def seed_spans(text: Column, context: bool = True) -> dict[str, Column]:
    """Spans of each kind that the fixed patterns find; failing matches are dropped."""
    none = lambda found: F.filter(found, lambda s: F.lit(False))
    rules = {"email": (EMAIL, "@", None), "ip": (IP, ".", is_ip), "card": (CARD, None, is_card), "phone": (PHONE, "+", is_phone)}
    passing = lambda found, valid: F.filter(found, lambda s: valid(s["value"])) if valid else found
    out = {}
    for kind, (pattern, sign, valid) in rules.items():
        kept = passing(matches(text, pattern, context), valid)
        worth = text.contains(sign) if sign else text.rlike(r"[0-9](?:[\x20-]?[0-9]){12}")
        out[kind] = F.when(worth, kept).otherwise(none(matches(F.lit(""), pattern, context)))
    return out


def overlaps(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def discover(mentions: DataFrame, rounds: int, confidence: float, support: int) -> DataFrame:
    """``text_id, kind, start, end`` of identifiers that known ones' contexts point to.

    ``mentions(text_id, kind, start, end, value, before, after)`` has a null kind where the
    fixed patterns found nothing. A pattern is the word before or after. Its confidence for a
    kind is the share of known values among its distinct values, of which ``support`` must be known.
    """
    patterns = F.array(F.concat(F.lit("before "), "before"), F.concat(F.lit("after "), "after"))
    edges = mentions.select("value", "kind", F.explode(patterns).alias("pattern")).where(~F.col("pattern").isin("before ", "after ")).distinct()
    edges = stored(edges, "contexts")
    known = edges.where("kind is not null").select("value", "kind").distinct()
    found = None
    for _ in range(rounds):
        seen = edges.select("value", "pattern").distinct()
        totals = seen.groupBy("pattern").agg(F.count("*").alias("all"))
        scores = (
            seen.join(known, "value").groupBy("pattern", "kind").agg(F.count("*").alias("known")).join(totals, "pattern")
            .where((F.col("known") >= support) & (F.col("known") >= confidence * F.col("all")))
        )
        found = (
            edges.where("kind is null").select("value", "pattern").join(scores, "pattern")
            .groupBy("value").agg(F.max_by("kind", F.struct(F.col("known") / F.col("all"), "known", "kind")).alias("kind"))
        )
        found = stored(found.join(known.select("value").distinct(), "value", "left_anti"), "discovered")
        known = known.unionByName(found)
    new = mentions.where("kind is null").drop("kind").join(known, "value")
    return new.select("text_id", "kind", "start", "end").distinct()


def find(docs: DataFrame, rounds: int = 2, confidence: float = 0.8, support: int = 5) -> DataFrame:
    """Find personal data in every text of ``docs(doc_id, text)``.

    Returns ``doc_id, text_id``, an array of (start, end) for each of ``email, ip, card, phone``
    that the fixed patterns find, and ``added``: (kind, start, end) of what contexts add,
    never overlapping the others. One row for each input row; a null text counts as empty.
    Places count characters from 0; ends are exclusive. ``text_id`` is the text's 64-bit hash.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    seeds = seed_spans(F.col("text"))
    others = F.when(F.col("text").rlike("[0-9@]"), matches(F.col("text"), IDENTIFIER, True))
    searched = stored(given.select("doc_id", F.xxhash64("text").alias("text_id"), *(c.alias(k) for k, c in seeds.items()), others.alias("others")), "identifiers")

    taken = F.concat(*KINDS)
    free = F.filter("others", lambda o: ~F.exists(taken, lambda s: overlaps(o, s)))
    details = ("start", "end", "value", "before", "after")
    typed = lambda spans, kind: F.transform(
        spans, lambda s: F.struct(F.lit(kind).cast("string").alias("kind"), *(s[c].alias(c) for c in details))
    )
    listed = [*(typed(k, k) for k in KINDS), typed(free, None)]
    some = searched.where((F.size(taken) > 0) | (F.size("others") > 0))
    mentions = some.select("text_id", F.inline(F.concat(*(F.coalesce(x, F.array()) for x in listed))))
    added = discover(mentions, rounds, confidence, support).groupBy("text_id").agg(F.sort_array(F.collect_set(F.struct("kind", "start", "end"))).alias("added"))
    places = [F.transform(k, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias(k) for k in KINDS]
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return searched.join(added, "text_id", "left").select("doc_id", "text_id", *places, F.coalesce("added", none).alias("added"))


def in_order(spans: Column, kind: str) -> Column:
    return F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))


def summarise(found: DataFrame) -> DataFrame:
    """Counts for each kind, a digest of the fixed patterns' spans, and all spans as text ``kind:start:end,...``."""
    base = F.concat(*(in_order(F.col(k), k) for k in KINDS))
    more = lambda k: F.transform(F.filter("added", lambda s: s["kind"] == k), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    everything = F.concat(*(in_order(F.concat(F.col(k), more(k)), k) for k in KINDS))
    counts = [F.size(k).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(F.array_join(base, ","), 256).alias("base_sha256"), F.array_join(everything, ",").alias("spans"))


def merged(spans: Column) -> Column:
    """``spans(start, end, kind)`` in order, overlapping ones joined into one of the first one's kind."""

    def step(done: Column, span: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"), last["kind"].alias("kind"))
        joined = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))
        return F.when((F.size(done) > 0) & (span["start"] < last["end"]), joined).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.sort_array(spans), F.array().cast("array<struct<start:int,end:int,kind:string>>"), step)


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each of ``spans(start, end, kind)`` replaced by its kind in angle brackets; overlapping ones are replaced as one."""
    step = lambda s, x: F.struct(
        x["end"].alias("at"), F.concat(s["text"], F.substring(text, s["at"] + 1, x["start"] - s["at"]), F.lit("<"), x["kind"], F.lit(">")).alias("text")
    )
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    return F.aggregate(merged(spans), start, step, lambda s: F.concat(s["text"], F.substring(text, s["at"] + 1, F.length(text))))


def mask(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind; texts without any stay as they are, null too."""
    found = find(docs)
    typed = lambda k: F.transform(k, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(k).alias("kind")))
    added = F.transform("added", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    every = reduce(lambda a, b: F.concat(a, b), [*(typed(k) for k in KINDS), added])
    hits = found.select(F.col("text_id").alias("found_in"), every.alias("hits")).where(F.size("hits") > 0).dropDuplicates(["found_in"])
    given = docs.select(F.struct("*").alias("document"), F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("text_id"))
    joined = given.join(hits, F.col("text_id") == F.col("found_in"), "left")
    new = F.when(F.col("hits").isNotNull(), masked(F.col("document.text"), F.col("hits"))).otherwise(F.col("document.text"))
    return joined.select(*(new.alias(c) if c == "text" else F.col("document")[c].alias(c) for c in docs.columns))
