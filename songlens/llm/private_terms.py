"""Personal data, and the terms around it that give it away: found and masked with Spark's own functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from songlens.llm.tables import join_hot, saved

# Runs are read once from their first character: possessive, and never entered halfway.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# What a text must hold for a pattern to be worth a search.
NEEDS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"
# A term is a word of letters only, between white space and punctuation.
TERM = r"""(?<![^\s("'\[])\p{L}{3,}(?![^\s.,;:!?)"'\]])"""
SPAN = "struct<kind:string,start:int,end:int,action:string>"


def matches(text: Column, pattern: str, reach: int = 0) -> Column:
    """All matches from left to right: ``start``, ``end`` (code points), ``value``, and up to ``reach`` characters ``before`` and ``after``."""
    values, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    pieces = F.zip_with(values, F.zip_with(F.slice(gaps, F.lit(1), F.size(values)), F.slice(gaps, F.lit(2), F.size(values)), lambda a, b: F.struct(a.alias("a"), b.alias("b"))),
                        lambda value, gap: F.struct(value.alias("value"), gap["a"].alias("a"), gap["b"].alias("b")))
    empty = F.expr("named_struct('at', 0, 'found', CAST(array() AS array<struct<start:int,end:int,value:string,before:string,after:string>>))")

    def add(so_far: Column, piece: Column) -> Column:
        start = so_far["at"] + F.length(piece["a"])
        end = start + F.length(piece["value"])
        sides = [F.substring(piece["a"], -reach, reach), F.substring(piece["b"], 1, reach)] if reach else [F.lit(""), F.lit("")]
        own = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"), sides[0].alias("before"), sides[1].alias("after"))
        return F.struct(end.alias("at"), F.concat(so_far["found"], F.array(own)).alias("found"))

    return F.aggregate(pieces, empty, add, lambda so_far: so_far["found"])


def personal_data(text: Column, reach: int = 0) -> Column:
    """A map from each kind (email, ip, card, phone) to its valid matches in a text."""
    def digits(value: Column) -> Column:
        return F.regexp_replace(value, "[^0-9]", "")

    valid = {
        "email": lambda m: F.lit(True),
        "ip": lambda m: m["value"].rlike(IP_PARTS),
        "card": lambda m: F.length(digits(m["value"])).between(16, 19) & F.call_function("luhn_check", digits(m["value"])),
        "phone": lambda m: F.length(digits(m["value"])).between(8, 15),
    }
    found = []
    for kind, pattern in PATTERNS.items():
        own = F.filter(matches(text, pattern, reach), valid[kind])
        found += [F.lit(kind), F.when(F.contains(text, F.lit(NEEDS[kind])), own).otherwise(F.slice(own, 1, 0))]
    return F.create_map(*found)


def revealing_terms(near: DataFrame, texts: DataFrame, least: float, contexts: int) -> DataFrame:
    """How much each term discloses of the entities it stands near: (pair, disclosure), from ``least`` on.

    With all occurrences of terms in the collection as the space, an entity has
    the information -log p, p being the share of them that stand near it. A term
    discloses the part of that information that is gone once the term is known:
    1 if it stands nowhere else, 0 if it is as common there as anywhere. A term
    must stand near the entity in several different contexts, so that copies of
    one passage say nothing.
    """
    counts = texts.select(F.explode(F.regexp_extract_all("text", F.lit(TERM), F.lit(0))).alias("term")).groupBy(F.lower("term").alias("term")).agg(F.count("*").alias("n_term"))
    counts = saved(counts, "term-counts")
    total = counts.agg(F.sum("n_term")).first()[0] or 1
    entities = near.groupBy("entity").agg(F.count("*").alias("n_entity"))
    # Different contexts set different bits, but for chance meetings.
    bits = F.bit_or(F.expr("shiftleft(1L, CAST(pmod(xxhash64(context), 64) AS int))"))
    pairs = near.groupBy("pair", "entity", "term").agg(F.count("*").alias("n"), F.bit_count(bits).alias("contexts")).where(F.col("contexts") >= contexts)
    known = F.log(F.least(F.col("n") / F.col("n_term"), F.lit(1.0))) / F.log(F.greatest(F.lit(total) / F.col("n_entity"), F.lit(1.000001)))
    return pairs.join(counts, "term").join(entities, "entity").select("pair", (1 + known).alias("disclosure")).where(F.col("disclosure") >= least)


def find_private(docs: DataFrame, key: str = "doc_id", text: str = "text", reach: int = 100, generalise: float = 0.75, remove: float = 0.9, contexts: int = 3) -> DataFrame:
    """One row per document: its key, ``personal`` (valid matches by kind) and ``private`` (all spans to mask, with what to do).

    E-mail and IP addresses, payment cards and phone numbers are always removed.
    Terms within ``reach`` characters of one are removed if they disclose at
    least ``remove`` of it, as the whole collection shows, and generalised from
    ``generalise`` on. A null text counts as empty; documents without a key, and
    repeated ones, have rows of their own. Starts and ends count code points.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    marked = docs.select(F.col(key).alias("key"), F.md5(F.concat_ws(":", F.col(key).cast("string"), whole)).alias("same"), personal_data(whole, reach + 1).alias("found"))
    marked = saved(marked, "personal-data")

    entities = marked.select("same", F.explode("found").alias("kind", "matches")).select("same", "kind", F.explode("matches").alias("m"))
    before, after = F.col("m.before"), F.col("m.after")
    # A word that the reach cuts in two is no word.
    before = F.when(F.length(before) > reach, F.regexp_replace(before, r"^\S+", "")).otherwise(before)
    after = F.when(F.length(after) > reach, F.regexp_replace(after, r"(?<!\S)\S+$", "")).otherwise(after)
    sides = F.array(F.struct(before.alias("side"), (F.col("m.start") - F.length(before)).alias("from")), F.struct(after.alias("side"), F.col("m.end").alias("from")))
    near = entities.select("same", F.concat_ws(":", "kind", F.lower("m.value")).alias("entity"), F.lower(F.concat_ws("|", before, after)).alias("context"), F.explode(sides).alias("s")) \
        .select("same", "entity", "context", "s.from", F.explode(matches(F.col("s.side"), TERM)).alias("t")) \
        .select("same", "entity", "context", F.lower("t.value").alias("term"), (F.col("from") + F.col("t.start")).alias("start"), (F.col("from") + F.col("t.end")).alias("end"))
    near = saved(near.withColumn("pair", F.concat_ws(" ", "entity", "term")), "terms-near")
    revealing = saved(revealing_terms(near, docs.select(F.col(text).alias("text")), generalise, contexts), "revealing-terms")
    terms = join_hot(near.select("same", "start", "end", "pair"), revealing, "pair", "inner").groupBy("same", "start", "end").agg(F.max("disclosure").alias("disclosure"))
    action = F.when(F.col("disclosure") >= remove, "remove").otherwise("generalise")
    terms = terms.groupBy("same").agg(F.array_sort(F.collect_list(F.struct(F.lit("term").alias("kind"), "start", "end", action.alias("action")))).cast(f"array<{SPAN}>").alias("terms"))

    def spans(kind: str) -> Column:
        return F.transform(F.col("found")[kind], lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), F.lit("remove").alias("action")))

    base = F.flatten(F.array(*map(spans, PATTERNS))).cast(f"array<{SPAN}>")
    return join_hot(marked, terms, "same").select(F.col("key").alias(key), F.col("found").alias("personal"),
                                                  F.concat(base, F.coalesce("terms", F.expr(f"CAST(array() AS array<{SPAN}>)"))).alias("private"))


def mask(text: Column, spans: Column) -> Column:
    """The text with its private spans masked: a removed one leaves its kind in brackets, a generalised term only ``[name]`` or ``[word]``.

    Of spans that overlap, the first by start counts. A null text stays null.
    """
    def cut(start: Column, end: Column) -> Column:
        return F.substr(text, start + 1, F.greatest(end - start, F.lit(0)))

    def add(so_far: Column, span: Column) -> Column:
        general = F.when(cut(span["start"], span["end"]).rlike(r"^\p{Lu}"), "[name]").otherwise("[word]")
        put = F.when(span["action"] == "generalise", general).otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))
        parts = F.concat(so_far["parts"], F.array(cut(so_far["at"], span["start"]), put))
        return F.when(span["start"] < so_far["at"], so_far).otherwise(F.struct(span["end"].alias("at"), parts.alias("parts")))

    ordered = F.array_sort(spans, lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(b["end"] - a["end"]))
    start = F.expr("named_struct('at', 0, 'parts', CAST(array() AS array<string>))")
    return F.aggregate(ordered, start, add, lambda done: F.concat(F.array_join(done["parts"], ""), cut(done["at"], F.length(text))))
