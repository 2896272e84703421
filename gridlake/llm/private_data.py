"""Personal data: fixed formats first, then identifiers found by the words in front of them.

E-mail addresses, IP addresses, card numbers and phone numbers have formats that regular
expressions can find, and so have secrets: long strings of letters and digits that something
is set to.  These finds are seeds.  The one or two words before a seed form a lexical pattern,
and patterns and the identifiers they introduce form a graph.  Scores pass along it a few
times: a pattern is as good as the share of known identifiers among everything that ever
follows its words, and an unknown identifier is as good as its best pattern.  What trusted
patterns introduce is then reported too: digits in groups, or a string with a digit in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.llm.text import plain
from gridlake.session import small_side, stored

# Private-use characters that mark finds while a text is taken apart.  Where a text itself
# holds one of them, OTHER stands in: no format takes it, so it joins nothing.
OPEN, CLOSE, JOINT, OTHER = "\uE000", "\uE001", "\uE002", "\uE003"

# Possessive quantifiers and look-behinds keep the search linear in long runs of one kind.
LOCAL = r"[A-Za-z0-9._%+-]"
EMAIL = rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
BYTE = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|)"
CARD = rf"[0-9][0-9{JOINT}]++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
SECRET = (r"""(?<=[=:]\x20{0,2}["']{0,1})(?=[A-Za-z0-9])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])"""
          r"[A-Za-z0-9_+/-]{16,}+")
CANDIDATE = (r"(?<![A-Za-z0-9._-])(?:[0-9]{2,5}(?:[\x20-][0-9]{2,8}){1,5}+(?![A-Za-z0-9])"
             r"|(?=[A-Za-z._-]*+[0-9])[A-Za-z0-9._-]{6,}+)")
KINDS = ("email", "ip", "card", "phone")
# Kinds that the method adds, numbered after the others.
ADDED = ("secret", "context")

# The last two words of a text, or its only one.
LAST_WORDS = r"(?<!\p{L})(?:\p{L}++\P{L}++)?\p{L}++\P{L}*+$"

ROUNDS = 3
TRUSTED = 0.7
LEAST_KNOWN = 3


def finds(text: Column, pattern: str) -> Column:
    """(start, end, value, before) of every match of ``pattern``, left to right.

    ``before`` ends at the match and holds the last two words since the match before it.
    """
    parts = F.split(F.regexp_replace(text, pattern, f"{OPEN}$0{CLOSE}"), f"[{OPEN}{CLOSE}]")
    found = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")
    begin = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), F.lit("").alias("before"),
                     found.alias("found"))

    def step(so_far: Column, part: Column) -> Column:
        end = so_far.at + F.length(part)
        match = F.struct(so_far.at.alias("start"), end.alias("end"), part.alias("value"),
                         F.regexp_extract(so_far.before, LAST_WORDS, 0).alias("before"))
        return F.struct(end.alias("at"), (~so_far.inside).alias("inside"), part.alias("before"),
                        F.when(so_far.inside, F.array_append(so_far.found, match))
                        .otherwise(so_far.found).alias("found"))

    return F.aggregate(parts, begin, step, lambda done: done.found)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def base_finds(text: Column) -> Column:
    """All finds of the four formats that pass their checks, with their kind's number."""
    joined = F.regexp_replace(text, r"(?<=[0-9])[\x20-](?=[0-9])", JOINT)
    checks = [
        F.when(text.contains("@"), finds(text, EMAIL)),
        F.filter(finds(text, IP), lambda m: m.value.rlike(rf"^{BYTE}(\.{BYTE}){{3}}$")),
        F.filter(finds(joined, CARD), lambda m: F.length(digits(m.value)).between(12, 19)
                 & F.call_function("luhn_check", digits(m.value))),
        F.when(text.contains("+"), F.filter(finds(text, PHONE), lambda m: F.length(digits(m.value)).between(9, 15))),
    ]
    return F.array_sort(F.concat(*[of_kind(found, kind) for kind, found in enumerate(checks)]))


def of_kind(found: Column, kind: int) -> Column:
    """Finds with their kind's number in second place; null counts as none."""
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string,before:string>>")
    return F.coalesce(F.transform(found, lambda m: F.struct(
        m.start.alias("start"), F.lit(kind).alias("kind"), m.end.alias("end"), m.value.alias("value"),
        m.before.alias("before"))), none)


def count_kind(spans: str, kind: int) -> Column:
    return F.size(F.filter(spans, lambda m: m.kind == kind)).cast("long")


def apart(found: Column | str, others: Column | str) -> Column:
    """The finds that share no character with any of ``others``; null others count as none."""
    return F.filter(found, lambda m: ~F.coalesce(
        F.exists(others, lambda o: (o.start < m.end) & (m.start < o.end)), F.lit(False)))


def contexts(before: Column) -> Column:
    """The patterns that a find's preceding text gives: its last word, and its last two."""
    words = F.regexp_extract_all(F.lower(before), F.lit(r"\p{L}+"), F.lit(0))
    return F.array_distinct(F.filter(F.array(F.array_join(F.slice(words, -1, 1), " "), F.when(
        F.size(words) > 1, F.array_join(F.slice(words, -2, 2), " "))), lambda c: c != ""))


def occurrences(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """How often the words of each of ``patterns`` stand anywhere in ``texts`` (text)."""
    words = texts.select(F.regexp_extract_all(F.lower(plain(F.col("text"))), F.lit(r"\p{L}+"), F.lit(0)).alias("words"))
    pairs = F.zip_with("words", F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
    each = words.select(F.explode(F.concat("words", pairs)).alias("pattern"))
    return each.join(small_side(patterns), "pattern").groupBy("pattern").agg(F.count(F.lit(1)).alias("occurs"))


def score_patterns(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Patterns to trust, from distinct ``pattern, instance, known, times`` (known: 1 for a seed, else 0)."""
    seen = pairs.groupBy("pattern").agg(F.count_if(F.col("known") == 1).alias("seeds")).filter(
        F.col("seeds") >= LEAST_KNOWN).select("pattern")
    common = stored(occurrences(texts, stored(seen, "seeded")), "occurrences")
    pairs = stored(pairs.join(small_side(common), "pattern"), "seeded-pairs")
    scored = pairs.withColumn("score", F.col("known").cast("double"))
    for _ in range(ROUNDS):
        patterns = scored.groupBy("pattern").agg(
            (F.sum(F.col("score") * F.col("times")) / F.max("occurs")).alias("trust"))
        best = pairs.join(patterns, "pattern").groupBy("instance").agg(F.max("trust").alias("trust"))
        scored = pairs.join(best, "instance").withColumn(
            "score", F.greatest(F.col("known").cast("double"), "trust")).drop("trust")
        scored = stored(scored, "patterns")
    return patterns.filter(F.col("trust") >= TRUSTED).select("pattern")


def find_private_data(docs: DataFrame) -> DataFrame:
    """The personal data in every row of ``docs`` (doc_id, text).

    Returns doc_id, ``base`` and ``learnt``: arrays of spans (start, kind, end) in code
    points, end exclusive.  ``base`` holds the fixed formats, ``kind`` being a place in
    ``KINDS``; ``learnt`` secrets and what trusted patterns introduce, outside the base spans.

    A null text counts as empty.  Repeated rows stay; an empty table gives an empty result;
    other columns are ignored.  Private-use characters belong to no find.
    """
    text = plain(F.col("text"))
    clean = F.when(text.rlike("[0-9@]"), F.regexp_replace(text, f"[{OPEN}-{JOINT}]", OTHER))
    texts = docs.select("doc_id", F.explode(F.array(clean)).alias("clean"))
    found = texts.select("doc_id", F.when(F.col("clean").isNotNull(), F.struct(
        base_finds(F.col("clean")).alias("base"), finds(F.col("clean"), CANDIDATE).alias("other"),
        F.when(F.col("clean").rlike("[=:]"), finds(F.col("clean"), SECRET)).alias("secrets"))).alias("f"))
    rows = stored(found.select(F.monotonically_increasing_id().alias("row"), "doc_id", "f.base", "f.other",
                               apart("f.secrets", "f.base").alias("secrets")), "finds")
    unknown = apart(apart("other", "base"), "secrets")
    seeds = rows.select(F.explode("base").alias("m")).select(F.lit(1).alias("known"), "m.value", "m.before").union(
        rows.select(F.explode("secrets").alias("m")).select(F.lit(1), "m.value", "m.before"))
    others = rows.select("row", F.explode(unknown).alias("m")).select(
        "row", "m.start", "m.end", "m.value", F.explode(contexts(F.col("m.before"))).alias("pattern"))
    pairs = seeds.select("known", "value", F.explode(contexts(F.col("before"))).alias("pattern")).union(
        others.select(F.lit(0), "value", "pattern"))
    graph = stored(pairs.groupBy("pattern", F.xxhash64(F.lower("value")).alias("instance")).agg(
        F.max("known").alias("known"), F.count(F.lit(1)).alias("times")), "pairs")
    introduced = others.join(score_patterns(graph, docs), "pattern").groupBy("row").agg(
        F.collect_set(F.struct("start", F.lit(len(KINDS) + 1).alias("kind"), "end")).alias("introduced"))
    spans = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    secrets = F.transform("secrets", lambda m: F.struct(
        m.start.alias("start"), F.lit(len(KINDS)).alias("kind"), m.end.alias("end")))
    return rows.join(introduced, "row", "left").select(
        "doc_id", F.coalesce(F.transform("base", lambda m: F.struct(
            m.start.alias("start"), m.kind.alias("kind"), m.end.alias("end"))), spans).alias("base"),
        F.array_sort(F.concat(F.coalesce(secrets, spans), F.coalesce("introduced", spans))).alias("learnt"))


def written_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, (*KINDS, *ADDED)))
    return F.array_join(F.transform(spans, lambda m: F.concat_ws(
        ":", F.get(names, m.kind), m.start.cast("string"), m.end.cast("string"))), ",")


def summarise(found: DataFrame) -> DataFrame:
    """One row of counts, a digest of the base spans and all spans per searched row."""
    counts = [count_kind("base", kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(written_spans(F.col("base")), 256).alias("base_sha256"),
                        written_spans(F.array_sort(F.concat("base", "learnt"))).alias("spans"))
