"""License scans: text blocks that contain a license template, found by an exact set-similarity join.

A block matches a template if it holds at least ``threshold`` of the template's distinct
words, and the words that tell its license from similar ones.  Words are ordered from the rarest in the corpus to the commonest.  A matching block
must then hold one of a template's first few words (its prefix), so only blocks around those
words are looked at.  A block with too few template words (length filter), or whose first
common word comes too late in the order (positional filter), is dropped before the word sets
are compared.  Templates are few, so they travel with the plan, and no text is shuffled.

Phrases are templates that must match whole and in order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.llm.text import lower_ascii, split_words

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
THRESHOLD = 0.8


@dataclass(frozen=True)
class Template:
    """A label and the lower-case words that stand for it; ``in_order`` makes it a phrase.

    ``apart`` tells the license from similar ones: a block must hold one phrase of each of
    its groups.  These phrases begin with a word of ``text``.
    """

    label: str
    text: str
    in_order: bool = False
    apart: tuple[tuple[str, ...], ...] = ()

    @property
    def words(self) -> list[str]:
        return self.text.split()

    @property
    def vocabulary(self) -> set[str]:
        return {*self.words, *(word for group in self.apart for phrase in group for word in phrase.split())}


PHRASES = (
    Template("mit", "mit license", True),
    Template("apache", "apache license", True),
    Template("gpl", "general public license", True),
)

MIT = (("mit license", "the mit", "license mit"),)
APACHE = (("apache",), ("version 2", "2 0"))


def gpl(version: int) -> tuple[tuple[str, ...], ...]:
    """Tells a version of the GPL from other versions, and from the Lesser and Affero licenses."""
    named = [f"public license {between}{version}" for between in ("", "v ", "version ", "in version ", "gpl version ")]
    return ("gnu general", "the general"), (*named, f"public license v{version}", f"version {version} of the")


GPL_NOTICE = ("this program is free software you can redistribute it and or modify it under the terms of the gnu "
              "general public license as published by the free software foundation either version {} of the "
              "license or at your option any later version")

# The notices that licenses ask to be put on a work, in lower case and without punctuation.
NOTICES = (
    Template("mit-notice", "released under the mit license", apart=MIT),
    Template("mit-notice", "permission is hereby granted free of charge to any person obtaining a copy of "
             "this software and associated documentation files the software to deal in the software without "
             "restriction", apart=(("deal in",),)),
    Template("apache-2.0", "licensed under the apache license version 2 0", apart=APACHE),
    Template("apache-2.0", "licensed under the apache license version 2 0 the license you may not use this file "
             "except in compliance with the license", apart=APACHE),
    *(Template(f"gpl-{v}.0", f"this work is licensed under the gnu general public license version {v}", apart=gpl(v))
      for v in (2, 3)),
    *(Template(f"gpl-{v}.0", GPL_NOTICE.format(v), apart=gpl(v)) for v in (2, 3)),
    Template("cc-by-4.0", "licensed under cc by 4 0", apart=(("by 4 0",),)),
    Template("cc-by-4.0", "this work is licensed under a creative commons attribution 4 0 international license",
             apart=(("attribution 4 0",),)),
    Template("cc-by-nc-4.0", "licensed under cc by nc 4 0", apart=(("by nc 4 0",),)),
    Template("cc-by-nc-4.0", "this work is licensed under a creative commons attribution noncommercial 4 0 "
             "international license", apart=(("attribution noncommercial 4 0", "attribution non commercial 4 0"),)),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
)


def words_of(docs: DataFrame) -> Column:
    return split_words(lower_ascii(docs.text), NOT_WORD)


def order_words(docs: DataFrame, templates: Sequence[Template]) -> dict[str, int]:
    """The rank (from 1) of every template word, the rarest in all texts first.

    One count per template word comes to the driver.
    """
    wanted = sorted({word for template in templates for word in template.vocabulary})
    found = docs.select(F.explode(F.filter(words_of(docs), lambda w: w.isin(wanted))).alias("word"))
    counts = {row["word"]: row["count"] for row in found.groupBy("word").count().collect()}
    return {word: i for i, word in enumerate(sorted(wanted, key=lambda w: (counts.get(w, 0), w)), 1)}


def phrase_places(codes: Column, template: Template, ranks: dict[str, int]) -> Column:
    """(label, start) of a phrase in ``codes`` (word ranks): looked for around its rarest word."""
    phrase = [ranks[word] for word in template.words]
    rarest = min(phrase)
    offset = phrase.index(rarest)
    starts = F.filter(F.transform(codes, lambda c, i: F.when(c == rarest, i - offset)), lambda p: p >= 0)
    whole = F.filter(starts, lambda p: F.slice(codes, p + 1, len(phrase)) == F.array(*map(F.lit, phrase)))
    return F.transform(whole, lambda p: F.struct(F.lit(template.label).alias("label"),
                                                 p.cast("long").alias("start")))


def block_matches(codes: Column, template: Template, ranks: dict[str, int], threshold: float) -> Column:
    """(label, start, end, containment) of the blocks of ``codes`` that contain ``template``.

    Blocks are twice as long as the template.  One starts at every template word from which
    it reaches a prefix word, so no matching stretch of that length is missed.
    """
    tokens = sorted({ranks[word] for word in template.words})
    length, need = 2 * len(template.words), math.ceil(threshold * len(tokens) - 1e-9)
    prefix, wanted = tokens[: len(tokens) - need + 1], F.array(*map(F.lit, tokens))
    hits = F.filter(F.transform(codes, lambda c, i: F.when(c.isin(prefix), i)), lambda i: i.isNotNull())
    near = F.flatten(F.transform(hits, lambda h: F.sequence(F.greatest(h - length + 1, F.lit(0)), h)))
    starts = F.filter(F.array_distinct(near), lambda p: F.get(codes, p).isin(tokens))

    def read(p: Column) -> Column:
        words = F.slice(codes, p + 1, length)
        return F.struct(p.alias("start"), words.alias("words"), F.array_sort(F.array_distinct(
            F.filter(words, lambda c: c > 0))).alias("block"))

    def compare(b: Column) -> Column:
        first = F.get(F.filter(b.block, lambda c: c.isin(tokens)), F.lit(0))
        most = 1 + F.least(len(tokens) - F.array_position(wanted, first),
                           F.size(b.block) - F.array_position(b.block, first))
        held = F.when((F.size(b.block) >= need) & (most >= need),
                      F.size(F.array_intersect(b.block, wanted))).otherwise(0)
        return F.struct(F.lit(template.label).alias("label"), b.start.alias("start"),
                        (b.start + F.size(b.words)).alias("end"), (held / len(tokens)).alias("containment"),
                        b.words.alias("words"))

    def told_apart(m: Column) -> Column:
        spelt = F.concat(F.lit(" "), F.array_join(m.words.cast("array<string>"), " "), F.lit(" "))
        told = F.lit(True)
        for group in template.apart:
            phrases = [" ".join(str(ranks[word]) for word in phrase.split()) for phrase in group]
            told &= spelt.rlike(f" (?:{'|'.join(phrases)}) ")
        return told

    similar = F.filter(F.transform(F.transform(starts, read), compare), lambda m: m.containment >= need / len(tokens))
    return F.transform(F.filter(similar, told_apart), lambda m: F.struct(
        m.label.alias("label"), m.start.alias("start"), m.end.alias("end"), m.containment.alias("containment")))


def scan(docs: DataFrame, phrases: Sequence[Template] = PHRASES, notices: Sequence[Template] = NOTICES,
         threshold: float = THRESHOLD) -> DataFrame:
    """The license phrases and notices in every row of ``docs`` (doc_id, text).

    Returns doc_id, n_words, ``places`` (label and start of every phrase) and ``blocks``
    (label, start, end and containment of every matching block).  Places count words from 0.

    Words are compared after lower-casing A-Z.  A null text counts as empty and has no
    matches.  Repeated rows stay; an empty table gives an empty result; other columns are
    ignored.
    """
    ranks = order_words(docs, [*phrases, *notices])
    rare = {word for t in phrases for word in [min(t.words, key=ranks.get)]}
    for t in notices:
        tokens = sorted(set(t.words), key=ranks.get)
        rare |= set(tokens[: len(tokens) - math.ceil(threshold * len(tokens) - 1e-9) + 1])
    words = words_of(docs)
    table = F.create_map(*[F.lit(x) for pair in ranks.items() for x in pair])
    # Texts without any prefix word can't match and are not looked at further.
    codes = F.when(F.exists(words, lambda w: w.isin(sorted(rare))), F.transform(
        words, lambda w: F.when(w.isin(sorted(ranks)), F.element_at(table, w)).otherwise(0)))
    coded = docs.select("doc_id", F.explode(F.array(F.struct(
        F.size(words).cast("long").alias("n_words"), codes.alias("codes")))).alias("t"))
    found = coded.select("doc_id", "t.n_words", F.coalesce("t.codes", F.array().cast("array<int>")).alias("codes"))
    places = F.concat(*[phrase_places(F.col("codes"), t, ranks) for t in phrases])
    blocks = F.concat(*[block_matches(F.col("codes"), t, ranks, threshold) for t in notices])
    return found.select("doc_id", "n_words", places.alias("places"), blocks.alias("blocks"))


def distinct_labels(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def summarise(scanned: DataFrame) -> DataFrame:
    """One row of counts and labels per scanned row; ``score`` is the best containment, 1 for a phrase."""
    starts = F.transform("places", lambda p: p.start)
    base, other = (F.transform(c, lambda m: m.label) for c in ("places", "blocks"))
    best = F.array_max(F.transform("blocks", lambda b: b.containment))
    return scanned.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        distinct_labels(base).alias("base_labels"), distinct_labels(F.concat(base, other)).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(best, F.lit(0.0))).alias("score"))
