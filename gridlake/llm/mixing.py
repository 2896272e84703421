"""Mixing sources to target weights by temperature.

Each source's share of the tokens is raised to an exponent between 0 (all sources equal) and
1 (as they are).  The exponent is found by bisection: the smallest one at which no source is
repeated more than ``max_epochs`` times and, if asked for, the entropy of the weights is at
most ``max_entropy``.  The weights are then realised as passes over each source.  Documents
are dealt into blocks, each pass takes a source's blocks in a new random order, and the last
pass ends when the source's budget is used up.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.llm.text import plain
from gridlake.session import stored

MAX_EPOCHS = 2.0
BLOCK_TOKENS = 65_536
LEAST_BLOCKS = 64
HALVINGS = 50


def estimated_tokens(text: Column) -> Column:
    """About four bytes of text make a token."""
    return F.ceil(F.octet_length(plain(text)) / 4)


def draw(*key: Column | str) -> Column:
    """A number in [0, 1) drawn from a hash of ``key``."""
    return F.shiftrightunsigned(F.xxhash64(*key), 11) / float(1 << 53)


def weighted(shares: Column, exponent: Column) -> Column:
    """``shares`` raised to ``exponent`` and scaled to sum to 1."""
    raised = F.transform(shares, lambda s: F.pow(s, exponent))
    return F.transform(raised, lambda x: x / F.aggregate(raised, F.lit(0.0), lambda a, b: a + b))


def epochs(shares: Column, exponent: Column, budget: Column) -> Column:
    """How often each source is repeated.

    ``budget`` is the number of tokens to draw as a multiple of the corpus; null stands for
    the smallest one that uses every source at least once.
    """
    rates = F.zip_with(weighted(shares, exponent), shares, lambda w, s: w / s)
    return F.transform(rates, lambda r: r * F.coalesce(budget, 1 / F.array_min(rates)))


def plan_sources(docs: DataFrame, tokens: Column, max_epochs: float, max_entropy: float | None,
                 budget: int | None) -> DataFrame:
    """source, tokens, blocks and epochs: one row per source that has tokens."""
    totals = docs.groupBy("source").agg(F.sum(tokens).cast("double").alias("tokens")).filter("tokens > 0")
    table = totals.agg(F.array_sort(F.collect_list(F.struct("tokens", "source"))).alias("sources"),
                       F.sum("tokens").alias("all")).filter("all > 0")
    table = table.select("sources", F.explode(F.array(F.transform(
        "sources", lambda s: s.tokens / F.col("all")))).alias("shares"),
        (F.lit(budget) / F.col("all")).cast("double").alias("budget"))

    def within(exponent: Column) -> Column:
        entropy = F.aggregate(weighted(F.col("shares"), exponent), F.lit(0.0), lambda a, w: a - w * F.log(w))
        repeats = F.array_max(epochs(F.col("shares"), exponent, F.col("budget")))
        return (repeats <= max_epochs) & (entropy <= (math.inf if max_entropy is None else max_entropy))

    def halve(span: Column, _: Column) -> Column:
        middle = (span.low + span.high) / 2
        return F.when(within(middle), F.struct(span.low.alias("low"), middle.alias("high"))).otherwise(
            F.struct(middle.alias("low"), span.high.alias("high")))

    span = F.aggregate(F.sequence(F.lit(1), F.lit(HALVINGS)),
                       F.struct(F.lit(0.0).alias("low"), F.lit(1.0).alias("high")), halve)
    solved = table.select("*", F.explode(F.array(F.when(within(F.lit(0.0)), 0.0).otherwise(span.high)))
                          .alias("exponent"))
    rows = solved.select(F.explode(F.arrays_zip(
        "sources", epochs(F.col("shares"), F.col("exponent"), F.col("budget")).alias("epochs"))).alias("s"))
    return rows.select("s.sources.source", "s.sources.tokens", "s.epochs",
                       F.greatest(F.ceil(F.col("s.sources.tokens") / BLOCK_TOKENS),
                                  F.lit(LEAST_BLOCKS)).alias("blocks"))


def mix(docs: DataFrame, *, tokens: Column | None = None, max_epochs: float = MAX_EPOCHS,
        max_entropy: float | None = None, budget: int | None = None, seed: int = 0) -> DataFrame:
    """``docs`` (doc_id, text, source) repeated to the mixture's weights.

    Returns ``row`` (a struct of all columns of ``docs``), ``tokens``, ``epoch`` (from 0),
    ``block`` and ``place``.  Reading rows by ``place`` (0 to 1) gives the training order:
    any stretch of it holds the sources at about their weights.  ``budget`` is the number of
    tokens to draw; without it, the smallest number that uses every document at least once.
    A source meets its budget to within a block, at most 1/64 of it.

    ``tokens`` measures a row; by default its text's bytes over four.  A null source is a
    source of its own.  Sources whose texts are all empty can't be weighted: their rows come
    once.  Repeated rows count each.  An empty table gives an empty result.
    """
    tokens = estimated_tokens(F.col("text")) if tokens is None else tokens
    sources = stored(plan_sources(docs, tokens, max_epochs, max_entropy, budget), "sources").select(
        F.col("source").alias("of"), "epochs", "blocks")
    dealt = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), tokens.alias("tokens"),
        F.col("source").alias("from"), F.xxhash64("doc_id", "text", F.lit(seed)).alias("hash"),
    ).join(sources, F.col("from").eqNullSafe(F.col("of")), "left").withColumns({
        "epochs": F.coalesce("epochs", F.lit(1.0)),
        "block": F.pmod("hash", F.coalesce("blocks", F.lit(1)))})
    whole = F.floor("epochs")

    # The last pass takes blocks in its order until the rest of the budget is used.
    blocks = dealt.filter(F.col("epochs") > whole).groupBy("of", "block", "epochs").agg(
        F.sum("tokens").alias("size")).withColumn("turn", draw("block", "of", whole, F.lit(seed)))
    order = Window.partitionBy("of").orderBy("turn", "block")
    total = F.sum("size").over(Window.partitionBy("of"))
    middle = F.sum("size").over(order) - F.col("size") / 2
    taken = blocks.withColumn("taken", middle <= total * (F.col("epochs") - whole)).filter("taken")
    ends = stored(taken.groupBy("of").agg(F.max("turn").alias("end")), "ends").withColumnRenamed("of", "last")

    passes = dealt.join(ends, F.col("of").eqNullSafe(F.col("last")), "left").select(
        "row", "tokens", "from", "epochs", "end", "block",
        F.explode(F.sequence(F.lit(0).cast("long"), F.ceil("epochs") - 1)).alias("epoch"))
    turn = draw("block", "from", "epoch", F.lit(seed))
    place = F.least((F.col("epoch") + F.col("turn")) / F.col("epochs"), F.lit(1.0))
    return passes.withColumn("turn", turn).filter(
        (F.col("epoch") < whole) | (F.col("turn") <= F.col("end"))).select(
        "row", "tokens", "epoch", "block", place.alias("place"))


def mixed_documents(docs: DataFrame, **options: object) -> DataFrame:
    """The rows of :func:`mix` in training order, with the columns of ``docs`` alone."""
    return mix(docs, **options).repartitionByRange("place").sortWithinPartitions("place").select("row.*")


def mixture_report(docs: DataFrame, temperature: float = 2.0, budget: float | None = None) -> DataFrame:
    """Per source of ``docs`` (text, source): tokens, and its share and epochs at a given temperature.

    A token is a run of characters without Unicode white space.  A source's share is its
    tokens to the power 1 / ``temperature``, scaled so that all add up to 1.  ``epochs`` is how
    often a mixture of ``budget`` tokens (by default, as many as there are) passes over the
    source.  A source without tokens has share 0 and no epochs.  A null source is one of its own.
    """
    tokens = F.regexp_count(plain(F.col("text")), F.lit(r"\P{IsWhite_Space}+")).cast("long")
    totals = stored(docs.groupBy("source").agg(F.sum(tokens).alias("tokens")), "totals")
    weight = F.pow(F.col("tokens").cast("double"), F.lit(1 / temperature))
    all_tokens, all_weights = totals.agg(F.sum("tokens"), F.sum(weight)).first()
    share = weight / F.lit(float(all_weights or 1))
    return totals.select("source", "tokens", share.alias("share"), F.try_divide(
        share * F.lit(float(all_tokens or 0) if budget is None else float(budget)), F.col("tokens")).alias("epochs"))
