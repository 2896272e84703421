"""Text helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Texts that Spark hands to a Python worker at once; its default suits rows of a few numbers.
BATCH_SETTING, BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", 1_000


def plain(text: Column) -> Column:
    """The text itself; a null text counts as the empty text."""
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is.

    ``lower`` does this for texts of ASCII characters alone and is faster there; on
    other texts it would also change letters such as É.
    """
    text = plain(text)
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def split_words(text: Column, between: str) -> Column:
    """The words of ``text``: what stands between matches of ``between``, without empty strings."""
    return F.array_remove(F.split(text, between), "")


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, after lowering the session's Arrow batch size to ``BATCH_ROWS`` if it is larger.

    Executors hold a batch of whole texts several times over, in the JVM and in Python.
    The setting stays for the session, as Spark reads it when the result is computed.
    """
    conf = docs.sparkSession.conf
    if not 0 < int(conf.get(BATCH_SETTING)) <= BATCH_ROWS:
        conf.set(BATCH_SETTING, str(BATCH_ROWS))
    return docs
