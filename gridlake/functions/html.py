"""Column expressions that read an HTML table out of a serialised, rendered page.

The input contract is the DOM as a browser serialises it: every element has an
explicit end tag, attribute values are double-quoted, and text carries only the
entities ``&nbsp; &lt; &gt; &amp;``.  Under that contract a flat table can be read
with regular expressions, so the whole extraction stays inside the JVM as
built-in string and array functions; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Attributes of a start tag: unquoted text or double-quoted values, so a ">" inside
# a quoted value does not end the tag.  The possessive group keeps matching linear; the
# runs inside it are greedy, as Java reads a greedy run of one character class in a tight loop.
_ATTRS = r'(?:[^>"]+|"[^"]*")*+'


def start_tag(tag: str) -> str:
    """Pattern of a start tag; the lookahead keeps ``th`` from matching ``thead``."""
    return rf"<{tag}(?=[\s>/]){_ATTRS}>"


def text_before(tag: str) -> str:
    """Pattern of all text before the first ``tag``, whose leading "<" is left out.

    It runs from one "<" to the next, which is quicker than trying ``tag`` at every character.
    """
    return rf"(?:[^<]+|<(?!{tag}))*+"


def element(tag: str) -> str:
    """Pattern of a whole element with its inner HTML as group 1 (first end tag wins)."""
    end = rf"/{tag}\s*>"
    return rf"(?is){start_tag(tag)}({text_before(end)})<{end}"


# Text the page does not show: comments, and the bodies of <script> and <style>.
# The shared "<" comes first, so most positions fail on their first character.
HIDDEN = (
    r"(?is)<(?:!--.*?-->"
    rf"|script(?=[\s>/]){_ATTRS}>.*?</script\s*>"
    rf"|style(?=[\s>/]){_ATTRS}>.*?</style\s*>)"
)

# The same hidden text, written to be skipped quickly while a page is searched.
_SKIPPED = (
    r"<(?:!--(?:[^-]+|-(?!->))*+-->"
    rf"|script(?=[\s>/]){_ATTRS}>{text_before(r'/script\s*>')}</script\s*>"
    rf"|style(?=[\s>/]){_ATTRS}>{text_before(r'/style\s*>')}</style\s*>)"
)


def shown_before(tag: str) -> str:
    """Like :func:`text_before`, but a ``tag`` in hidden text doesn't count."""
    return rf"(?:[^<]+|{_SKIPPED}|<(?!{tag}))*+"


# The first table that a page shows, as group 1.  It ends with its end tag, or with "<table"
# where another table starts inside it.
_TABLE_START, _TABLE_END = start_tag("table")[1:], r"/table\s*>"
TABLE = (
    rf"(?is)^{shown_before(_TABLE_START)}(<{_TABLE_START}{shown_before(f'{_TABLE_END}|{_TABLE_START}')}"
    rf"<(?:{_TABLE_END}|table(?={_ATTRS}>{shown_before(_TABLE_END)}<)))"
)

# Any remaining tag inside a cell.
TAG = rf"<{_ATTRS}>"

# White space as JavaScript's String.prototype.trim sees it: ASCII space, tab, line
# breaks, vertical tab, form feed, Unicode space separators (which include U+00A0),
# U+2028, U+2029 and U+FEFF.  Once as characters, once as a pattern.
SPACES = (" \t\n\x0b\f\r\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
          "\u200a\u202f\u205f\u3000\u2028\u2029\ufeff")
WS = r"[\s\p{Zs}\x{2028}\x{2029}\x{FEFF}]"

# The four entities of the input contract, decoded in this order (&amp; last so that
# "&amp;lt;" becomes the text "&lt;").
ENTITIES = (("&nbsp;", "\u00a0"), ("&lt;", "<"), ("&gt;", ">"), ("&amp;", "&"))

TH = element("th")
TR = element("tr")
TD = element("td")


def strip_empty_comments(html: Column) -> Column:
    """Remove the comments without text that page frameworks leave in most tables."""
    return F.replace(html, F.lit("<!---->"), F.lit(""))


def strip_hidden(html: Column, bare: Column) -> Column:
    """Remove comments, scripts and styles from a piece of a page.

    ``bare`` is the same piece after :func:`strip_empty_comments`.  It mostly holds nothing else
    to remove, and then no pattern is searched.
    """
    more = F.contains(bare, F.lit("<!--")) | F.contains(bare, F.lit("<s")) | F.contains(bare, F.lit("<S"))
    return F.when(more, F.regexp_replace(html, HIDDEN, "")).otherwise(bare)


def cell_text(inner_html: Column) -> Column:
    """Visible text of a cell: tags removed, entities decoded, ends trimmed.

    Inner spaces and case are kept, and an empty cell gives ''.
    """
    text = F.regexp_replace(inner_html, TAG, "")
    for entity, char in ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(char))
    return F.btrim(text, F.lit(SPACES))


def cell_texts(cells: Column) -> Column:
    """Visible texts of one row's cells, given their inner HTML.

    Most rows hold neither a tag nor an entity, and their cells only need trimming.
    """
    joined = F.array_join(cells, "")
    marked = F.contains(joined, F.lit("<")) | F.contains(joined, F.lit("&"))
    return F.when(marked, F.transform(cells, cell_text)).otherwise(
        F.transform(cells, lambda cell: F.btrim(cell, F.lit(SPACES))))


def first_table(page: Column) -> Column:
    """The first <table> element that a page shows, or ''.  Hidden text in it stays.

    A table that holds another one is cut where that one starts.
    """
    return F.regexp_extract(page, TABLE, 1)


def has_nested_table(table: Column) -> Column:
    """Whether another table starts inside a table found by :func:`first_table`."""
    return F.right(table, F.lit(6)).rlike("(?i)<table$")


def header_texts(table: Column) -> Column:
    """Texts of every <th> of the table in document order, wherever they stand."""
    # Mostly no </th> follows the first <td>, and then only the text before that is searched.
    before, after = F.substring_index(table, "<td", 1), F.substring_index(table, "</th", -1)
    ahead = F.octet_length(before) + F.octet_length(after) >= F.octet_length(table)
    capitals = F.contains(table, F.lit("</T")) | F.contains(table, F.lit("</tH"))
    part = F.when(ahead & ~capitals, before).otherwise(table)
    return F.transform(F.regexp_extract_all(part, F.lit(TH), 1), cell_text)


def table_rows(table: Column) -> Column:
    """Inner HTML of every <tr> of the table, in order."""
    return F.regexp_extract_all(table, F.lit(TR), 1)


def row_cells(rows: Column) -> Column:
    """Given ``table_rows``, for each <tr> after the first the texts of its <td> cells."""
    # Each step mentions its input once, as Spark would search the table or row again at every mention.
    body = F.filter(rows, lambda _, i: i > 0)
    cells = F.transform(body, lambda row: F.regexp_extract_all(row, F.lit(TD), 1))
    return F.transform(cells, cell_texts)
