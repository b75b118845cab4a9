"""XML payload functions for device events, all evaluated in the JVM.

A payload holds ``nv`` elements, each naming a value with attributes ``n``
and ``v``.  Elements may sit at any depth, attributes may come in either
order and quote style, and payloads can be cut off in transit.

* :func:`payload_ok` tells whether a payload is one well-formed document.
* :func:`nv_elements` lists every ``nv`` element at any depth, in document
  order, as ``array<struct<name, value>>`` with XML entities decoded.
* :func:`attribute` looks a key up: the value
  of the last element whose name or value contains the key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.numbers import strict_decimal, strict_integer

# Markup that may legally hold '<' characters: comments, processing
# instructions (the XML declaration included) and CDATA sections.
NON_ELEMENT_MARKUP = r"(?s)<!--.*?-->|<\?.*?\?>|<!\[CDATA\[.*?\]\]>"
# Any start, end or empty-element tag; quoted attribute values may hold '>'.
# Possessive quantifiers keep the matcher from recursing, so a tag of any length is safe.
ANY_TAG = r"""</?[^\s/>!?]++(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""
# An nv start or empty-element tag.
NV_TAG = r"""<nv(?=[\s/>])(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""

_PERMISSIVE = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
}
NV_SCHEMA = "nv array<struct<_n:string,_v:string>>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def markup_free(payload: Column | str) -> Column:
    """The payload without comments, processing instructions and CDATA sections."""
    return F.regexp_replace(_col(payload), F.lit(NON_ELEMENT_MARKUP), F.lit(""))


def element_tags(body: Column | str) -> Column:
    """Every start, end and empty-element tag of a markup-free payload, in order."""
    return F.regexp_extract_all(_col(body), F.lit(ANY_TAG), 0)


def payload_ok(
    payload: Column | str, body: Column | str | None = None, tags: Column | str | None = None
) -> Column:
    """True when the text is one well-formed XML document, else false (never NULL).

    The XML reader checks syntax, nesting and escaping up to the end of the
    root element.  It stops there, so a second pass over the tags makes sure
    the root element closes only at the last tag and that nothing but white
    space, comments or processing instructions follows it.  ``body`` and
    ``tags`` may be passed in when they are already computed.
    """
    payload = _col(payload)
    parsed = F.from_xml(payload, "_corrupt_record string", _PERMISSIVE)
    # a NULL result counts as unreadable; the parse is referenced once
    flagged = F.coalesce(parsed, F.struct(F.lit("unreadable").alias("_corrupt_record")))
    syntax_ok = flagged["_corrupt_record"].isNull()

    body = markup_free(payload) if body is None else _col(body)
    tags = element_tags(body) if tags is None else _col(tags)
    # the root must close at the last tag: walk the tags, tracking depth
    root_closes_last = F.aggregate(
        tags,
        F.struct(F.lit(0).alias("depth"), F.lit(-1).alias("closed_at"), F.lit(0).alias("i")),
        lambda acc, tag: _step(acc, tag),
        lambda acc: acc["closed_at"] == acc["i"] - 1,
    )
    ends_with_tag = F.rtrim(body, F.lit(" \t\r\n")).endswith(F.coalesce(F.try_element_at(tags, F.lit(-1)), F.lit("<")))
    single_root = root_closes_last & ends_with_tag
    return F.coalesce(syntax_ok & single_root, F.lit(False))


def _step(acc: Column, tag: Column) -> Column:
    delta = F.when(tag.startswith("</"), -1).when(tag.endswith("/>"), 0).otherwise(1)
    depth = acc["depth"] + delta
    closed_at = F.when((acc["closed_at"] < 0) & (depth == 0), acc["i"]).otherwise(acc["closed_at"])
    return F.struct(depth.alias("depth"), closed_at.alias("closed_at"), (acc["i"] + 1).alias("i"))


def nv_elements(payload: Column | str, body: Column | str | None = None) -> Column:
    """Every ``nv`` element at any depth, in document order, as ``array<struct<name, value>>``.

    Start tags are picked out of the text, closed, wrapped in one root and
    read by the XML reader, which decodes entities.  An absent attribute is
    NULL, an empty one ''.  Meant for payloads that pass :func:`payload_ok`;
    ``body`` is the markup-free payload when it is already computed.
    """
    body = markup_free(payload) if body is None else _col(body)
    tags = F.regexp_extract_all(body, F.lit(NV_TAG), 0)
    closed = F.transform(tags, lambda t: F.regexp_replace(t, F.lit("/?>$"), F.lit("/>")))
    doc = F.concat(F.lit("<r>"), F.array_join(closed, ""), F.lit("</r>"))
    parsed = F.from_xml(doc, NV_SCHEMA, {"ignoreSurroundingSpaces": "false"})
    return F.transform(
        F.coalesce(parsed["nv"], F.array()),
        lambda e: F.struct(e["_n"].alias("name"), e["_v"].alias("value")),
    )


def _last_match(elements: Column | str, key: str, exact: bool) -> Column:
    """The last element whose name or value contains ``key`` (whose name equals it when ``exact``), or NULL.

    Elements are never NULL, so a NULL result means that nothing matched.
    """
    if exact:
        matches = F.filter(_col(elements), lambda e: e["name"] == key)
    else:
        matches = F.filter(_col(elements), lambda e: e["name"].contains(key) | e["value"].contains(key))
    return F.try_element_at(matches, F.lit(-1))


def attribute(elements: Column | str, key: str, exact: bool = False) -> Column:
    """Value ('' if absent) of the last element whose name or value contains ``key``; '' if none.

    With ``exact=True`` only an element named exactly ``key`` matches.
    """
    last = _last_match(elements, key, exact)
    return F.when(last.isNull(), F.lit("")).otherwise(F.coalesce(last["value"], F.lit("")))


def attribute_int(elements: Column | str, key: str, dtype: str = "int", exact: bool = False) -> Column:
    """Integer attribute: 0 when no element matches, NULL when the value is not integer text."""
    last = _last_match(elements, key, exact)
    return F.when(last.isNull(), F.lit(0).cast(dtype)).otherwise(
        strict_integer(F.coalesce(last["value"], F.lit("")), dtype)
    )


def attribute_double(elements: Column | str, key: str, exact: bool = False) -> Column:
    """Decimal attribute: 0.0 when no element matches, NULL when the value is not a number."""
    last = _last_match(elements, key, exact)
    return F.when(last.isNull(), F.lit(0.0)).otherwise(
        strict_decimal(F.coalesce(last["value"], F.lit("")))
    )
