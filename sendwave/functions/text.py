"""Text and JSON expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def html_escape(col: Column) -> Column:
    """Escape the five HTML-special characters, ampersand first."""
    out = F.replace(col, F.lit("&"), F.lit("&amp;"))
    for ch, ent in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        out = F.replace(out, F.lit(ch), F.lit(ent))
    return out


def parse_json(text: Column) -> Column:
    """The text as a variant; NULL unless it is one JSON value and nothing else.

    Of a key that an object repeats, the last value counts.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops after the first complete value. Text that goes on after it, or closes the bracket around it
    # early, cannot be read both as the only element of a list and as the member of an object.
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    alone = member.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    return F.when(alone, F.try_variant_get(listed, "$[0]", "variant"))


def json_string_member(doc: Column, member: str) -> Column:
    """The string value of a top-level JSON member, else NULL.

    NULL when the text is NULL or not JSON, when it is not an object, when the
    member is absent, and when its value is not a JSON string.
    """
    value = F.try_variant_get(parse_json(doc), f"$.{member}", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def is_json_string(value: Column) -> Column:
    """True when a variant holds a JSON string."""
    return F.coalesce(F.schema_of_variant(value) == "STRING", F.lit(False))
