"""Campaign tags of a landing: the JSON query parameters logged with each session."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Top-level keys read from the landing's query parameters, in output order.
CAMPAIGN_FIELDS = (
    "fbclid",
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "utm_content",
    "utm_term",
    "ad_id",
    "ad_channel",
)

# The attribution key is the first non-NULL of these fields; '' counts as a value.
KEY_FIELDS = ("ad_id", "utm_content", "utm_campaign")


def parse_params(col: Column) -> Column:
    """Variant of the JSON text; NULL for invalid JSON or an object with a repeated key.

    The parser stops after the first value, so text that goes on is told by what it parses to
    inside brackets and inside an object: only a single value is valid in both.
    """
    inside = F.try_parse_json(F.concat(F.lit("["), col, F.lit("]"))).isNotNull()
    under = F.try_parse_json(F.concat(F.lit('{"v":'), col, F.lit("}"))).isNotNull()
    return F.when(inside & under, F.try_parse_json(col))


def field(parsed: Column, name: str) -> Column:
    """Text of a top-level key: strings as they are, booleans as JSON text. Numbers lose their
    trailing zeros and exponents; ``with_campaign_fields`` restores them."""
    return F.try_variant_get(parsed, f"$.{name}", "string")


def _as_written(source: Column, name: str, value: Column) -> Column:
    """The digits of a numeric ``value`` as the text has them; any other value itself.

    Only the key of the outermost object counts: the text is cut at every such key, and brackets
    outside of strings tell how deep each cut lies."""

    def brackets(text: Column, kind: str) -> Column:
        return F.length(F.regexp_replace(text, kind, ""))

    def cut(state: Column, part: Column) -> Column:
        number = F.when(state["depth"] == 1, F.regexp_extract(part, r"^-?[0-9][0-9.eE+-]*", 0))
        bare = F.regexp_replace(part, r'"(?:[^"\\]|\\.)*+"', "")
        depth = state["depth"] + brackets(bare, r"[^{\[]") - brackets(bare, r"[^}\]]")
        return F.struct(depth.alias("depth"), F.coalesce(state["number"], number).alias("number"))

    start = F.struct(F.lit(0).alias("depth"), F.lit(None).cast("string").alias("number"))
    number = F.aggregate(F.split(source, rf'"{name}"\s*:\s*'), start, cut)["number"]
    double = value.try_cast("double")
    return F.when(double.isNotNull(), F.when(number.try_cast("double") == double, number).otherwise(value)).otherwise(value)


def campaign_field(source: Column, name: str) -> Column:
    """One campaign field of the JSON text ``source``."""
    return _as_written(source, name, field(parse_params(source), name))


def with_campaign_fields(
    df: DataFrame, source: str = "query_parameters", key_name: str | None = None
) -> DataFrame:
    """Add the eight campaign fields (and optionally the derived key) parsed from ``source``.

    The variant is dropped straight away so that later DISTINCT and joins see only strings.
    """
    tmp = "__qp"
    out = df.withColumn(tmp, parse_params(F.col(source)))
    out = out.select("*", *[_as_written(F.col(source), k, field(F.col(tmp), k)).alias(k) for k in CAMPAIGN_FIELDS])
    if key_name:
        out = out.withColumn(key_name, F.coalesce(*[F.col(k) for k in KEY_FIELDS]))
    return out.drop(tmp)
