"""JSON payload expressions: parse a response body, judge it, tag it.

Parsing uses Spark's VARIANT type (``try_parse_json``/``try_variant_get``), so every field is read
from the binary form in the JVM; nothing runs in Python. An expression over a parsed body repeats the
parsing for each field it reads, unless the body is parsed inside :func:`with_parsed`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from stratus.functions.columns import try_strict_date
from stratus.schemas import PAYLOAD_MEASURES

# Reasons a successful response cannot become silver rows, in the order they are tested.
NOT_JSON, NO_DAILY, SHORT_ARRAY, BAD_DATE = "not_json", "no_daily", "short_array", "bad_date"
DEFECT_REASONS = [NOT_JSON, NO_DAILY, SHORT_ARRAY, BAD_DATE]


_END = "end of document"


def with_parsed(value: Column, read: Callable[[Column], Column]) -> Column:
    """``read`` applied to a value that is computed once, however often ``read`` uses it."""
    return F.element_at(F.transform(F.array(value), read), 1)


def parse(body: Column | str) -> Column:
    """VARIANT of a JSON text, NULL when the text is not one valid JSON value from end to end.

    Spark's parser stops after the first value and ignores what follows, such as the rest of a
    second document. So the text is parsed as the first of two elements, and the second must be there.
    """
    text = F.col(body) if isinstance(body, str) else body
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f', "{_END}"]')))
    whole = lambda v: F.when(F.try_variant_get(v, "$[1]", "string") == _END, F.try_variant_get(v, "$[0]", "variant"))
    return with_parsed(both, whole)


def as_object(doc: Column) -> Column:
    """Top-level fields of a parsed document, NULL unless it is a JSON object."""
    return F.try_variant_get(doc, "$", "map<string,variant>")


def city_tag(doc: Column) -> Column:
    """Top-level ``city_name`` of a parsed document, NULL when absent."""
    return F.try_variant_get(doc, "$.city_name", "string")


def daily_array(doc: Column, name: str, element: str = "double") -> Column:
    """One array of the ``daily`` block; integer-looking numbers read as doubles."""
    return F.try_variant_get(doc, f"$.daily.{name}", f"array<{element}>")


def typed_document(doc: Column) -> list[Column]:
    """The typed bronze columns: city tag and the five daily arrays."""
    return [city_tag(doc).alias("city_name"), daily_array(doc, "time", "string").alias("time")] + [
        daily_array(doc, m).alias(m) for m in PAYLOAD_MEASURES
    ]


def defect(doc: Column) -> Column:
    """First reason the parsed document cannot be flattened, or NULL when it can.

    ``not_json``: not a JSON object. ``no_daily``: ``daily`` or ``daily.time`` missing.
    ``short_array``: a measure array missing or shorter than ``time``. ``bad_date``: a
    ``time`` element that is not a valid ``yyyy-MM-dd`` date. An empty ``time`` is fine.
    """
    time = daily_array(doc, "time", "string")
    n = F.size(time)
    short = None
    for m in PAYLOAD_MEASURES:
        arr = daily_array(doc, m)
        cond = arr.isNull() | (F.size(arr) < n)
        short = cond if short is None else (short | cond)
    bad_date = F.exists(time, lambda t: try_strict_date(t).isNull())
    return (
        F.when(as_object(doc).isNull(), F.lit(NOT_JSON))
        .when(time.isNull(), F.lit(NO_DAILY))
        .when((n > 0) & short, F.lit(SHORT_ARRAY))
        .when(bad_date, F.lit(BAD_DATE))
    )


def judged_document(body: Column | str) -> Column:
    """One struct per body: ``reason`` (see :func:`defect`) and the typed bronze columns."""
    return with_parsed(parse(body), lambda doc: F.struct(defect(doc).alias("reason"), *typed_document(doc)))


def tag_city(body: Column | str, name: Column | str) -> Column:
    """JSON text of the object with top-level ``city_name`` set to ``name``.

    Every other field is kept with its value; an earlier ``city_name`` is replaced.
    NULL when the body is not a JSON object.
    """
    name_col = F.col(name) if isinstance(name, str) else name
    name_value = F.try_variant_get(F.try_parse_json(F.to_json(F.struct(name_col.alias("v")))), "$.v", "variant")

    def tagged(fields: Column) -> Column:
        others = F.map_filter(fields, lambda k, _: k != F.lit("city_name"))
        return F.when(fields.isNotNull(), F.map_concat(others, F.create_map(F.lit("city_name"), name_value)))

    return F.to_json(with_parsed(as_object(parse(body)), tagged))
