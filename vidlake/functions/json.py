"""Strict parsing of landed response bodies.

Spark's JSON reader stops after the first complete value and ignores what
follows, so ``{"a": 1} trailing`` would parse. A body counts as a complete
JSON object only when it parses as the first element of an array whose
second element is a marker object appended after the body: anything left
over after the object, a cut-off object, HTML or a non-object value makes
the array unreadable or shifts the marker.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidlake.schemas import END_MARK

# Reader options: reject JSON extensions that Spark accepts by default.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}

_SUFFIX = ',{"%s":true}]' % END_MARK


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it.

    Catalyst copies an aliased expression into every place that refers to
    it; passing the value through a one-element array and a lambda keeps a
    costly parse from running once per reference.
    """
    return F.get(F.transform(F.array(value), body), 0)


def parse_body(body: Column, schema: T.StructType) -> Column:
    """Parse ``body`` with ``schema``; NULL unless it is one complete JSON object.

    The objects of its ``items`` array are read one by one, so an element that
    is no object has NULL fields and leaves its neighbours as they are.
    """
    items = schema["items"].dataType.elementType if "items" in schema.names else None
    as_text = T.ArrayType(T.StringType())
    fields = [T.StructField(f.name, as_text) if f.name == "items" else f for f in schema.fields]
    marked = T.StructType([*fields, T.StructField(END_MARK, T.BooleanType(), True)])
    parsed = F.from_json(F.concat(F.lit("["), body, F.lit(_SUFFIX)),
                         T.ArrayType(marked, True), JSON_OPTIONS)

    def complete_object(arr: Column) -> Column:
        first = F.get(arr, 0)
        complete = ((F.size(arr) == 2) & first.isNotNull()
                    & first.getField(END_MARK).isNull()
                    & F.coalesce(F.get(arr, 1).getField(END_MARK), F.lit(False)))
        if items is not None:
            first = first.withField("items", F.transform(
                first.getField("items"), lambda item: F.from_json(item, items, JSON_OPTIONS)))
        return F.when(complete, first)

    return bind(parsed, complete_object)


def good_docs(body: Column, schema: T.StructType) -> Column:
    """An array holding the parsed body if it is a complete object without error, else empty.

    Exploding it keeps good responses without a filter that would parse again.
    """
    return F.filter(F.array(parse_body(body, schema)),
                    lambda d: d.isNotNull() & d.getField("error").isNull())


def with_parsed_body(df: DataFrame, schema: T.StructType, out: str = "doc",
                     only_if: Column | None = None) -> DataFrame:
    """``df`` without ``body`` plus its parsed body as column ``out`` (NULL if not an object).

    The parse sits in a one-row explode, so it runs once per row however
    many expressions later read ``out``. With ``only_if`` the body is parsed
    only where that condition holds.
    """
    doc = parse_body(F.col("body"), schema)
    if only_if is not None:
        doc = F.when(only_if, doc)
    keep = [c for c in df.columns if c != "body"]
    return df.select(*keep, F.explode(F.array(doc)).alias(out))


def error_reason(doc: Column) -> Column:
    """``error.errors[0].reason`` of a parsed body."""
    return F.get(doc.getField("error").getField("errors"), 0).getField("reason")


def error_message(doc: Column) -> Column:
    return doc.getField("error").getField("message")


def response_status(doc: Column, http_status: Column) -> Column:
    """Label a response: quota, api_error, http_error, bad_body or ok.

    An error object in a readable body wins over the HTTP status, so a quota
    error is told apart from other failures whatever status it came with.
    """
    err = doc.getField("error")
    return (F.when(err.isNotNull() & (error_reason(doc) == "quotaExceeded"), F.lit("quota"))
            .when(err.isNotNull(), F.lit("api_error"))
            .when(http_status != 200, F.lit("http_error"))
            .when(doc.isNull(), F.lit("bad_body"))
            .otherwise(F.lit("ok")))


def is_good(doc: Column, http_status: Column) -> Column:
    """HTTP 200 and a complete JSON object without an error field."""
    return (http_status == 200) & doc.isNotNull() & doc.getField("error").isNull()
