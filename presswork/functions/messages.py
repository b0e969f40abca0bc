"""JSON message encoding and decoding as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from presswork.schemas import ARTICLE_FIELDS, MESSAGE_VALUE_SCHEMA

DECODED_FIELDS = [f.name for f in MESSAGE_VALUE_SCHEMA.fields]


def encode_value(spider: Column | None = None) -> Column:
    """JSON object of the record fields (plus ``spider`` when given).

    Null fields and null array elements are written as JSON null, never
    omitted, so decoding gives the record back exactly.
    """
    cols = [F.col(f) for f in ARTICLE_FIELDS]
    if spider is not None:
        cols.append(spider.alias("spider"))
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def null_key() -> Column:
    """Messages carry no key."""
    return F.lit(None).cast("string")


def parse_value(value: Column) -> Column:
    """The JSON values of a message's known fields, as ``array<struct<variant...>>``.

    The value is parsed as the first item of an array whose second item is
    null, so text after the object, a second object or a cut one leaves
    something other than these two items; :func:`decoded_fields` checks that.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    items = "array<struct<" + ", ".join(f"{f}: variant" for f in DECODED_FIELDS) + ">>"
    return F.from_json(F.concat(F.lit("["), value, F.lit("\n,null]")), items, strict)


def decoded_fields(value: Column, parsed: Column) -> list[Column]:
    """The article fields, ``spider`` and ``corrupt`` from :func:`parse_value`'s result.

    Text that is not one JSON object gives null fields; a wrongly typed field
    is null while the others are kept; both set ``corrupt``. A null value
    gives null fields with ``corrupt`` false.
    """
    one_object = F.coalesce((F.size(parsed) == 2) & F.get(parsed, F.lit(0)).isNotNull() & F.get(parsed, F.lit(1)).isNull(), F.lit(False))
    fields, valid = [], one_object
    for field in MESSAGE_VALUE_SCHEMA.fields:
        found = F.get(parsed, F.lit(0)).getField(field.name)
        kinds = ["ARRAY<STRING>", "ARRAY<VOID>"] if field.name == "article" else ["STRING"]
        right = F.coalesce(F.schema_of_variant(found).isin("VOID", *kinds), F.lit(True))
        valid = valid & right
        typed = F.try_variant_get(found, "$", field.dataType.simpleString())
        fields.append(F.when(one_object & right, typed).alias(field.name))
    return [*fields, (value.isNotNull() & ~valid).alias("corrupt")]
