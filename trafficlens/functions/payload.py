"""Decoding message payloads into typed fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT_FIELD = "_corrupt_record"


def decode_utf8(binary: Column) -> Column:
    """Bytes to text; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))


def has_text(text: Column) -> Column:
    """Whether there is anything but white space; false for null."""
    return F.coalesce(F.btrim(text, F.lit(" \t\r\n")) != "", F.lit(False))


def _is_one_value(text: Column) -> Column:
    """Whether ``text``, an object with perhaps more behind it, is a single JSON value.

    Only text with a brace before its end can be more, so only such text is looked into: as the first element of an
    array, it must leave the second one, which holds a number that the text can't know.
    """
    number = F.xxhash64(text)
    array = F.from_json(F.concat(F.lit("["), text, F.lit(',{"end":'), number.cast("string"), F.lit("}]")), "array<struct<end: bigint>>")
    alone = F.coalesce((F.size(array) == 2) & (F.try_element_at(array, F.lit(2))["end"] == number), F.lit(False))
    return F.when(F.instr(text, "}") < F.length(F.rtrim(text)), alone).otherwise(F.lit(True))


def _is_object(text: Column, parsed: Column) -> Column:
    """Whether ``text`` is one JSON object and nothing else; ``parsed`` is what ``_parse_whole`` made of it."""
    return parsed["end"].isNotNull() & parsed["v"].isNotNull() & (text.startswith("{") | text.rlike(r"^\s*\{")) & _is_one_value(text)


def _written_number(text: Column, name: str, value: Column) -> Column:
    """``value`` of a text field as it is written in ``text`` if it is a number there, such as 1.50 or 1e5."""
    written = F.regexp_extract(text, rf'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    may_be = (value < ":") & ~value.contains(":")  # spares most texts the search
    return F.when(may_be & value.rlike(r"^-?[0-9]+([.][0-9]+(E-?[0-9]+)?)?$") & (written != ""), written).otherwise(value)


def _parse_whole(text: Column, schema: T.DataType) -> Column:
    """Parse ``text`` as the value of a wrapper object whose last field, ``end``, is missed if anything follows it."""
    fields = [T.StructField("v", schema), T.StructField("end", T.IntegerType()), T.StructField(CORRUPT_FIELD, T.StringType())]
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD, "allowSingleQuotes": "false"}
    return F.from_json(F.concat(F.lit('{"v":'), text, F.lit(',"end":1}')), T.StructType(fields), options)


def parse_json_object(text: Column, schema: T.StructType) -> Column:
    """Parse ``text`` as one JSON object with ``schema``.

    Fields match by exact, case-sensitive name; unknown fields are ignored and
    missing ones are null. A number in a text field keeps its written text. A
    field of the wrong type (text or a fraction for an integer, a number beyond
    32 bits) becomes null while the other fields are still parsed, and the
    struct's ``_corrupt_record`` holds the raw text. Text that is not one JSON
    object, such as one with more text after it or with single quotes, is marked
    the same way, with every field null. Empty text and null give null fields.
    """

    def value(p: Column, f: T.StructField) -> Column:
        return _written_number(text, f.name, p["v"][f.name]) if f.dataType == T.StringType() else p["v"][f.name]

    def fields(p: Column) -> Column:
        found = [value(p, f).alias(f.name) for f in schema.fields]
        corrupt = F.when((p.isNull() | p[CORRUPT_FIELD].isNotNull()) & has_text(text), text)
        return F.struct(*found, corrupt.alias(CORRUPT_FIELD))

    objects = F.filter(F.array(_parse_whole(text, schema)), lambda p: _is_object(text, p))
    return F.element_at(F.transform(F.array(F.try_element_at(objects, F.lit(1))), fields), 1)


def parsed_fields(text: Column, schema: T.StructType) -> Column:
    """A generator expression yielding the fields of ``parse_json_object`` as columns.

    Use it as ``df.select(..., parsed_fields(text, schema))``. The parse runs
    once per row inside the generator, so filters and window expansion on the
    parsed fields cannot copy the parse into several places of the plan.
    """
    return F.inline(F.array(parse_json_object(text, schema)))


def is_json_object(text: Column) -> Column:
    """True when ``text`` is one JSON object (NaN values accepted, as the parser accepts them)."""
    parsed = F.array(_parse_whole(text, T.MapType(T.StringType(), T.StringType())))
    return F.coalesce(F.exists(parsed, lambda p: _is_object(text, p)), F.lit(False))


def corrupt_reason(text: Column) -> Column:
    """Why a corrupt payload was rejected: 'not_json' or 'bad_type'."""
    return F.when(is_json_object(text), F.lit("bad_type")).otherwise(F.lit("not_json"))


def to_json_keep_nulls(struct: Column) -> Column:
    """A struct as JSON text with every field written, nulls as ``null``."""
    return F.to_json(struct, {"ignoreNullFields": "false"})
