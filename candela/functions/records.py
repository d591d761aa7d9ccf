"""Validation and parsing of log record values.

A value is parsed once, into a VARIANT, and every trade field is read from
it with a check of its JSON type: a quoted price or text in ``trade_id`` is
a wrong type, not a number, and a non-text symbol is not a symbol. This is
stricter than ``from_json``, which silently turns numbers into text for
string fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from candela.schemas import PAYLOAD_FIELDS

# Record outcomes, in the order they are tested.
OUTCOMES = ("empty", "malformed", "missing_field", "bad_time", "ok")

# JSON value kinds (VARIANT type names) accepted for each declared type.
_INTEGER = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_NUMBER = _INTEGER + ("FLOAT", "DOUBLE")


def _json_kind(doc: Column, field: str) -> Column:
    """JSON type name of a top-level field; null when absent, VOID for null."""
    return F.schema_of_variant(F.variant_get(doc, f"$.{field}", "variant"))


def _kind_ok(field: str, kind: Column) -> Column:
    """True when a present, non-null JSON value has the field's type."""
    t = PAYLOAD_FIELDS[field].simpleString()
    if t == "string":
        return kind == "STRING"
    if t == "bigint":
        return kind.isin(*_INTEGER)
    return kind.isin(*_NUMBER) | kind.startswith("DECIMAL(")


def payload_kind_ok(doc: Column, field: str) -> Column:
    """True when a trade field of a parsed object has its declared type."""
    return _kind_ok(field, _json_kind(doc, field))


#: Follows a text in the array that it is parsed in.
_END = "\u241e end of text"


def parse_object(rows, text: Column):
    """Add ``_doc``: the JSON object that a text is, as a VARIANT; null unless
    the whole text is one object.

    Spark's parser stops at the end of the first value. So the text is parsed
    as the first element of an array with a known second one, which whatever
    follows the object would displace. One-element explodes materialise both
    steps once per row. As plain projections, Catalyst would inline the parse
    into every field expression and into filters pushed below it, parsing each
    value ~20 times.
    """
    array = F.concat(F.lit("["), text, F.lit(f', "{_END}"]'))
    opened = F.when(text.rlike(r"\A\s*\{"), array)
    parsed = rows.select("*", F.explode(F.array(F.try_parse_json(opened))).alias("_array"))
    whole = F.try_variant_get("_array", "$[1]", "string") == _END
    first = F.when(whole, F.variant_get("_array", "$[0]", "variant"))
    return parsed.select("*", F.explode(F.array(first)).alias("_doc")).drop("_array")


def with_payload(records, value_col: str = "value"):
    """Add ``_text``, ``_utf8``, ``_doc`` (the parsed VARIANT) and the
    per-field JSON kinds ``_k_<field>``.

    ``value_col`` is the binary record value. Internal helper columns start
    with an underscore and are dropped by the callers.
    """
    text = F.col(value_col).cast("string")
    out = parse_object(records.select("*", text.alias("_text"), F.is_valid_utf8(text).alias("_utf8")), F.col("_text"))
    return out.select("*", *[_json_kind(F.col("_doc"), f).alias(f"_k_{f}") for f in PAYLOAD_FIELDS])


def materialize(df):
    """The same rows, behind a one-element explode.

    Filters on the result (``reason == 'ok'``) then apply to finished rows.
    Without the barrier Catalyst pushes them below the projections that
    compute the fields and inlines those expressions into the filter, so
    every JSON lookup and the time parse would run two to six times.
    """
    row = F.explode(F.array(F.struct(*[F.col(c) for c in df.columns]))).alias("_row")
    return df.select(row).select("_row.*")


def _field_ok(field: str, text_numbers: bool = False) -> Column:
    kind = F.col(f"_k_{field}")
    ok = kind.isNull() | (kind == "VOID") | _kind_ok(field, kind)
    return ok | F.col(field).isNotNull() if text_numbers else ok


#: Text that holds a number, and one that holds a trade id.
NUMBER_TEXT = r"\A\s*[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\s*\z"
ID_TEXT = r"\A\s*\d+\s*\z"


def _number_in_text(field: str) -> Column:
    """The number that a field's text holds; null if it holds none, or one that
    does not fit the field's type."""
    text = F.try_variant_get(F.col("_doc"), f"$.{field}", "string")
    dtype = PAYLOAD_FIELDS[field].simpleString()
    whole = F.when(text.rlike(ID_TEXT if dtype == "bigint" else NUMBER_TEXT), F.regexp_replace(text, r"\s", ""))
    return F.when(F.col(f"_k_{field}") == "STRING", whole.try_cast(dtype))


def payload_field_exprs(text_numbers: bool = False) -> dict[str, Column]:
    """The eight trade fields by name, null when absent, null or of the
    wrong JSON type; needs :func:`with_payload` columns. With ``text_numbers``,
    numbers may come as text."""
    exprs = {}
    for field, dtype in PAYLOAD_FIELDS.items():
        kind = F.col(f"_k_{field}")
        typed = F.try_variant_get(F.col("_doc"), f"$.{field}", dtype.simpleString())
        exprs[field] = F.when(_kind_ok(field, kind), typed)
        if text_numbers and dtype.simpleString() != "string":
            exprs[field] = F.coalesce(exprs[field], _number_in_text(field))
    return exprs


def payload_fields(text_numbers: bool = False) -> list[Column]:
    return [expr.alias(name) for name, expr in payload_field_exprs(text_numbers).items()]


def outcome(value_col: str = "value", text_numbers: bool = False) -> Column:
    """First applicable outcome of a record; needs :func:`with_payload`
    columns plus the typed fields of :func:`payload_fields` and
    ``exchange_instant`` (the parsed exchange time).

    empty: null or empty value. malformed: not UTF-8, not a JSON object, or a
    trade field of the wrong JSON type. missing_field: no symbol or trade_id.
    bad_time: no ISO-8601 exchange_time. ok: everything else.
    """
    value = F.col(value_col)
    doc = F.col("_doc")
    types_ok = F.lit(True)
    for field in PAYLOAD_FIELDS:
        types_ok = types_ok & _field_ok(field, text_numbers)
    return (
        F.when(value.isNull() | (F.octet_length(value) == 0), F.lit("empty"))
        .when(~F.col("_utf8") | doc.isNull() | ~types_ok, F.lit("malformed"))
        .when(F.col("symbol").isNull() | F.col("trade_id").isNull(), F.lit("missing_field"))
        .when(F.col("exchange_instant").isNull(), F.lit("bad_time"))
        .otherwise(F.lit("ok"))
    )
