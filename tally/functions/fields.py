"""Column expressions that split delimited lines into fields and parse numbers.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; no Python touches a row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field after its leading comma: either a quoted field (opening quote,
# any run of non-quotes or doubled quotes, then an optional closing quote and
# whatever follows it up to the next comma) or a plain run of non-commas.
# The repeats are possessive: they never give characters back, so the matcher keeps no
# stack for them and a field may hold any number of doubled quotes.
CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+(?:"[^,]*+)?|[^,]*+)'

# Optional sign and decimal digits, with white space around them.
SIGNED_INTEGER = r"^\s*([+-]?[0-9]+)\s*$"
# Decimal digits only, with white space around them.
UNSIGNED_INTEGER = r"^\s*([0-9]+)\s*$"


def strip_one_cr(line: Column) -> Column:
    """Drop a single trailing carriage return, left over from CRLF files."""
    return F.when(line.endswith("\r"), F.substr(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def unquote(field: Column) -> Column:
    """Value of one raw CSV field: enclosing quotes removed, doubled quotes halved,
    text after the closing quote kept; fields not starting with a quote unchanged."""
    body = F.regexp_extract(field, r'^"([^"]*+(?:""[^"]*+)*+)', 1)
    after_close = F.substr(field, F.length(body) + 3, F.lit(1 << 30))
    # The usual case, "text" with no other quote inside, needs no regular expression.
    plain = field.endswith('"') & (F.length(field) >= 2) & (F.locate('"', field, 2) == F.length(field))
    return (
        F.when(~field.startswith('"'), field)
        .when(plain, F.substr(field, F.lit(2), F.length(field) - 2))
        .otherwise(F.concat(F.replace(body, F.lit('""'), F.lit('"')), after_close))
    )


def raw_csv_fields(line: Column) -> Column:
    """Quote-aware split of one CSV line into its raw fields, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), 1)


def csv_fields(line: Column) -> Column:
    """Quote-aware split of one CSV line into an array of field values."""
    return F.transform(raw_csv_fields(line), unquote)


def comma_fields(line: Column) -> Column:
    """Split on every comma, ignoring quotes; trailing empty fields are kept."""
    return F.split(line, ",", -1)


def field_at(fields: Column, index: int, empty_as_null: bool = True) -> Column:
    """Zero-based field; null when the line is shorter (and, optionally, when empty)."""
    value = F.get(fields, index)
    if empty_as_null:
        return F.when(value != "", value)
    return value


def int_or_null(text: Column, dtype: str = "bigint", signed: bool = True) -> Column:
    """Integer when the trimmed text is digits (with an optional sign), else null.

    Values outside the target type are null as well.
    """
    pattern = SIGNED_INTEGER if signed else UNSIGNED_INTEGER
    digits = F.regexp_extract(text, pattern, 1)
    return F.when(text.rlike(pattern), digits.try_cast(dtype))


def int_or_zero(text: Column, dtype: str = "bigint") -> Column:
    """Integer as in int_or_null, with every failure counted as 0."""
    return F.coalesce(int_or_null(text, dtype), F.lit(0).cast(dtype))


def int_or_fail(text: Column, what: str, dtype: str = "bigint") -> Column:
    """Integer as in int_or_null; any failure stops the job with an error naming `what`."""
    return F.coalesce(
        int_or_null(text, dtype),
        F.raise_error(F.concat(F.lit(f"invalid {what}: "), F.coalesce(text, F.lit("<missing>")))).cast(dtype),
    )
