"""Strict parsing of landed JSON fight lines into the typed fight table.

A landed line is good when, after trimming surrounding white space, it is one JSON
object whose known fields have the right JSON types:

* ``fightUUID`` a string, required;
* the four ids integers within 32-bit range, written without quotes or fraction;
  missing or null reads as 0;
* both rates numbers; missing or null reads as 0;
* ``endTimestamp`` an integer, required;
* name fields, when present, strings (or null).

Unknown fields are ignored and field order does not matter. Blank and all-space
lines are skipped: they are neither good nor rejected. Everything else is
rejected into a quarantine table with a short reason, so one bad line never
stops the job unless strict mode asks for that.

Parsing uses Spark's variant type (``try_parse_json``), which keeps each token's
JSON type, so type checks are exact and stay JVM-side; numbers are then read
through their decimal text so doubles come out bit-identical to the landed text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenaflow.schemas import FIGHT_FIELDS, ID_FIELDS, NAME_FIELDS, RATE_FIELDS

# White space trimmed around a line before parsing: space, tab, CR, LF, FF, VT.
LINE_WHITESPACE = " \t\r\n\f\u000b"

# A JSON number: its sign, whole part, fraction and exponent.
JSON_NUMBER = r"^(-?)(0|[1-9][0-9]*)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?\z"

# Variant type names of JSON integers and of all JSON numbers.
INTEGRAL_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
FLOAT_TYPES = ["FLOAT", "DOUBLE"]

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

LINE_COLUMNS = ["source_file", "line_no", "arrived_at"]


def _field(v: Column, name: str, as_type: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", as_type)


def _json_type(v: Column, name: str) -> Column:
    """Variant type name of a field; null when absent, ``VOID`` for a JSON null."""
    return F.schema_of_variant(_field(v, name, "variant"))


def _absent_or_null(t: Column) -> Column:
    return t.isNull() | (t == F.lit("VOID"))


def _is_integral(t: Column) -> Column:
    return t.isin(*INTEGRAL_TYPES)


def _is_number(t: Column) -> Column:
    return t.isin(*INTEGRAL_TYPES, *FLOAT_TYPES) | t.startswith("DECIMAL")


def _number_text(v: Column, name: str) -> Column:
    """A field's number as text, be it quoted or not; null for anything else."""
    text, kind = _field(v, name, "string"), _json_type(v, name)
    return F.when(_is_number(kind) | ((kind == "STRING") & text.rlike(JSON_NUMBER)), text)


def _whole_number(text: Column) -> Column:
    """The value of a JSON number as a bigint if it is whole, whatever way it is written; else null.

    Works on the digits, so no rounding makes a number whole.
    """
    sign, whole, fraction, power = (F.regexp_extract(text, JSON_NUMBER, i) for i in range(1, 5))
    digits = F.concat(whole, fraction)
    # An exponent of more than four digits leaves only zero within 64 bits.
    far = F.when(power.startswith("-"), -9999).otherwise(9999)
    shift = F.when(F.length(power) > 5, far).otherwise(F.coalesce(power.try_cast("int"), F.lit(0)))
    point = F.least(F.greatest(F.length(whole) + shift, F.lit(0)), F.lit(400))
    value = F.concat(sign, F.lit("0"), F.substring(F.rpad(digits, F.greatest(point, F.length(digits)), "0"), F.lit(1), point))
    rest = F.substring(digits, point + 1, F.length(digits))
    return F.when(F.ltrim(rest, F.lit("0")) == "", value.try_cast("bigint"))


def parse_fight_lines(
    lines: DataFrame, value: str = "value", missing_as_zero: bool = True, any_spelling: bool = False
) -> DataFrame:
    """Parse raw lines; keep the line's other columns, add the fight fields and ``reason``.

    ``reason`` is null for a good line and a short cause otherwise. Blank lines are
    dropped. Works on batch and streaming frames (projections and a filter only).
    Without ``missing_as_zero`` a missing id or rate stays null. With ``any_spelling`` a
    number counts by its value: it may be quoted, and an integer may have a zero fraction
    or an exponent.

    Each line is parsed once into a variant and each known field's JSON type is
    computed once, in its own projection; the checks and the typed values then read
    those columns instead of re-deriving them per check.
    """
    trimmed = F.btrim(F.col(value), F.lit(LINE_WHITESPACE))
    others = [c for c in lines.columns if c != value]
    # The variant parser reads the first JSON value and ignores what follows it; a
    # line must be that one value alone. Wrapped in brackets, a single value counts
    # as one array element, while trailing text or a second value fails to parse or
    # counts more (the closing-brace test covers text after a stray bracket).
    # As the value of a field it must parse too, which no text after a closed bracket does.
    single = (
        (F.json_array_length(F.concat(F.lit("["), trimmed, F.lit("]"))) == F.lit(1))
        & trimmed.endswith("}")
        & F.try_parse_json(F.concat(F.lit('{"x":'), trimmed, F.lit("}"))).isNotNull()
    )
    parsed = lines.filter(trimmed != F.lit("")).select(
        *[F.col(c) for c in others],
        F.col(value).alias("value"),
        F.try_parse_json(trimmed).alias("_v"),
        F.coalesce(single, F.lit(False)).alias("_single"),
    )
    v = F.col("_v")
    typed_cols = parsed.select(
        *others,
        "value",
        "_v",
        "_single",
        F.schema_of_variant(v).alias("_t_root"),
        *[_json_type(v, f).alias(f"_t_{f}") for f in FIGHT_FIELDS],
        *[
            (_whole_number(_number_text(v, f)) if any_spelling else _field(v, f, "bigint")).alias(f"_n_{f}")
            for f in [*ID_FIELDS, "endTimestamp"]
        ],
        *[(_number_text(v, f) if any_spelling else _field(v, f, "string")).alias(f"_r_{f}") for f in RATE_FIELDS],
    )

    def t(f: str) -> Column:
        return F.col(f"_t_{f}")

    def whole(f: str) -> Column:
        return F.col(f"_n_{f}").isNotNull() if any_spelling else _is_integral(t(f))

    checks: list[tuple[Column, str]] = [
        (v.isNull(), "not valid JSON"),
        (~F.col("_t_root").startswith("OBJECT"), "not a JSON object"),
        (~F.col("_single"), "text after the JSON object"),
        (_absent_or_null(t("fightUUID")), "fightUUID missing or null"),
        (t("fightUUID") != "STRING", "fightUUID is not a string"),
        (_absent_or_null(t("endTimestamp")), "endTimestamp missing or null"),
        (~whole("endTimestamp"), "endTimestamp is not an integer"),
    ]
    for f in ID_FIELDS:
        ok = _absent_or_null(t(f)) | (whole(f) & F.col(f"_n_{f}").between(INT32_MIN, INT32_MAX))
        checks.append((~ok, f"{f} is not a 32-bit integer"))
    for f in RATE_FIELDS:
        number = F.col(f"_r_{f}").isNotNull() if any_spelling else _is_number(t(f))
        checks.append((~(_absent_or_null(t(f)) | number), f"{f} is not a number"))
    for f in NAME_FIELDS:
        checks.append((~(_absent_or_null(t(f)) | (t(f) == "STRING")), f"{f} is not a string"))
    # The first failing check names the reason; a good line has none.
    reason = F.coalesce(*[F.when(failed, F.lit(text)) for failed, text in checks])

    typed = {
        "fightUUID": _field(v, "fightUUID", "string"),
        "endTimestamp": F.col("_n_endTimestamp"),
    }
    missing = F.lit(0 if missing_as_zero else None)
    for f in ID_FIELDS:
        typed[f] = F.coalesce(F.col(f"_n_{f}").try_cast("int"), missing.cast("int"))
    for f in RATE_FIELDS:
        typed[f] = F.coalesce(F.col(f"_r_{f}").try_cast("double"), missing.cast("double"))
    for f in NAME_FIELDS:
        typed[f] = _field(v, f, "string")

    # ``reason`` leaves through a one-element explode: a later filter on it (good or
    # rejected lines) then stays above the parse. Pushed below, the optimizer would
    # substitute the parse into the filter once per check and parse each line again
    # for every reference.
    return typed_cols.select(
        *[F.col(c) for c in others],
        "value",
        F.explode(F.array(reason)).alias("reason"),
        *[typed[f].alias(f) for f in FIGHT_FIELDS],
    )


def good_fights(parsed: DataFrame) -> DataFrame:
    """Typed rows of good lines: the ten fight fields plus the line's origin columns."""
    origin = [c for c in LINE_COLUMNS if c in parsed.columns]
    return parsed.filter(F.col("reason").isNull()).select(*FIGHT_FIELDS, *origin)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Quarantined lines: origin columns, the raw ``value`` and the ``reason``."""
    origin = [c for c in LINE_COLUMNS if c in parsed.columns]
    return parsed.filter(F.col("reason").isNotNull()).select(*origin, "value", "reason")


def fail_on_bad_lines(parsed: DataFrame) -> DataFrame:
    """Strict mode: the query fails on the first rejected line it meets."""
    where = F.concat_ws(":", *[F.col(c).cast("string") for c in LINE_COLUMNS if c in parsed.columns])
    return parsed.filter(
        F.when(F.col("reason").isNull(), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("bad fight line "), where, F.lit(": "), F.col("reason")))
        )
    )


def ingest_status(parsed: DataFrame) -> DataFrame:
    """One frame for a single-pass write of both outputs, split by ``status``.

    Good rows keep their typed fields and drop the raw text; rejected rows keep the
    raw text and reason. Writing it with ``partitionBy("status")`` parses each line once.
    """
    good = F.col("reason").isNull()
    return parsed.select(
        *FIGHT_FIELDS,
        *[c for c in LINE_COLUMNS if c in parsed.columns],
        F.when(good, F.lit(None).cast("string")).otherwise(F.col("value")).alias("value"),
        "reason",
        F.when(good, F.lit("good")).otherwise(F.lit("rejected")).alias("status"),
    )
