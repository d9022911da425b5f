"""Column expressions shared by every job: JSON extraction, typed parsing, repairs.

Every function here returns a ``Column``; none of them touches a DataFrame, so
they compose into one projection and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder dates that providers send instead of NULL: .NET's minimum date and
# the Unix epoch.
YEAR_ONE = "0001-01-01"
EPOCH = "1970-01-01"
PLACEHOLDER_DATES = (YEAR_ONE, EPOCH)

# Whole-value patterns. ``\z`` is the absolute end of input, so a trailing
# newline fails the match (Java's ``$`` would accept it).
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
CNPJ_PATTERN = r"^[0-9]{14}\z"
CNPJ_TAIL_PATTERN = r"[.][0-9]+\z"
ISIN_PATTERN = r"^[A-Z]{2}[A-Z0-9]{9}[0-9]\z"

MONEY = "decimal(25,10)"
RATE = "decimal(12,6)"
MEASURE = "decimal(38,10)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_json(c: str | Column) -> Column:
    """Parse JSON text once into a variant; NULL for invalid JSON or a key repeated in one object."""
    return F.try_parse_json(col(c))


def json_text(v: Column, path: str) -> Column:
    """Scalar at ``path`` as text; a JSON number becomes its plain decimal text."""
    return F.try_variant_get(v, path, "string")


def json_object(v: Column, path: str, fields: str) -> Column:
    """The object at ``path`` cast once to a struct of the named fields (``fields`` is a DDL struct body).

    Each field is read independently: a field that is absent or cannot be
    cast is NULL on its own, and scalars read as ``string`` keep their plain
    text. One cast replaces one path lookup per field.
    """
    return F.try_variant_get(v, path, f"struct<{fields}>")


def text_decimal(c: str | Column, dtype: str = MONEY) -> Column:
    """Numeric text as a decimal; anything else is NULL."""
    return col(c).try_cast(dtype)




def strict_date(text: Column) -> Column:
    """A ``YYYY-MM-DD`` text naming a real calendar day, else NULL."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))



def wall_clock(c: str | Column) -> Column:
    """Timestamp text read as wall clock (no zone); NULL when it does not parse."""
    return col(c).try_cast("timestamp_ntz")


def required_wall_clock(c: str | Column, name: str) -> Column:
    """Like :func:`wall_clock`, but a present value that does not parse fails the job."""
    parsed = wall_clock(c)
    return F.when(
        col(c).isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"malformed {name}: "), col(c))).cast("timestamp_ntz"),
    ).otherwise(parsed)


def null_blank(c: str | Column) -> Column:
    """Trim spaces; an empty result becomes NULL."""
    return F.nullif(F.trim(col(c)), F.lit(""))


def repair_cnpj(c: str | Column) -> Column:
    """Drop one trailing decimal tail, then keep the value only if exactly 14 digits remain."""
    stripped = F.regexp_replace(col(c), CNPJ_TAIL_PATTERN, "")
    return F.when(stripped.rlike(CNPJ_PATTERN), stripped)


def normalize_indexer(c: str | Column) -> Column:
    """The market spelling 'IPC-A' is the enum value 'IPCA'; other values pass."""
    return F.when(col(c) == "IPC-A", F.lit("IPCA")).otherwise(col(c))


def null_placeholder_date(c: str | Column) -> Column:
    return F.when(~col(c).isin(*[F.lit(d).cast("date") for d in PLACEHOLDER_DATES]), col(c))


def flag_list(*pairs: tuple[Column, str]) -> Column:
    """Ordered array of the labels whose condition is true; a NULL condition is not true."""
    items = [F.when(cond, F.lit(label)) for cond, label in pairs]
    if not items:
        return F.array().cast("array<string>")
    return F.filter(F.array(*items), lambda f: f.isNotNull())


def as_double(c: str | Column) -> Column:
    return col(c).cast("double")


def lower_family(c: str | Column = "investment_type") -> Column:
    """Product family: the raw upper-case investment type lower-cased."""
    return F.lower(col(c))


def ascii_lower(c: str | Column) -> Column:
    """Lower-case ASCII letters only, leaving accented letters as they are."""
    return F.translate(col(c), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def trim_ws(c: str | Column) -> Column:
    """Trim white space (spaces, tabs, line breaks) from both ends."""
    return F.regexp_replace(col(c), r"^\s+|\s+\z", "")


def effective_date(date_col: str | Column, movement_col: str | Column) -> Column:
    """Replay date: undated sells sort last, other undated movements first."""
    return F.coalesce(
        col(date_col),
        F.when(col(movement_col) == "SAIDA", F.lit("9999-12-31").cast("date")).otherwise(
            F.lit(EPOCH).cast("date")
        ),
    )


def signed_quantity(qty_col: str | Column, movement_col: str | Column) -> Column:
    """Exactly 'ENTRADA' adds; any other direction, NULL included, subtracts; NULL quantity is 0."""
    q = F.coalesce(col(qty_col).cast(MEASURE), F.lit(0).cast(MEASURE))
    return F.when(col(movement_col).eqNullSafe("ENTRADA"), q).otherwise(-q).cast(MEASURE)
