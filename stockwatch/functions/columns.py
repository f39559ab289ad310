"""Small Column builders: enum normalisation and ranking, text rendering, rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: Column | str) -> Column:
    """Enum text as delivered, compared trimmed and upper-cased. NULL stays NULL."""
    return F.upper(F.trim(_col(c)))


def is_valid_enum(c: Column | str, values: list[str]) -> Column:
    """True when the normalised value is one of the enum's values (NULL when the value is NULL)."""
    return norm(c).isin(values)


def enum_rank(c: Column | str, values: list[str]) -> Column:
    """1-based position of a (normalised) value in an enum list, 0 when absent."""
    return F.array_position(F.array(*[F.lit(v) for v in values]), _col(c)).cast("int")


def text(c: Column | str) -> Column:
    """A value rendered into alert text: integers in plain decimal, dates as yyyy-MM-dd."""
    return _col(c).cast("string")


def available(quantity: Column | str, reserved: Column | str) -> Column:
    """Available units: quantity minus reserved quantity; NULL if either is NULL, may be negative."""
    return (_col(quantity) - _col(reserved)).cast("int")


def round_half_away(c: Column | str) -> Column:
    """Round a decimal to an integer, halves away from zero, as a decimal stored into INT does."""
    return F.round(_col(c), 0).cast("int")
