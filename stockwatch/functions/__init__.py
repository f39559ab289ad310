"""Column-expression helpers shared by the operators. All stay JVM-side (no Python UDFs)."""

from stockwatch.functions.columns import (
    available,
    enum_rank,
    is_valid_enum,
    norm,
    round_half_away,
    text,
)

__all__ = ["available", "enum_rank", "is_valid_enum", "norm", "round_half_away", "text"]
