"""Column expressions that clean raw text fields.

All helpers return Spark ``Column`` objects built from built-in functions, so
they stay inside whole-stage code generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters: ASCII blanks and controls, NEL, no-break
# space, ogham space, the U+2000..U+200A spaces, line and paragraph separators,
# narrow no-break space, medium mathematical space and the ideographic space.
WHITE_SPACE = "".join(
    chr(c) for c in (*range(9, 14), *range(28, 33), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
)

_SPACE = f"[{WHITE_SPACE}]*"

# A signed plain decimal between white space: optional sign, digits with an optional fraction, or a
# bare fraction. No thousands separators, exponents or trailing letters.
DECIMAL_PATTERN = rf"^{_SPACE}([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)){_SPACE}$"

# Year-month-day with an optional time of day, after dots became dashes.
DAY_PATTERN = rf"^{_SPACE}([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(?: [0-9]{{2}}:[0-9]{{2}}(?::[0-9]{{2}}(?:\.[0-9]+)?)?)?{_SPACE}$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_space(col: Column | str) -> Column:
    """Remove Unicode white space (tab, U+00A0, U+3000, ...) from both ends."""
    return F.btrim(_c(col), F.lit(WHITE_SPACE))


# The parsers name their input once: expressions that repeat it grow into generated code too long for the JVM to
# compile, which then takes many times as long per row.


def parse_decimal(col: Column | str) -> Column:
    """Read text as a signed decimal number; anything else becomes NULL.

    ``' 6 '`` reads as 6.0; ``'n/a'``, ``'NaN'``, ``'12d'``, ``'1,200'``, ``'-'``
    and ``''`` read as NULL.
    """
    return F.regexp_extract(_c(col).cast("string"), DECIMAL_PATTERN, 1).try_cast("double")


def parse_day(col: Column | str, dots_as_dashes: bool = True) -> Column:
    """Read ``YYYY-MM-DD`` (optionally with a time of day, which is dropped).

    Dots read as dashes when ``dots_as_dashes``. Other forms and impossible days
    such as ``2024.02.30`` give NULL; callers quarantine those rows.
    """
    s = _c(col).cast("string")
    if dots_as_dashes:
        s = F.translate(s, ".", "-")
    return F.regexp_extract(s, DAY_PATTERN, 1).try_cast("date")
