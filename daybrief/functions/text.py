"""Number formatting and template rendering for report text."""

import re
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, col, concat, lit

MISSING = "n/a"

_PERCENT_SPEC = re.compile(r"(?P<sign>\+?)\.(?P<decimals>\d+)%")


def format_percent(ratio: Column, decimals: int = 2, signed: bool = False) -> Column:
    """Format a ratio as a percentage with half-even rounding: 1/32 becomes '3.12%'. Nulls are preserved."""
    digits = f"0.{'0' * decimals}" if decimals else "0"
    pattern = f"+{digits};-{digits}" if signed else digits
    # format_string rounds half up, and only the SQL form of format_number accepts a pattern.
    return concat(call_function("format_number", ratio * 100, lit(pattern)), lit("%"))


def fill_template(template: str) -> Column:
    """Render a template for each row, replacing placeholders with column values.

    ``{name}`` renders a column as is, ``{name:.2%}`` as a percentage and ``{name:+.2%}`` as a
    signed percentage. Nulls render as 'n/a'.
    """
    parts = []
    for literal, name, spec, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if name is not None:
            parts.append(coalesce(_format_field(name, spec), lit(MISSING)))
    return concat(*parts)


def _format_field(name: str, spec: str) -> Column:
    if not spec:
        return col(name).cast("string")
    spec_match = _PERCENT_SPEC.fullmatch(spec)
    if spec_match is None:
        raise ValueError(
            f"Unsupported format '{spec}' for '{name}'; use none, '.2%' or '+.2%'"
        )
    return format_percent(
        col(name), int(spec_match["decimals"]), signed=bool(spec_match["sign"])
    )
