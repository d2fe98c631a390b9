"""Calendar features derived from a bar's ``timestamp``: hour, day of week and day of month."""

from barcast.functions.formulas import Formulas


def cyclical_encoding(prefix: str, value_expr: str, period: int) -> Formulas:
    """Encode a periodic value as sine and cosine, so the end of the cycle is adjacent to its start."""
    angle = f"2 * pi() * {value_expr} / {period}"
    return {f"{prefix}_sin": f"sin({angle})", f"{prefix}_cos": f"cos({angle})"}


# Monday is weekday 0. day_sin and day_cos encode the day of the week, not the day of the month.
CALENDAR_FEATURES = {
    "hour": "hour(timestamp)",
    "dayofweek": "weekday(timestamp)",
    "day": "dayofmonth(timestamp)",
    **cyclical_encoding("hour", "hour(timestamp)", 24),
    **cyclical_encoding("day", "weekday(timestamp)", 7),
}
