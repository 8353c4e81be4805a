"""Division and rounding expressions used in reports."""


def floor_div(value: str, divisor: int | str) -> str:
    """Divide integers, rounding toward negative infinity."""
    return f"((({value}) - pmod({value}, {divisor})) div {divisor})"


def percent(numerator: str, denominator: str) -> str:
    """Return `numerator / denominator * 100`, or null if `denominator` is 0.

    The order of operations matters: it determines how ties are rounded downstream.
    """
    return f"(try_divide({numerator}, {denominator}) * 100)"


def exact_percent(numerator: str, denominator: str) -> str:
    """Return the double closest to the exact percentage, or null if `denominator` is 0."""
    return f"try_divide(100 * ({numerator}), {denominator})"


def one_decimal(value: str) -> str:
    """Round to one decimal place using half-even rounding."""
    return f"(rint(({value}) * 10) / 10)"
