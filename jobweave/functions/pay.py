"""Normalize pay labels, such as '2100 à 2400 € par mois', to euros per year."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    create_map,
    lit,
    replace,
    substring_index,
    when,
)

# Pay periods per year; 1820 hours = 52 weeks * 35 hours.
PERIODS_PER_YEAR = {"an": 1, "mois": 12, "heure": 1820}

# Signed integer width that fits the maximum parseable pay (999999,99 € per hour), annualized.
YEARLY_PAY_BITS = 32

_AMOUNT = "[0-9]{1,6}(?:,[0-9]{2})?"
_PAY_LABEL = rf"\A{_AMOUNT}(?: à {_AMOUNT})? € par (?:{'|'.join(PERIODS_PER_YEAR)})\z"


def pay_unit(label_col: str = "salaire_libelle") -> Column:
    """Extract the pay period ('an', 'mois' or 'heure'), or null if the label cannot be parsed."""
    return when(col(label_col).rlike(_PAY_LABEL), _last_word(label_col))


def yearly_pay(label_col: str = "salaire_libelle") -> Column:
    """Return annual pay in whole euros (the midpoint for a range), or null for free text."""
    lower_cents = _cents(substring_index(label_col, " ", 1))
    upper_cents = _cents(_last_word(substring_index(label_col, " €", 1)))
    periods = create_map(
        *(lit(part) for item in PERIODS_PER_YEAR.items() for part in item)
    )
    annual_sum_cents = (lower_cents + upper_cents) * periods[_last_word(label_col)]
    return when(
        col(label_col).rlike(_PAY_LABEL), _integer_divide(annual_sum_cents, lit(200))
    )


def purchasing_power(pay: Column, cost_index: Column) -> Column:
    """Return pay adjusted for cost of living, in whole euros. A `cost_index` of 100 is average."""
    return _integer_divide(pay * 100, cost_index)


def _last_word(text: Column | str) -> Column:
    return substring_index(text, " ", -1)


def _cents(amount: Column) -> Column:
    return (replace(amount, lit(","), lit(".")).cast("decimal(8,2)") * 100).cast("long")


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
