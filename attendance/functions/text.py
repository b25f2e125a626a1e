"""Text, flag and numeric-conversion expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substrings of a lower-cased booking note that mark a preventive visit; the
# asterisks of '*eps*' are literal.
PREVENTIVE_KEYWORDS = ("prev", "chequeo", "*eps*")

# Spreadsheet and source placeholders that mean "no value" in any text column.
TEXT_SENTINELS = ("[Sin Descripción]", "#VALUE!")
# Extra placeholder used only in the age column.
AGE_SENTINELS = TEXT_SENTINELS + ("No disponible",)

# Placeholders of the columns that hold numbers as text.
NUMBER_SENTINELS = {"edad": ("No disponible", "#VALUE!"), "codigo_profesion": ("#VALUE!",)}

PREVENTIVE = "PREVENTIVO"
AMBULATORY = "AMBULATORIO"
SAME_DAY = "ESPONT"
BOOKED_AHEAD = "AMB"
MISSED = "SI"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def classify_same_day(slot_date: Column | str, booked_date: Column | str) -> Column:
    """'ESPONT' when booked on the slot's day, else 'AMB' (also for nulls)."""
    return F.when(_col(slot_date) == _col(booked_date), F.lit(SAME_DAY)).otherwise(F.lit(BOOKED_AHEAD))


def classify_by_keywords(note: Column | str, keywords: Sequence[str] = PREVENTIVE_KEYWORDS) -> Column:
    """'PREVENTIVO' when the lower-cased note contains any keyword, else
    'AMBULATORIO' (also for null notes). The whole note is searched."""
    low = F.lower(_col(note))
    hit = None
    for k in keywords:
        cond = low.contains(F.lit(k))
        hit = cond if hit is None else hit | cond
    return F.when(hit, F.lit(PREVENTIVE)).otherwise(F.lit(AMBULATORY))


def full_name(first: Column | str, surname: Column | str) -> Column:
    """Space-trimmed given name, one space, space-trimmed first surname;
    null when either part is null (``concat``, not ``concat_ws``)."""
    space = F.lit(" ")
    return F.concat(F.btrim(_col(first), space), space, F.btrim(_col(surname), space))


def label_flag(outcome: Column | str, positive: str = MISSED) -> Column:
    """1 on an exact match of the positive outcome, else 0 (also null)."""
    return F.when(_col(outcome) == F.lit(positive), 1).otherwise(0).cast("int")


def sentinel_to_null(value: Column | str, sentinels: Sequence[str] = TEXT_SENTINELS) -> Column:
    """Whole-cell, case- and space-sensitive match of a sentinel becomes null."""
    c = _col(value)
    return F.when(c.isin(list(sentinels)), F.lit(None).cast("string")).otherwise(c)


def to_numeric(value: Column | str, name: str, sentinels: Sequence[str] | None = None) -> Column:
    """Strict text-to-double conversion after nulling ``sentinels`` (by default
    those of the column ``name``).

    Text that is not a decimal number fails the job with an error naming the
    column, so no row is silently dropped or turned into null.
    """
    c = sentinel_to_null(value, NUMBER_SENTINELS.get(name, ()) if sentinels is None else sentinels)
    parsed = F.when(c.rlike(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"), c.try_cast("double"))
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"to_numeric: column {name} holds non-numeric text: "), c)).cast("double"),
    ).otherwise(parsed)


def count_phones(*phones: Column | str, numeric: bool = False) -> Column:
    """Number of phone fields present. Text phones count unless null (so ''
    and '0' count); numeric phones count unless null or 0."""
    total = F.lit(0)
    for p in phones:
        c = _col(p)
        present = (c.isNotNull() & (c != 0)) if numeric else c.isNotNull()
        total = total + F.when(present, 1).otherwise(0)
    return total.cast("int")
