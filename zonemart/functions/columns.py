"""Column functions: defaults, labelled flags, lenient number casts and date rendering.

Every function returns a ``Column`` built from Spark built-ins, so it stays inside
whole-stage code generation, and every function gives the same answer with ANSI
mode on or off: bad text becomes NULL instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NA = "N/A"

# Label pairs used for text flags: (label for 'true', label for 'false').
YES_NO = ("SIM", "NAO")
YES_NO_ACCENT = ("SIM", "NÃO")
ACTIVE_INACTIVE = ("Ativo", "Inativo")

# A number written with '.' as decimal point: optional sign, digits, optional
# fraction, optional exponent. Surrounding spaces are allowed.
DECIMAL_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# The same without an exponent: the only text that reads as an integer.
PLAIN_DECIMAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _literal(text: str | None) -> str:
    return "NULL" if text is None else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


# Functions given column *names* build their expression as one SQL snippet: the
# same expression as the Column API, but a single call to build, which keeps
# specs of dozens of columns cheap to assemble.

def fill_text(c: Column | str, default: str = NA) -> Column:
    """NULL becomes ``default``; empty text and every other value stay as they are."""
    if isinstance(c, str):
        return F.expr(f"coalesce(CAST({_ident(c)} AS STRING), {_literal(default)})")
    return F.coalesce(c.cast("string"), F.lit(default))


def first_present(*cols: Column | str, default: str | None = NA) -> Column:
    """First non-NULL value of a fallback chain, then ``default``."""
    if all(isinstance(c, str) for c in cols):
        parts = [f"CAST({_ident(c)} AS STRING)" for c in cols] + ([_literal(default)] if default is not None else [])
        return F.expr(f"coalesce({', '.join(parts)})")
    parts = [_c(c).cast("string") for c in cols]
    if default is not None:
        parts.append(F.lit(default))
    return F.coalesce(*parts)


def flag_label(c: Column | str, yes: str = YES_NO[0], no: str = YES_NO[1], other: str | None = NA) -> Column:
    """Exact, case-sensitive 'true' / 'false' text to a label; anything else to ``other``."""
    if isinstance(c, str):
        q = _ident(c)
        return F.expr(f"CASE WHEN {q} = 'true' THEN {_literal(yes)} WHEN {q} = 'false' THEN {_literal(no)} "
                      f"ELSE {_literal(other)} END")
    return F.when(c == "true", F.lit(yes)).when(c == "false", F.lit(no)).otherwise(F.lit(other))


def to_double(c: Column | str) -> Column:
    """'.'-decimal text as double; decimal commas, '-', 'n/d', empty text and NULL give NULL."""
    c = _c(c).cast("string")
    return F.when(c.rlike(DECIMAL_NUMBER), F.trim(c).try_cast("double"))


def to_float(c: Column | str) -> Column:
    """'.'-decimal text as a 32-bit float, else NULL."""
    c = _c(c).cast("string")
    return F.when(c.rlike(DECIMAL_NUMBER), F.trim(c).try_cast("float"))


def to_int(c: Column | str, default: str | None = None) -> Column:
    """Plain decimal text truncated toward zero to a 32-bit integer.

    '12.7' gives 12 and '-0.5' gives 0. Text with an exponent, anything that is not
    a number and values beyond 32 bits give NULL. ``default`` replaces NULL input
    before the cast (so bad text is still NULL).
    """
    c = _c(c).cast("string")
    if default is not None:
        c = F.coalesce(c, F.lit(default))
    whole = F.regexp_extract(c, r"^\s*([+-]?[0-9]*)", 1)
    whole = F.when(F.regexp_replace(whole, "[+-]", "") == "", F.lit("0")).otherwise(whole)
    return F.when(c.rlike(PLAIN_DECIMAL), whole.try_cast("int"))


def trim_key(c: Column | str) -> Column:
    """Strips surrounding spaces from an id."""
    return F.trim(_c(c))


def composite_key(parts: list[tuple[Column | str, str]], sep: str = "_") -> Column:
    """Joins key parts, each NULL part replaced by its placeholder."""
    return F.concat_ws(sep, *[F.coalesce(_c(c).cast("string"), F.lit(ph)) for c, ph in parts])


def wall_clock(text: Column | str, pattern: str) -> Column:
    """``timestamp_ntz`` from text matching ``pattern``, whose six groups are
    year, month, day, hour, minute and second. No time zone is involved;
    impossible dates and unmatched text give NULL."""
    text = _c(text)
    parts = [F.regexp_extract(text, pattern, i).try_cast("int") for i in range(1, 7)]
    return F.when(text.rlike(pattern), F.try_make_timestamp_ntz(*parts))


ISO_WALL_CLOCK = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"


def iso_wall_clock(c: Column | str) -> Column:
    """ISO text to a wall-clock ``timestamp_ntz``.

    Characters 1-10 are the date and 12-19 the time; fraction and offset are
    ignored, so '2024-05-09T08:00:43.000-0300' is 2024-05-09 08:00:43. Date-only
    text is midnight. Unreadable text gives NULL.
    """
    c = _c(c).cast("string")
    time_part = F.substring(c, 12, 8)
    time_part = F.when(F.length(c) <= 10, F.lit("00:00:00")).otherwise(time_part)
    text = F.concat(F.substring(c, 1, 10), F.lit(" "), time_part)
    return wall_clock(text, ISO_WALL_CLOCK)


def parse_date(c: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Text to date in ``fmt``; unreadable text gives NULL."""
    return F.try_to_date(_c(c).cast("string"), fmt)


def parse_timestamp(c: Column | str, fmt: str = "MM/dd/yyyy HH:mm:ss") -> Column:
    """Text to timestamp in ``fmt``; unreadable text gives NULL."""
    return F.try_to_timestamp(_c(c).cast("string"), F.lit(fmt))


def display_date(c: Column | str, with_time: bool = True) -> Column:
    """Renders 'dd/MM/yyyy HH:mm' or 'dd/MM/yyyy'; NULL stays NULL."""
    return F.date_format(_c(c), "dd/MM/yyyy HH:mm" if with_time else "dd/MM/yyyy")


def iso_display(c: Column | str, with_time: bool = True) -> Column:
    """ISO text shown as 'dd/MM/yyyy HH:mm' (or date only); NULL or unreadable gives NULL."""
    return display_date(iso_wall_clock(c), with_time)


def iso_date_display(c: Column | str) -> Column:
    """'yyyy-MM-dd' text shown as 'dd/MM/yyyy'; anything else gives NULL."""
    c = _c(c).cast("string")
    return F.date_format(F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), parse_date(c)), "dd/MM/yyyy")


def to_local_time(c: Column | str, zone: str = "-03:00") -> Column:
    """Shifts a UTC time to a fixed offset (no daylight saving)."""
    return F.from_utc_timestamp(_c(c), zone)


def format_decimal(c: Column | str, places: int = 2) -> Column:
    """Fixed-point text, half away from zero, '.' point, no grouping; NULL stays NULL.

    The value goes through ``decimal(28, 6)`` first so that binary float error
    cannot move a half-way value (2.675 is shown as 2.68).
    """
    exact = F.round(_c(c).try_cast("decimal(28,6)"), places)
    return F.when(exact.isNotNull(), exact.cast(f"decimal(28,{places})").cast("string"))


# Text of a numeric zero: zeros with an optional sign and '.' or ',' decimal part.
ZERO = r"^\s*[+-]?(0+([.,]0*)?|[.,]0+)\s*$"


def zero_to_null(c: Column | str) -> Column:
    """Numeric zero, also as text ('0', '0.00', '0,00', '000'), becomes NULL; other values stay."""
    c = _c(c)
    return F.when(c.cast("string").rlike(ZERO), F.lit(None)).otherwise(c)
