"""Column expressions for calendar arithmetic on daily extracts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date texts after trimming: a 4-digit year, then 1- or 2-digit month and day, each
# separated by '-' or '/'; or 8 digits year-month-day with no separator.
COMPACT_DATE = r"^[0-9]{8}$"
SEPARATED_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(text: Column | str) -> Column:
    """The text without outer white space of any kind (spaces, tabs, line ends)."""
    return F.btrim(_col(text), F.lit(" \t\n\x0b\x0c\r"))


def normalize_date(text: Column | str) -> Column:
    """Parse an extract's date text into a date; null when the text is not a real calendar date.

    '/' counts as '-', and compact texts get separators. The shape checks leave only texts that the cast
    reads as year, month and day; it needs no formatter, gives null for impossible dates (30 February),
    and never fails under ANSI mode.
    """
    s = F.translate(strip_text(text), "/", "-")
    separated = F.concat_ws("-", F.substring(s, 1, 4), F.substring(s, 5, 2), F.substring(s, 7, 2))
    return F.when(s.rlike(SEPARATED_DATE), s.try_cast("date")).when(s.rlike(COMPACT_DATE), separated.try_cast("date"))


def days_in_month(date: Column | str) -> Column:
    """Real length of the date's month (February follows leap years)."""
    return F.dayofmonth(F.last_day(_col(date)))


def year_month_key(date: Column | str) -> Column:
    """Year and month joined by '-' without zero padding, as in '2016-5'."""
    d = _col(date)
    return F.concat_ws("-", F.year(d).cast("string"), F.month(d).cast("string"))


def month_index(year: Column | str, month: Column | str) -> Column:
    """Months since year 0: consecutive calendar months get consecutive integers."""
    return _col(year) * 12 + _col(month) - 1


def month_start(date: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(date), "month")


def whole_months_between(later: Column | str, earlier: Column | str) -> Column:
    """Number of whole calendar months from ``earlier`` to ``later`` (0 within the first month)."""
    return F.floor(F.months_between(_col(later), _col(earlier), roundOff=False)).cast("int")


def log_revenue(x: Column | str) -> Column:
    """Natural log of revenue; minus infinity for zero, null for negative or null revenue."""
    v = _col(x)
    return F.when(v == 0, F.lit(float("-inf"))).when(v > 0, F.ln(v))


def playback_cpm(cpm: Column | str, impressions: Column | str, playbacks: Column | str) -> Column:
    """Price per thousand monetized playbacks from a price per thousand ad impressions."""
    c, i, p = _col(cpm), _col(impressions), _col(playbacks)
    return F.when(p != 0, c * i.cast("double") / p.cast("double"))
