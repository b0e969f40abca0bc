"""Reading the textual publication date of an article."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names and their three-letter abbreviations, January to December.
MONTHS = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

_LONG = r"^(" + "|".join(MONTHS) + r") [0-9]{1,2}, [0-9]{4}$"
_SHORT = r"^(" + "|".join(MONTH_ABBREVIATIONS) + r") [0-9]{1,2}, [0-9]{4}$"
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def publication_day(date_text: Column) -> Column:
    """Parse 'June 30, 2015', 'Jun 30, 2015' or '2015-06-30' into a date.

    Month names match case-sensitively (the regex gate; Spark's own month
    parser ignores case). Anything else, including impossible dates such as
    'February 30, 2015', gives null.
    """
    return (
        F.when(date_text.rlike(_LONG), F.try_to_date(date_text, "MMMM d, yyyy"))
        .when(date_text.rlike(_SHORT), F.try_to_date(date_text, "MMM d, yyyy"))
        .when(date_text.rlike(_ISO), F.try_to_date(date_text, "yyyy-MM-dd"))
    )


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / micros_per_day).cast("int"))
