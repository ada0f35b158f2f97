"""ISO date text to ``DateType``.

Dates arrive as text: ``YYYY-MM-DD``, sometimes with a time of day
(``YYYY-MM-DD 00:00:00``). The time of day is dropped. Anything else is not
an ISO date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar date, optionally followed by a time of day.
ISO_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?$"


def is_iso_date_text(text: Column) -> Column:
    """True when the text is an ISO date with a real calendar day."""
    return text.rlike(ISO_DATE_TEXT) & iso_date(text).isNotNull()


def iso_date(text: Column) -> Column:
    """The date part of ISO date text, or null when it is not a valid date."""
    return F.when(text.rlike(ISO_DATE_TEXT), F.substring(text, 1, 10).try_cast("date"))
