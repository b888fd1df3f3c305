"""Arithmetic on times without a zone, whatever zone the session has."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_since_1970(at: Column | str) -> Column:
    """Seconds from 1970-01-01 00:00 to a time without a zone, as an exact decimal."""
    at = F.col(at) if isinstance(at, str) else at
    of_day = F.hour(at) * 3600 + F.minute(at) * 60 + F.date_part(F.lit("SECOND"), at)
    return F.unix_date(F.to_date(at)).cast("bigint") * 86400 + of_day
