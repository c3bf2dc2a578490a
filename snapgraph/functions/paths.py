"""Parsing of delivered snapshot file names.

A delivered edge file lives at
``<prefix>-<res>/SNAPSHOT/EDGES/<res>/<prefix>-date-<date>-file-id-<n>.snappy.parquet``
where ``<res>`` is ``year`` or ``hour``.  The snapshot is known only from the
name: the text between ``-date-`` and ``-file-id-`` is the snapshot key, and it
sorts by time (``2016``, ``2020-03-14-17``).  Several files can share a date
(corrections or slices); together they form one snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RESOLUTIONS = ("year", "hour")

# Pattern of a well-formed delivered file name, anchored at the end of the path.
FILE_NAME_PATTERN = r"(^|/)(year|hour)/[^/]*-date-[^/]+-file-id-[0-9]+\.snappy\.parquet$"
_SNAPSHOT_PATTERN = r"-date-([^/]*?)-file-id-[^/]*$"
_RESOLUTION_PATTERN = r"(^|/)(year|hour)/[^/]*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def snapshot_of(path: Column | str) -> Column:
    """The date text of a delivered file name; NULL when the name has none."""
    return F.nullif(F.regexp_extract(_col(path), _SNAPSHOT_PATTERN, 1), F.lit(""))


def resolution_of(path: Column | str) -> Column:
    """``year`` or ``hour``: the folder that holds the file; NULL otherwise."""
    return F.nullif(F.regexp_extract(_col(path), _RESOLUTION_PATTERN, 2), F.lit(""))


def is_valid_file_name(path: Column | str) -> Column:
    """True when the path follows the delivered naming rule."""
    return _col(path).rlike(FILE_NAME_PATTERN)


def snapshot_label(resolution: Column | str, index: Column | str) -> Column:
    """``year-00`` / ``hour-000000`` labels; wider numbers are written in full."""
    res = _col(resolution)
    idx = _col(index)
    return F.when(res == "year", F.format_string("year-%02d", idx)).otherwise(
        F.format_string("%s-%06d", res, idx)
    )
