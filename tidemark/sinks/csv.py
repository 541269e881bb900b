"""CSV writer whose output reads back exactly with the standard reader.

Spark's defaults would trim outer spaces and escape quotes with a
backslash; here quotes are doubled, spaces kept, null written as an empty
field and the empty string as ``""`` so the two stay distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROUND_TRIP = {
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, header: bool = False, mode: str = "overwrite") -> None:
    df.write.mode(mode).options(**ROUND_TRIP).csv(path, header=header)
