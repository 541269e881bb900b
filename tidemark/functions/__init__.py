"""Column expressions shared by the jobs.  All are built-in Spark functions,
so they run inside whole-stage code generation with no Python in the loop."""

from tidemark.functions.encoding import (
    json_text,
    price_changes_json,
    row_json,
)
from tidemark.functions.ids import canonical_uuid, is_uuid_text, md5_uuid
from tidemark.functions.timestamps import (
    arrival_seconds,
    arrived_before,
    duration_micros,
    duration_seconds,
    iso_text,
    ntz_literal,
)

__all__ = [
    "arrival_seconds",
    "arrived_before",
    "canonical_uuid",
    "duration_micros",
    "duration_seconds",
    "is_uuid_text",
    "iso_text",
    "json_text",
    "md5_uuid",
    "ntz_literal",
    "price_changes_json",
    "row_json",
]
