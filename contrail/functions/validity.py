"""The four cleaning rules as column predicates.

Each predicate is written so that Spark can push its comparison parts down to
the Parquet scan. A null result means "fails"; ``passes`` wraps a rule so it is
never null, for labelling rejects.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Six hexadecimal digits of either case, with nothing before or after
# (\A and \z do not admit a trailing newline the way $ does).
AIRCRAFT_ID_PATTERN = r"\A[0-9a-fA-F]{6}\z"

# Rule names in the order cleaning applies them.
RULES = ["required", "coordinates", "altitude", "aircraft_id"]


def required_present() -> Column:
    """Aircraft id, position time and both coordinates present; coordinates not NaN."""
    return (F.col("icao24").isNotNull() & F.col("time_position").isNotNull()
            & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
            & ~F.isnan("latitude") & ~F.isnan("longitude"))


def coordinates_in_range() -> Column:
    """Latitude in [-90, 90] and longitude in [-180, 180], ends included; NaN fails."""
    return (F.col("latitude").between(-90.0, 90.0) & F.col("longitude").between(-180.0, 180.0)
            & ~F.isnan("latitude") & ~F.isnan("longitude"))


def altitude_not_negative() -> Column:
    """Barometric altitude unknown, NaN or >= 0 (negative zero passes)."""
    alt = F.col("baro_altitude")
    return alt.isNull() | F.isnan(alt) | (alt >= 0.0)


def aircraft_id_valid() -> Column:
    """Exactly six hexadecimal digits, case kept, nothing trimmed."""
    return F.col("icao24").rlike(AIRCRAFT_ID_PATTERN)


RULE_PREDICATES = {
    "required": required_present,
    "coordinates": coordinates_in_range,
    "altitude": altitude_not_negative,
    "aircraft_id": aircraft_id_valid,
}


def passes(rule: str) -> Column:
    """The named rule as a never-null boolean."""
    return F.coalesce(RULE_PREDICATES[rule](), F.lit(False))


def passes_all() -> Column:
    """All four rules, never null."""
    cond = None
    for rule in RULES:
        cond = passes(rule) if cond is None else cond & passes(rule)
    return cond


def first_failed_rule() -> Column:
    """Name of the first rule a row fails, or null when it passes all four."""
    expr = None
    for rule in RULES:
        fails = ~passes(rule)
        expr = F.when(fails, F.lit(rule)) if expr is None else expr.when(fails, F.lit(rule))
    return expr
