"""Data-quality audits of the raw table: replays, conflicting copies and country-name variants."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from contrail.functions import duckdb_sql as sql
from contrail.functions import time
from contrail.operators.clean import validate
from contrail.schemas import REPORT_KEY, STATE_VECTOR_COLUMNS


def duplicate_audit(raw: DataFrame) -> DataFrame:
    """Per UTC day of position time: rows, distinct rows, exact repeats, keys and conflicting keys.

    Three aggregations, each over fewer rows than the last: identical rows
    collapse first (map-side, so replays never cross the shuffle twice), then
    distinct rows per key, then per day. Grouping treats null as equal to
    null and NaN as equal to NaN.
    """
    distinct_rows = (raw.select(*STATE_VECTOR_COLUMNS)
                     .groupBy(*STATE_VECTOR_COLUMNS).agg(F.count(F.lit(1)).alias("n")))
    per_key = (distinct_rows.groupBy(*REPORT_KEY)
               .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions")))
    return (per_key.withColumn("day", time.utc_date("time_position"))
            .groupBy("day")
            .agg(F.sum("rows").cast("bigint").alias("rows"),
                 F.sum("versions").cast("bigint").alias("distinct_rows"),
                 F.count(F.lit(1)).alias("keys"),
                 F.count_if(F.col("versions") > 1).alias("conflicting_keys"))
            .select("day", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats"),
                    "keys", "conflicting_keys"))


def reconciliation(raw: DataFrame, silver: DataFrame) -> DataFrame:
    """Per UTC day of position: which report keys cleaning expects in silver, which are there, and what differs.

    ``missing`` keys pass the rules in ``raw`` but are not stored,
    ``unexpected`` ones are stored only, and an ``altered`` one is stored with
    a row that equals none of its passing raw rows. Equal rows of either table
    collapse before the shuffle; keys are then compared by flags alone. Null
    equals null and NaN equals NaN.
    """
    sides = (validate(raw).select(*STATE_VECTOR_COLUMNS, F.lit(True).alias("in_raw"), F.lit(False).alias("in_silver"))
             .union(silver.select(*STATE_VECTOR_COLUMNS, F.lit(False), F.lit(True))))
    rows = sides.groupBy(*STATE_VECTOR_COLUMNS).agg(F.max("in_raw").alias("in_raw"), F.max("in_silver").alias("in_silver"))
    keys = rows.groupBy(*REPORT_KEY).agg(F.max("in_raw").alias("expected"), F.max("in_silver").alias("stored"),
                                         F.max(F.col("in_raw") & F.col("in_silver")).alias("same"))
    expected, stored = F.col("expected"), F.col("stored")
    return keys.groupBy(time.utc_date("time_position").alias("day")).agg(
        F.count_if(expected).alias("expected"), F.count_if(stored).alias("stored"), F.count_if(expected & stored).alias("matched"),
        F.count_if(expected & ~stored).alias("missing"), F.count_if(stored & ~expected).alias("unexpected"),
        F.count_if(expected & stored & ~F.col("same")).alias("altered"))


def normal_name(name: str | None) -> str | None:
    """Unicode NFC, surrounding white space removed, then Unicode lower case."""
    if name is None:
        return None
    return unicodedata.normalize("NFC", name).strip().lower()


def _normal_name_udf():
    # Built inside a function so the executors receive it by value and need
    # nothing but the standard library to run it.
    @pandas_udf("string")
    def normal(names: pd.Series) -> pd.Series:
        import unicodedata as ud

        return names.map(lambda n: None if n is None else ud.normalize("NFC", n).strip().lower())

    return normal


def normal_country_names(df: DataFrame) -> DataFrame:
    """Distinct country names with their normal form (``origin_country``, ``normal_form``).

    The normaliser runs once per distinct name; the result has one row per
    spelling, so joining it back is a small-side join that adaptive
    execution can broadcast.
    """
    names = df.select("origin_country").distinct().filter(F.col("origin_country").isNotNull())
    return names.withColumn("normal_form", _normal_name_udf()("origin_country"))


def country_name_variants(raw: DataFrame) -> DataFrame:
    """Country names that differ only in case, surrounding white space or Unicode form.

    Reports are counted per raw name first, so the Python normaliser runs once
    per distinct name, not once per report.
    """
    names = (raw.filter(F.col("origin_country").isNotNull())
             .groupBy(F.col("origin_country").alias("variant")).agg(F.count(F.lit(1)).alias("reports")))
    normal = names.withColumn("normal_form", _normal_name_udf()("variant"))
    shared = (normal.groupBy("normal_form").agg(F.count(F.lit(1)).alias("spellings"))
              .filter(F.col("spellings") >= 2))
    return normal.join(shared, "normal_form", "left_semi").select("normal_form", "variant", "reports")


# Reference SQL (DuckDB, over the raw table as view ``state_vectors`` and silver as ``clean_vectors``).

_PASSING = f"SELECT * FROM state_vectors WHERE {sql.REQUIRED} AND {sql.COORDINATES} AND {sql.ALTITUDE} AND {sql.AIRCRAFT_ID}"
_SAME = " AND ".join(f"e.{c} IS NOT DISTINCT FROM s.{c}" for c in STATE_VECTOR_COLUMNS)

RECONCILIATION_SQL = f"""
WITH e AS ({_PASSING}),
ek AS (SELECT DISTINCT icao24, time_position AS t, coalesce(last_contact, -1) AS c, 1 AS e FROM e),
sk AS (SELECT icao24, time_position AS t, coalesce(last_contact, -1) AS c, 1 AS s,
              CASE WHEN NOT EXISTS (SELECT 1 FROM e WHERE {_SAME}) THEN 1 END AS other FROM clean_vectors s),
k AS (SELECT * FROM ek FULL JOIN sk USING (icao24, t, c))
SELECT {sql.utc_date('t')} AS day, count(e) AS expected, count(s) AS stored, count(e + s) AS matched,
       count(e) - count(e + s) AS missing, count(s) - count(e + s) AS unexpected, count(e + s + other) AS altered
FROM k GROUP BY 1
"""

DUPLICATE_AUDIT_SQL = f"""
WITH d AS (SELECT *, count(*) AS n FROM state_vectors GROUP BY ALL),
k AS (SELECT icao24, time_position, last_contact, sum(n) AS rows, count(*) AS versions
      FROM d GROUP BY icao24, time_position, last_contact)
SELECT {sql.utc_date('time_position')} AS day, CAST(sum(rows) AS BIGINT) AS rows,
       CAST(sum(versions) AS BIGINT) AS distinct_rows, CAST(sum(rows) - sum(versions) AS BIGINT) AS exact_repeats,
       count(*) AS keys, count(*) FILTER (WHERE versions > 1) AS conflicting_keys
FROM k GROUP BY 1
"""

COUNTRY_NAME_VARIANTS_SQL = """
WITH n AS (SELECT origin_country AS variant, lower(trim(nfc_normalize(origin_country))) AS normal_form,
                  count(*) AS reports
           FROM state_vectors WHERE origin_country IS NOT NULL GROUP BY 1, 2)
SELECT normal_form, variant, reports FROM n
WHERE normal_form IN (SELECT normal_form FROM n GROUP BY 1 HAVING count(*) >= 2)
"""
