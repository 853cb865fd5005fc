"""The 14-column comma-separated tower export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.schemas import TOWER, TOWER_COLUMNS

_CSV_TEXT = {
    # Keep text exactly as stored: ' LTE' keeps its space on both sides of the trip.
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": "",
    "nanValue": "NaN",
    # Quotation marks are text like any other.
    "quote": "",
}
#: Never part of a line, so a reader that splits at it returns whole lines.
_NO_SEPARATOR = "\x01"
_WHOLE = r"^[+-]?[0-9]+$"
_DECIMAL = r"^(NaN|[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)$"


def scan_towers(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read tower CSV files: the first line of each file is skipped, fields
    bind by position to 14 typed columns (radio text, lon/lat 32-bit float,
    the rest 64-bit integers). An empty field is null. A row with a non-numeric
    value in a numeric column or with too few fields fails the job.
    """
    # Spark only checks the fields a query reads, so the filter, true for every row, reads them all.
    every = F.length(F.concat_ws(",", *[F.col(c).cast("string") for c in TOWER_COLUMNS])) >= 0
    return (spark.read.schema(TOWER)
            .option("header", True)
            .option("enforceSchema", True)
            .option("mode", "FAILFAST")
            .options(**_CSV_TEXT)
            .csv(path).where(every))


def scan_damaged_towers(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read tower CSV files that may hold damaged lines, without losing or failing on any.

    A line is sound if it has exactly 14 fields and each field but radio is empty
    or a number of its column's type. Sound lines give the 14 typed columns, with
    ``reason`` and ``line`` null. Damaged ones give the unchanged ``line`` and the
    ``reason``: 'fields' for a wrong number of fields, else 'number'. Every line is
    judged whole, whichever columns a query reads. Empty lines hold no row.
    """
    lines = (spark.read.schema("line string").option("header", True).option("enforceSchema", True)
             .options(**{**_CSV_TEXT, "sep": _NO_SEPARATOR}).csv(path))
    fields = F.split("line", ",", -1)
    typed, wrong = {}, F.lit(False)
    for i, field in enumerate(TOWER.fields):
        typed[field.name] = F.nullif(F.get("fields", F.lit(i)), F.lit("")).try_cast(field.dataType)
    for kind, form in (("bigint", _WHOLE), ("float", _DECIMAL)):
        own = F.array(*(F.get("fields", F.lit(i)) for i, f in enumerate(TOWER.fields) if f.dataType.simpleString() == kind))
        wrong = wrong | F.exists(own, lambda v: (v != "") & ~(v.rlike(form) & v.try_cast(kind).isNotNull()))
    reason = F.when(F.size("fields") != len(TOWER_COLUMNS), "fields").when(wrong, "number")
    # As the rows of an explode, reasons are found once a line: a filter on them would otherwise repeat the split for every field.
    judged = lines.withColumn("fields", fields).select("line", "fields", F.explode(F.array(reason)).alias("reason"))
    return judged.select(*(F.when(F.col("reason").isNull(), typed[c]).alias(c) for c in TOWER_COLUMNS), "reason",
                         F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"))


def write_towers(towers: DataFrame, path: str) -> None:
    """Write towers as CSV in the export layout: header line, columns in
    export order, null as an empty field, text unchanged. Replaces the target.
    Floats are written in a form that reads back to the same 32-bit value.
    """
    (towers.select(*TOWER_COLUMNS).write.mode("overwrite")
     .option("header", True)
     .options(**_CSV_TEXT)
     .csv(path))
