"""Comma-separated files, with inferred or declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 34 columns of the service-call export, in file order, with the names
# and types the analyses use. The file's own header has other names (with
# spaces); columns are bound by position. UnitID is declared non-nullable, as
# in the original schema, but file reads make every column nullable.
FIRE_CALLS_SCHEMA = T.StructType([
    T.StructField("CallNumber", T.IntegerType(), True),
    T.StructField("UnitID", T.StringType(), False),
    T.StructField("IncidentNumber", T.IntegerType(), True),
    T.StructField("CallType", T.StringType(), True),
    T.StructField("CallDate", T.StringType(), True),
    T.StructField("WatchDate", T.StringType(), True),
    T.StructField("ReceivedDtTm", T.StringType(), True),
    T.StructField("EntryDtTm", T.StringType(), True),
    T.StructField("DispatchDtTm", T.StringType(), True),
    T.StructField("ResponseDtTm", T.StringType(), True),
    T.StructField("OnSceneDtTm", T.StringType(), True),
    T.StructField("TransportDtTm", T.StringType(), True),
    T.StructField("HospitalDtTm", T.StringType(), True),
    T.StructField("CallFinalDisposition", T.StringType(), True),
    T.StructField("AvailableDtTm", T.StringType(), True),
    T.StructField("Address", T.StringType(), True),
    T.StructField("City", T.StringType(), True),
    T.StructField("ZipcodeofIncident", T.IntegerType(), True),
    T.StructField("Battalion", T.StringType(), True),
    T.StructField("StationArea", T.StringType(), True),
    T.StructField("Box", T.StringType(), True),
    T.StructField("OriginalPriority", T.StringType(), True),
    T.StructField("Priority", T.StringType(), True),
    T.StructField("FinalPriority", T.IntegerType(), True),
    T.StructField("ALSUnit", T.BooleanType(), True),
    T.StructField("CallTypeGroup", T.StringType(), True),
    T.StructField("NumberofAlarms", T.IntegerType(), True),
    T.StructField("UnitType", T.StringType(), True),
    T.StructField("Unitsequenceincalldispatch", T.IntegerType(), True),
    T.StructField("FirePreventionDistrict", T.StringType(), True),
    T.StructField("SupervisorDistrict", T.StringType(), True),
    T.StructField("NeighborhoodDistrict", T.StringType(), True),
    T.StructField("Location", T.StringType(), True),
    T.StructField("RowID", T.StringType(), True),
])


# Strings keep their spaces; a quote inside one is doubled.
_LAYOUT = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_csv_inferred(spark: SparkSession, path: str, sampling_ratio: float = 1.0, line_breaks: bool = True) -> DataFrame:
    """CSV files with a header line; names from the header, types inferred.

    Inference costs an extra pass over the files (or over a
    ``sampling_ratio`` share of them). Whole numbers that fit 32 bits become
    INT, larger ones BIGINT, fractions or mixed numbers DOUBLE, the rest
    STRING; an empty field is null.

    Quoted strings may hold line breaks, so a file is read from its start, by one
    task. Pass ``line_breaks=False`` for large files without any: they are then
    split over tasks.
    """
    reader = spark.read.options(**_LAYOUT, multiLine=line_breaks)
    inferred = reader.options(inferSchema=True, samplingRatio=sampling_ratio).csv(path).schema
    numbers = (T.IntegerType, T.LongType, T.DoubleType)
    kinds = [T.DoubleType() if isinstance(f.dataType, T.DecimalType) else f.dataType if isinstance(f.dataType, numbers) else T.StringType()
             for f in inferred]
    return reader.schema(T.StructType([T.StructField(f.name, kind) for f, kind in zip(inferred, kinds)])).options(inferSchema=False).csv(path)


def read_csv_with_schema(spark: SparkSession, path: str, schema: T.StructType = FIRE_CALLS_SCHEMA, line_breaks: bool = True) -> DataFrame:
    """CSV files with a header line that is skipped; columns bound by position
    to ``schema``'s names and types, with no inference pass. ``line_breaks`` is as
    for ``read_csv_inferred``."""
    return spark.read.options(**_LAYOUT, enforceSchema=True, multiLine=line_breaks).schema(schema).csv(path)


def write_csv(df: DataFrame, path: str, header: list[str] | None = None) -> None:
    """Write ``df`` as CSV with a header line, nulls as empty fields and
    strings exactly as they are (Spark's writer trims spaces by default).

    ``header`` renames the columns in the header line only.
    """
    out = df.toDF(*header) if header else df
    out.write.mode("errorifexists").options(**_LAYOUT).csv(path)
