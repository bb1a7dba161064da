"""JSON-lines sales records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

# The fields of one sales record. itemId does not determine itemName.
PURCHASE_SCHEMA = T.StructType([
    T.StructField("transactionId", T.LongType()),
    T.StructField("customerId", T.LongType()),
    T.StructField("itemId", T.LongType()),
    T.StructField("itemName", T.StringType()),
    T.StructField("amountPaid", T.DoubleType()),
])

# amountPaid read straight from its literal text, before any rounding.
EXACT_AMOUNT = T.DecimalType(38, 18)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | None = None,
                    strict: bool = False) -> DataFrame:
    """JSON-lines files, one record per non-empty line.

    Without ``schema`` Spark infers one: a column per key found in any line,
    sorted by name; integers BIGINT, any fraction DOUBLE. A line that is not
    a JSON object gives a row of nulls with its text in ``_corrupt_record``,
    a column present only when such a line exists. Escapes are decoded.

    Spark's reader accepts an object followed by more text as a record and
    splits a line holding an array of objects into several records. With
    ``strict`` each such line is one corrupt row instead. That costs a check
    for whether any line is corrupt, which can read all lines when none is.
    """
    reader = spark.read.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
    if schema is not None:
        reader = reader.schema(schema)
    if not strict:
        return reader.json(path)
    inferred = schema if schema is not None else reader.json(path).schema
    fields = [f for f in inferred.fields if f.name != CORRUPT]
    with_corrupt = T.StructType(fields + [T.StructField(CORRUPT, T.StringType())])
    lines = spark.read.text(path).filter(F.col("value") != "")
    parsed = lines.select("value", F.from_json("value", with_corrupt,
                                               {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
                          .alias("r"))
    bad = F.col(f"r.{CORRUPT}").isNotNull() | ~is_one_object(F.col("value"))
    cols = {f.name: F.when(~bad, F.col(f"r.{f.name}")).alias(f.name) for f in fields}
    keep_corrupt = (CORRUPT in inferred.fieldNames()
                    or parsed.filter(bad).limit(1).count() > 0)
    if keep_corrupt:
        cols[CORRUPT] = F.when(bad, F.col("value")).alias(CORRUPT)
    return parsed.select(*[cols[name] for name in sorted(cols)])


def is_one_object(value: F.Column) -> F.Column:
    """True when the line is exactly one JSON object. Spark's parser stops after
    the first value, so ``{"a": 1} x`` would otherwise pass. Placed inside a list
    and inside an object, one object stays one element and one key; extra text
    or brackets break at least one of the two."""
    alone = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1
    closed = F.size(F.json_object_keys(F.concat(F.lit('{"r":'), value, F.lit("}")))) == 1
    return F.coalesce(value.rlike(r"^\s*\{") & alone & closed, F.lit(False))


def parse_purchase_lines(lines: DataFrame, value_col: str = "value",
                         exact_amount: bool = False) -> DataFrame:
    """One sales record per non-empty line of ``lines``.

    A line that is not a JSON object is a record whose fields are all null.
    Missing keys and JSON nulls are null; integer and decimal literals are
    both numbers. With ``exact_amount`` amountPaid is a DECIMAL(38,18) taken
    from the literal text instead of a DOUBLE.
    """
    schema = PURCHASE_SCHEMA
    if exact_amount:
        schema = T.StructType([
            T.StructField(f.name, EXACT_AMOUNT if f.name == "amountPaid" else f.dataType)
            for f in PURCHASE_SCHEMA.fields
        ])
    value = F.col(value_col)
    rec = F.when(is_one_object(value), F.from_json(value, schema, {"mode": "PERMISSIVE"}))
    return (lines
            .filter(F.col(value_col) != "")
            .select(rec.alias("r"))
            .select(*[F.col(f"r.{f.name}").alias(f.name) for f in schema.fields]))


def split_json_lines(lines: DataFrame, schema: T.StructType,
                     value_col: str = "value") -> tuple[DataFrame, DataFrame]:
    """Split non-empty lines into parsed records and quarantined lines.

    Returns ``(records, quarantined)``: records hold ``schema``'s columns for
    every line that parses as one JSON object; quarantined holds the exact
    text (``value``) of every line that does not, including an object
    followed by more text. Empty lines are in neither. A field whose value
    isn't of its type in ``schema`` is null.
    """
    good = is_one_object(F.col("value"))
    kept = lines.filter(F.col(value_col) != "").select(F.col(value_col).alias("value"))
    records = kept.filter(good).select(F.from_json("value", schema, {"mode": "PERMISSIVE"}).alias("r")).select(
        *[F.col(f"r.{f.name}").alias(f.name) for f in schema.fields])
    return records, kept.filter(~good)


def sales_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(records, unreadable lines)`` of JSON lines of sales (column ``value``).
    Ids may be written with a zero fraction (5.0)."""
    exact = T.StructType([T.StructField(f.name, EXACT_AMOUNT if f.dataType == T.LongType() else f.dataType) for f in PURCHASE_SCHEMA])
    records, unreadable = split_json_lines(lines, exact)
    return records.select(*[
        F.when(F.col(f.name) == F.floor(f.name), F.col(f.name).cast("bigint")).alias(f.name) if f.dataType == T.LongType()
        else F.col(f.name) for f in PURCHASE_SCHEMA]), unreadable
