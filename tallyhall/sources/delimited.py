"""Read and write semicolon-delimited UTF-8 exports with locale-formatted numbers."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    nullif,
    when,
)
from pyspark.sql.types import (
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from tallyhall.functions.formats import (
    PESO_STYLE,
    NumberStyle,
    format_grouped,
    parse_number,
)

PARSE_ERROR_COLUMN = "offending_text"

_CORRUPT_RECORD_COLUMN = "_malformed_record"

# Quotes are escaped by doubling and nothing is trimmed, so any text round-trips, even newlines.
_CSV_OPTIONS = {
    "sep": ";",
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_delimited(
    df: DataFrame,
    folder: str,
    null_placeholders: Mapping[str, str] | None = None,
    style: NumberStyle = PESO_STYLE,
    records_per_file: int = 1_000_000,
) -> None:
    """Export ``df`` to a new folder. ``null_placeholders`` maps columns to their text for nulls.

    Multiline CSV files are not splittable, so ``records_per_file`` limits their size.
    """
    formatted_decimals = {
        field.name: format_grouped(field.name, field.dataType.scale, style)
        for field in df.schema
        if isinstance(field.dataType, DecimalType)
    }
    filled_columns = {
        name: coalesce(col(name).cast("string"), lit(placeholder))
        for name, placeholder in (null_placeholders or {}).items()
    }
    writer = (
        df.withColumns(formatted_decimals)
        .withColumns(filled_columns)
        .write.options(**_CSV_OPTIONS)
    )
    writer.option("maxRecordsPerFile", records_per_file).csv(folder, lineSep="\n")


def read_delimited(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    style: NumberStyle = PESO_STYLE,
    line_end: str = "\n",
) -> DataFrame:
    """Read an export with the given schema, keeping malformed records.

    Empty fields become null. Fields that fail to parse also become null, and their raw text is
    reported in the extra column ``offending_text``. A record with the wrong number of fields is
    reported there in full. The read fails if the header does not match the schema.
    """
    string_schema = StructType(
        [
            StructField(name, StringType())
            for name in [*schema.names, _CORRUPT_RECORD_COLUMN]
        ]
    )
    raw_df = spark.read.options(**_CSV_OPTIONS).csv(
        folder,
        schema=string_schema,
        multiLine=True,
        lineSep=line_end,
        enforceSchema=False,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )
    parsed_columns, field_errors = [], []
    for field in schema:
        text = nullif(col(field.name), lit(""))
        value = _parse_column(text, field, style)
        parsed_columns.append(value.alias(field.name))
        field_errors.append(when(value.isNull(), concat(lit(f"{field.name}="), text)))
    parse_error = coalesce(
        _CORRUPT_RECORD_COLUMN, nullif(concat_ws("; ", *field_errors), lit(""))
    )
    return raw_df.select(*parsed_columns, parse_error.alias(PARSE_ERROR_COLUMN))


def describe_export(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row with an export's ``header`` and ``row_count``, both read from its files."""
    raw_df = spark.read.options(**_CSV_OPTIONS).csv(
        folder, multiLine=True, lineSep="\n"
    )
    header = _CSV_OPTIONS["sep"].join(raw_df.columns)
    return raw_df.agg(lit(header).alias("header"), count("*").alias("row_count"))


def _parse_column(text: Column, field: StructField, style: NumberStyle) -> Column:
    data_type = field.dataType
    if isinstance(data_type, DecimalType):
        return parse_number(text, data_type.simpleString(), data_type.scale, style)
    if isinstance(data_type, IntegralType):
        return parse_number(text, data_type.simpleString(), style=style)
    return text.try_cast(data_type)
