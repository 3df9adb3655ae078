"""Read and write RFC 4180 CSV extracts: UTF-8, a header row, quotes escaped by doubling, and empty fields for null."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, raise_error, regexp_count, when
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from forecourt.functions.text import require_parsed

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
}
_STRICT_OPTIONS = {
    "mode": "FAILFAST",
    "enforceSchema": False,
    "enableDateTimeParsingFallback": False,
    "timestampNTZFormat": "yyyy-MM-dd[[' ']['T']HH:mm:ss[.SSSSSS]]",
}
_NUMBER_PATTERN = r"^ *[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def export_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write a DataFrame to a new folder of CSV files, one or more per task, that round-trips through `load_csv`."""
    writer = df.write.options(
        **_DIALECT, emptyValue="", timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    writer.csv(path, compression=compression)


def load_csv(
    spark: SparkSession, path: str, schema: str, single_line: bool = False
) -> DataFrame:
    """Read a CSV file or folder with an explicit schema. Line endings must be all LF or all CRLF.

    The read fails on a header mismatch, a wrong field count or a value that cannot be parsed as its type. Values may
    contain line breaks by default, so files are not splittable. Setting `single_line` makes them splittable across
    tasks; a line break in a value then also fails the read.
    """
    target_schema = StructType.fromDDL(schema)
    double_cols = [
        field.name for field in target_schema if field.dataType == DoubleType()
    ]
    read_schema = StructType(
        [
            StructField(f.name, StringType()) if f.name in double_cols else f
            for f in target_schema
        ]
    )
    line_options = (
        {}
        if single_line
        else {"multiLine": True, "lineSep": _detect_line_separator(spark, path)}
    )
    df = (
        spark.read.schema(read_schema)
        .options(**_DIALECT, **_STRICT_OPTIONS, **line_options)
        .csv(path)
    )
    if single_line:
        df = df.unionByName(
            _fail_on_unclosed_quotes(spark, path), allowMissingColumns=True
        )
    return df.withColumns(
        {
            name: require_parsed(name, _parse_finite_number(col(name)), "a number")
            for name in double_cols
        }
    )


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    """Return the header's line separator. The parser's auto-detection would also normalize it inside quoted values."""
    header = spark.read.text(path, lineSep="\n").first()
    return "\r\n" if header and header.value.endswith("\r") else "\n"


def _parse_finite_number(text: Column) -> Column:
    """Parse a finite double, or return null. Java's parser would also accept `12f`, `0x1p3`, `NaN` and `Infinity`."""
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def _fail_on_unclosed_quotes(spark: SparkSession, path: str) -> DataFrame:
    """Return an empty DataFrame that raises on evaluation if a line ends inside quotes.

    Without this check, both halves of a multiline record could parse as valid records.
    """
    has_unclosed_quote = regexp_count("value", lit('"')) % 2 == 1
    error = raise_error(concat(lit("a value holds a line break: "), "value"))
    return (
        spark.read.text(path)
        .filter(when(has_unclosed_quote, error.cast("boolean")))
        .select()
    )
