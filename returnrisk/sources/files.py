"""Read and write individual tables as Parquet or CSV with a header row."""

from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnrisk.functions.columns import literal, named_columns, quoted
from returnrisk.session import stage_as_parquet
from returnrisk.sources import editions, folders
from returnrisk.sources.schemas import InputError, TableSpec, require_columns

CSV = "csv"
PARQUET = "parquet"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Lowercase strings that exports use for null in numeric, date and boolean columns.
NULL_MARKERS = ("", "nan", "nat", "na", "n/a", "null", "none")

_CSV_READ_OPTIONS = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}
_OUTPUT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_ERROR_COLUMN = "_fault"
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_COMPLETE_RECORD_PATTERN = f"^{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+$"


@dataclass(frozen=True)
class CsvDialect:
    """Format options for CSV input.

    Attributes:
        multiline: Allow line breaks in quoted fields. A quick pre-scan checks for them, and only if
            it finds any is each file parsed by a single task. Disable this to skip the scan.
        date_pattern: A Spark datetime pattern for dates that are not in year-first format.
    """

    multiline: bool = True
    date_pattern: str | None = None


def read_table(
    spark: SparkSession, path: str, spec: TableSpec, dialect: CsvDialect = CsvDialect()
) -> DataFrame:
    """Read a file or directory, casting declared columns by name; other columns pass through.

    String data is parsed and validated once, before any job writes output, and staged as Parquet in
    the shared directory. The result reads from that copy. For a table written by a job, the latest
    snapshot is read.

    Raises:
        InputError: The table or a required column is missing, a record is malformed, or a value
            cannot be parsed as its declared type.
    """
    path = editions.get_current_path(spark, path)
    data_file = folders.find_first_data_file(spark, path)
    if data_file is None:
        raise InputError(f"Table '{spec.name}' is missing: there is no data at {path}")
    if data_file.endswith(f".{PARQUET}") or path.rstrip("/").endswith(f".{PARQUET}"):
        return conform_to_schema(spark.read.parquet(path), spec, dialect)
    return _read_csv(spark, path, spec, dialect)


def _inspect_quoting(spark: SparkSession, path: str) -> tuple[bool, str | None]:
    """Return whether any file has incomplete-record lines, and one such file with unbalanced quotes."""
    lines_df = spark.read.text(path).filter("contains(value, '\"')")
    file_stats_df = lines_df.groupBy(F.col("_metadata.file_name").alias("file")).agg(
        *named_columns(
            broken=f"any(NOT value RLIKE {literal(_COMPLETE_RECORD_PATTERN)})",
            quotes="sum(octet_length(value) - octet_length(replace(value, '\"')))",
        )
    )
    unbalanced_file_expr = "min(if(quotes % 2 = 1, file, NULL))"
    return (
        file_stats_df.filter("broken")
        .selectExpr("count(*) > 0", unbalanced_file_expr)
        .first()
    )


def _read_csv(
    spark: SparkSession, path: str, spec: TableSpec, dialect: CsvDialect
) -> DataFrame:
    """Read CSV as strings and then cast, since an explicit schema binds by position, not by name."""
    multiline, unbalanced_file = (
        _inspect_quoting(spark, path) if dialect.multiline else (False, None)
    )
    reader = spark.read.options(multiLine=multiline, **_CSV_READ_OPTIONS)
    header_schema = reader.csv(path).schema
    column_names = [
        name.lstrip(BYTE_ORDER_MARK).strip('"') for name in header_schema.names
    ]
    df = reader.csv(
        path,
        header_schema.add(_ERROR_COLUMN, "string"),
        # Spark generates names for blank header fields and then cannot validate the headers.
        enforceSchema=any(
            name == f"_c{index}" for index, name in enumerate(column_names)
        ),
        columnNameOfCorruptRecord=_ERROR_COLUMN,
        unescapedQuoteHandling="RAISE_ERROR",
    ).toDF(*column_names, _ERROR_COLUMN)
    error_expr = f"concat('a record does not have {len(column_names)} cells: ', left({_ERROR_COLUMN}, 200))"
    try:
        df = conform_to_schema(
            df.withColumn(_ERROR_COLUMN, F.expr(error_expr)), spec, dialect
        )
    except (Py4JJavaError, PySparkException) as error:
        if "Unescaped quote character" not in str(error):
            raise
        raise InputError(
            f"Table '{spec.name}' has a stray or unclosed quote"
        ) from error
    # An unclosed quote in the last field consumes the rest of the file with no field count mismatch.
    if (
        unbalanced_file
        and not df.filter(F.col(quoted(column_names[-1])).contains("\n")).isEmpty()
    ):
        raise InputError(
            f"Table '{spec.name}' has an unclosed quote in {unbalanced_file}"
        )
    return df


def conform_to_schema(
    rows: DataFrame, spec: TableSpec, dialect: CsvDialect = CsvDialect()
) -> DataFrame:
    """Cast columns to their declared types. Strings are parsed, validated and staged in one pass."""
    require_columns(rows, spec.name, spec.required)
    cast_exprs = {}
    error_exprs = [_ERROR_COLUMN] if _ERROR_COLUMN in rows.columns else []
    for column, dtype in rows.dtypes:
        target_type = spec.columns.get(column, dtype)
        if target_type == dtype:
            continue
        if dtype == "string":
            cast_exprs[column] = value_expr = _parse_cell(column, target_type, dialect)
            message = f"""concat("column '{column}': cannot read '", {column}, "'")"""
            error_exprs.append(
                f"if({value_expr} IS NULL AND {_is_not_missing(column)}, {message}, NULL)"
            )
        else:
            value_expr = (
                f"nanvl({column}, NULL)" if dtype in ("float", "double") else column
            )
            cast_exprs[column] = f"CAST({value_expr} AS {target_type})"
    if error_exprs:
        cast_exprs[_ERROR_COLUMN] = f"coalesce({', '.join(error_exprs)})"
    if cast_exprs:
        rows = rows.select(
            *named_columns(**{name: quoted(name) for name in rows.columns} | cast_exprs)
        )
    if error_exprs:
        rows = stage_as_parquet(rows, spec.name)
        if error_message := rows.agg(F.min(_ERROR_COLUMN)).first()[0]:
            raise InputError(f"Table '{spec.name}', {error_message}")
        rows = rows.drop(_ERROR_COLUMN)
    return _cast_extra_columns(rows, spec, dialect)


def _cast_extra_columns(
    rows: DataFrame, spec: TableSpec, dialect: CsvDialect
) -> DataFrame:
    cast_exprs = {
        column: _parse_cell(column, dtype, dialect)
        for column, dtype in spec.extras.items()
        if (column, "string") in rows.dtypes
    }
    if not cast_exprs:
        return rows
    checks = {
        name: f"any({expr} IS NULL AND {_is_not_missing(name)})"
        for name, expr in cast_exprs.items()
    }
    has_errors = rows.agg(*named_columns(**checks)).first()
    return rows.withColumns(
        {
            name: F.expr(expr)
            for name, expr in cast_exprs.items()
            if not has_errors[name]
        }
    )


def _is_not_missing(column: str) -> str:
    return f"NOT {column} RLIKE {literal('(?i)^ *(' + '|'.join(NULL_MARKERS) + ') *$')}"


def _parse_cell(column: str, dtype: str, dialect: CsvDialect) -> str:
    """Build SQL that parses a string column as ``dtype``; missing or invalid values become null."""
    double_expr = f"nanvl(try_cast({column} AS double), NULL)"
    if dtype == "double":
        return double_expr
    if dtype == "boolean":
        return f"coalesce(try_cast({column} AS boolean), {double_expr} != 0)"
    if dtype == "timestamp_ntz":
        year_first_pattern = literal(r"^ *\d{4}-\d\d?-\d")
        timestamp_expr = f"if({column} RLIKE {year_first_pattern}, try_cast({column} AS timestamp_ntz), NULL)"
        if dialect.date_pattern:
            fallback_expr = (
                f"try_to_timestamp(trim({column}), {literal(dialect.date_pattern)})"
            )
            return f"coalesce({timestamp_expr}, CAST({fallback_expr} AS timestamp_ntz))"
        return timestamp_expr
    zero_fraction_pattern = literal(r"\.0* *$")
    return f"try_cast(regexp_replace({column}, {zero_fraction_pattern}, '') AS {dtype})"


def write_table(
    rows: DataFrame, folder: str, name: str, file_format: str = PARQUET
) -> str:
    """Write ``rows`` as a new snapshot of the table ``name`` in ``folder`` and return its path.

    Once committed, it supersedes earlier snapshots. Their files are not deleted.
    """
    path = editions.get_next_path(rows.sparkSession, f"{folder}/{name}")
    if file_format == PARQUET:
        rows.write.parquet(path)
    elif file_format == CSV:
        _write_csv(rows, path)
    else:
        raise ValueError(f"Unknown format '{file_format}'; use '{CSV}' or '{PARQUET}'")
    return path


def _write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV, preserving surrounding whitespace and microseconds. Arrays are written as JSON."""
    array_columns = [name for name, dtype in rows.dtypes if dtype.startswith("array")]
    rows = rows.withColumns({name: F.to_json(quoted(name)) for name in array_columns})
    rows.write.option("timestampNTZFormat", _OUTPUT_TIMESTAMP_FORMAT).csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def publish(
    rows: DataFrame, folder: str, name: str, file_format: str = PARQUET
) -> DataFrame:
    """Write ``rows`` as a table and return a DataFrame that reads it back.

    The schema is known and each file is one task's output, so CSV needs no validation pass or file
    splitting here. With CSV, empty strings and NaNs are read back as nulls, and array columns
    cannot be read back.
    """
    path = write_table(rows, folder, name, file_format)
    reader = rows.sparkSession.read.schema(rows.schema)
    if file_format == PARQUET:
        return reader.parquet(path)
    reader = reader.options(
        multiLine=True, timestampNTZFormat=_OUTPUT_TIMESTAMP_FORMAT, **_CSV_READ_OPTIONS
    )
    double_columns = (column for column, dtype in rows.dtypes if dtype == "double")
    nan_to_null_exprs = {
        column: F.expr(f"nanvl({quoted(column)}, NULL)") for column in double_columns
    }
    return reader.csv(path).withColumns(nan_to_null_exprs)


def read_published_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the latest snapshot of a Parquet table written by a job."""
    return spark.read.parquet(editions.get_current_path(spark, f"{folder}/{name}"))
