"""CSV review exports with a header, multiline quoted fields, doubled quotes and literal backslashes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.sources import files
from shelfrank.sources.csv_records import read_records

# Maps CSV header names to DataFrame column names.
HEADER_NAMES = {
    "UserId": "user_id",
    "ProductId": "product_id",
    "Score": "score",
    "Time": "review_time",
}

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_QUOTED = f'"{_INSIDE_QUOTES}"?+'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def select_review_columns(
    header: list[str], all_columns: bool = False
) -> dict[str, int]:
    """Map each review column to its header index, including extra columns if ``all_columns`` is set."""
    missing_columns = [name for name in HEADER_NAMES if name not in header]
    if missing_columns:
        raise ValueError(
            f"the review export lacks the columns {', '.join(missing_columns)}"
        )
    indices = {column: header.index(name) for name, column in HEADER_NAMES.items()}
    for index, name in enumerate(header):
        if all_columns and name not in HEADER_NAMES:
            indices[
                f"{name}_{index}" if name.lower() in ("review_id", *indices) else name
            ] = index
    return indices


def read_reviews_csv(
    spark: SparkSession, path: str, all_columns: bool = False
) -> DataFrame:
    """Read the four review columns, or all columns, from a CSV file or a folder of files with one layout.

    Types are not inferred, so ids keep their leading zeros, and only empty fields are null. ``review_id``
    is the file name and record number, so it sorts in file order and is stable if the file is moved.
    All file sizes use the same code path, and a file is split across tasks unless its compression prevents it.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"no review export at {path}")
    header = spark.read.csv(
        path, header=True, multiLine=True, escape='"', lineSep="\n"
    ).columns
    indices = select_review_columns(
        [name.removesuffix("\r") for name in header], all_columns
    )
    selected = ", ".join(f"get(fields, {index})" for index in indices.values())
    raw = f"transform(array({_split_fields_sql('record')}), fields -> array({selected}, string(size(fields))))[0]"
    records = read_records(
        spark, path, F.expr(f"transform({raw}, field -> {_unquote_sql('field')})")
    )

    header_matches = (
        F.slice("parsed", 1, len(HEADER_NAMES)) == F.lit(list(HEADER_NAMES))
    ) & (F.element_at("parsed", -1) == str(len(header)))
    header_error = F.raise_error(
        "a CSV header does not conform to that of the other files"
    )
    return records.where(
        F.when(records.number > 0, True)
        .when(header_matches, False)
        .otherwise(header_error)
    ).select(
        F.struct("file_name", "number").alias("review_id"),
        *(
            F.nullif(records.parsed[i], F.lit("")).alias(name)
            for i, name in enumerate(indices)
        ),
    )


def write_reviews_csv(reviews: DataFrame, path: str) -> None:
    """Export reviews, with all their columns, to a new folder of CSV files."""
    reviews.withColumnsRenamed(
        {column: name for name, column in HEADER_NAMES.items()}
    ).write.csv(
        path,
        header=True,
        escape='"',
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_review_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of exports as ``file_name, file_text`` rows for :func:`parse_review_files`."""
    files_df = spark.read.text(path, wholetext=True)
    return files_df.selectExpr("_metadata.file_name", "value AS file_text")


def parse_review_files(files_df: DataFrame) -> DataFrame:
    """Parse the four review columns from whole CSV files with different layouts.

    Spark's CSV reader binds columns by position, using one header for all files. This uses each file's
    own header instead. Files missing a required column are skipped; :func:`unusable_review_files` lists
    them. Empty fields and fields missing from a short record are null.
    """
    position_exprs = [
        f"int(array_position(header, '{name}')) AS {name}" for name in HEADER_NAMES
    ]
    explode_expr = f"posexplode(regexp_extract_all(file_text, r'{_RECORD}', 0)) AS (number, record)"
    records = (
        _with_header(files_df)
        .selectExpr("file_name", "file_text", *position_exprs)
        .where(f"least({', '.join(HEADER_NAMES)}) > 0")
        .selectExpr("file_name", *HEADER_NAMES, explode_expr)
        .where("number > 0")
        .selectExpr(
            "file_name", *HEADER_NAMES, f"{_split_fields_sql('record')} AS fields"
        )
    )
    value_exprs = [
        f"nullif({_unquote_sql(f'try_element_at(fields, {name})')}, '') AS {column}"
        for name, column in HEADER_NAMES.items()
    ]
    return records.selectExpr("file_name", *value_exprs)


def unusable_review_files(files_df: DataFrame) -> DataFrame:
    """Return the files missing required columns, each with a comma-separated list of those columns."""
    missing_columns = F.array_except(F.lit(list(HEADER_NAMES)), "header")
    report = _with_header(files_df).select(
        "file_name", F.array_join(missing_columns, ",").alias("lacking")
    )
    return report.where("lacking <> ''")


def _with_header(files_df: DataFrame) -> DataFrame:
    """Add a ``header`` column. ``explode`` ensures it is parsed once, however many filters use it."""
    first_record = f"regexp_extract(file_text, r'{_RECORD}', 0)"
    header_expr = (
        f"transform({_split_fields_sql(first_record)}, name -> {_unquote_sql('name')})"
    )
    without_bom = files_df.withColumn(
        "file_text", F.ltrim("file_text", F.lit(_BYTE_ORDER_MARK))
    )
    return without_bom.withColumn("header", F.expr(f"explode(array({header_expr}))"))


def _split_fields_sql(record: str) -> str:
    return f"regexp_extract_all(concat(',', {record}), r',({_FIELD})', 1)"


def _unquote_sql(field: str) -> str:
    """Build SQL to unquote a field, keeping any text after the closing quote. Most fields skip the regex."""
    unescaped = (
        f"""replace(regexp_extract({field}, r'^"({_INSIDE_QUOTES})'), '""', '"')"""
    )
    return f"""CASE WHEN NOT startswith({field}, '"') THEN {field}
        WHEN locate('"', {field}, 2) = length({field}) THEN substr({field}, 2, length({field}) - 2)
        ELSE concat({unescaped}, regexp_replace({field}, r'^{_QUOTED}', '')) END"""
