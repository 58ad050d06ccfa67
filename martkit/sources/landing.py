"""File sources: validated CSV exports and dated landing files of the web shop.

Landing files follow ``<root>/<feed>/<feed>_<yyyyMMdd>.<csv|json>``. One scan reads every file of
a feed (a whole date range in one job); each row's ``load_date`` comes from its file name via the
``_metadata`` column, so no driver-side loop over files is needed.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.scalar import is_finite, number_text
from martkit.operators.cleaning import check_columns
from martkit.session import work_dir

CUSTOMER_DDL = ("customer_id bigint, first_name string, last_name string, email string, signup_date date, "
                "country string")
PRODUCT_DDL = "product_id bigint, product_name string, category string, unit_price decimal(10,2)"
ORDER_DDL = ("order_id bigint, order_timestamp timestamp_ntz, customer_id bigint, product_id bigint, quantity int, "
             "total_amount decimal(10,2), currency string, status string")
FEED_FORMATS = {"customers": ("csv", CUSTOMER_DDL), "products": ("csv", PRODUCT_DDL), "orders": ("json", ORDER_DDL)}
# Date part of a landing file name, e.g. customers_20250101.csv -> 20250101.
FILE_DATE_PATTERN = r"_(\d{8})\.[A-Za-z]+$"


def read_csv_text(spark: SparkSession, path: str, schema: str | None = None, header: bool = True,
                  files: str | None = None) -> DataFrame:
    """CSV files with every column as text, exactly as written; empty text reads as NULL.

    Values may hold commas, doubled quotes, line breaks and outer spaces, so one task reads a whole
    file. All files must have the same header. A row with missing or surplus fields fails the read,
    naming its file. ``files`` limits a folder to names that match a pattern.
    """
    reader = spark.read.option("multiLine", True).option("escape", '"').option("mode", "FAILFAST") \
        .option("header", header).option("enforceSchema", not header)
    if files:
        reader = reader.option("pathGlobFilter", files)
    text = (reader.schema(schema) if schema else reader).csv(path)
    file = F.col("_metadata.file_name").alias("file_name")
    return text.select(file, *[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in text.columns])


def read_csv_validated(spark: SparkSession, path: str, expected, name: str = "input") -> DataFrame:
    """A CSV export with a header, every column read as text; fails naming any expected column
    that is absent (names compared exactly). Extra columns pass."""
    return check_columns(read_csv_text(spark, path).drop("file_name"), expected, name)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A CSV export with a header, each column typed by all its values.

    A column is ``bigint`` if all values are whole numbers, ``double`` if all are numbers, otherwise
    text; missing values have no say, and a column without any value is text. Whole numbers that
    would not read back as written, such as ``007`` or ones beyond ``bigint``, count as text. One
    aggregation judges all columns, and only its two answers per column reach the driver.
    """
    text = read_csv_text(spark, path).drop("file_name")

    def every(column: str, holds: F.Column) -> F.Column:
        value = F.col(f"`{column}`")
        return F.coalesce(F.bool_and(F.when(value.isNotNull(), F.coalesce(holds, F.lit(False)))), F.lit(False))

    checks = []
    for n, column in enumerate(text.columns):
        value = F.col(f"`{column}`")
        whole = value.try_cast("bigint").cast("string") == value
        number = is_finite(number_text(value)) & (whole | ~value.rlike(r"^[+-]?\d+$") & ~value.rlike(r"^\s|\s$"))
        checks += [every(column, whole).alias(f"whole_{n}"), every(column, F.coalesce(whole, F.lit(False)) | number).alias(f"number_{n}")]
    found = text.agg(*checks).first()
    return text.select(*[
        F.col(f"`{c}`").cast("bigint" if found[f"whole_{n}"] else "double" if found[f"number_{n}"] else "string").alias(c)
        for n, c in enumerate(text.columns)])


def _array_lines(spark: SparkSession, paths: list[str]) -> tuple[str, list[str]]:
    """Rewrite JSON arrays of flat records with one record per line, so that many tasks can read them.

    Returns the folder written, partitioned by ``file_name``, and the paths that are not in it: arrays that
    cannot be cut at every closing brace because they are nested, hold braces in their texts or are broken.
    """
    pieces = spark.read.option("lineSep", "}").text(paths)
    bare = F.regexp_replace(F.regexp_replace("value", r"\\.", ""), r'"[^"]*"', "")
    end = F.col("value").rlike(r"^\s*\]\s*$")
    judged = pieces.select(F.col("_metadata.file_path").alias("path"), end.alias("end"), bare.alias("bare")).groupBy("path").agg(
        (F.bool_and(F.col("end") | F.col("bare").rlike(r'^\s*[\[,]\s*\{[^{}"]*$')) & (F.count_if("end") == 1)
         & (F.count_if(F.col("bare").rlike(r"^\s*\[")) == 1)).alias("flat")).collect()
    flat = [unquote(r["path"]) for r in judged if r["flat"]]
    folder = work_dir(spark, "json-lines")
    if flat:
        record = F.regexp_replace(F.regexp_replace("value", r"^\s*[\[,]\s*", ""), r"[\r\n]+", " ")
        spark.read.option("lineSep", "}").text(flat).where(~end).select(
            F.col("_metadata.file_name").alias("file_name"), F.concat(record, F.lit("}")).alias("value")
        ).write.partitionBy("file_name").text(folder)
    return folder if flat else "", sorted(set(paths) - set(flat))


def _read_json_text(spark: SparkSession, path: str, schema: str, files: str) -> DataFrame:
    """JSON files with every field as text. A file holds one array of objects or one object per line.

    Files of lines are split over many tasks, and so are arrays of flat records. Other arrays are read whole."""
    lines = spark.read.option("pathGlobFilter", files).text(path)
    first = F.substring(F.ltrim("value"), 1, 1)
    # Line breaks inside JSON text are escaped, so only an array's own line starts with a bracket.
    forms = lines.filter(first != "").groupBy(F.col("_metadata.file_path").alias("path")).agg(
        F.bool_or(first == "[").alias("array")).collect()
    read = spark.createDataFrame([], f"file_name string, {schema}")
    arrays = [unquote(r["path"]) for r in forms if r["array"]]
    cut, whole = _array_lines(spark, arrays) if arrays else ("", [])
    if cut:
        read = read.unionByName(spark.read.schema(f"{schema}, file_name string").option("mode", "FAILFAST").json(cut))
    for array, paths in ((True, whole), (False, [unquote(r["path"]) for r in forms if not r["array"]])):
        if paths:
            found = spark.read.schema(schema).option("mode", "FAILFAST").option("multiLine", array).json(paths)
            read = read.unionByName(found.select(F.col("_metadata.file_name").alias("file_name"), *found.columns))
    return read


def _typed(name: str, kind: str) -> F.Column:
    """The value of a text column as ``kind``; one that doesn't fit fails the read, naming file and column."""
    text = F.col(name)
    if kind == "string":
        return text
    given = F.nullif(F.trim(text), F.lit(""))
    value = given.try_cast(kind)
    fits = value.isNotNull()
    if kind.startswith("decimal"):
        fits = fits & (value == given.try_cast("decimal(38,18)"))
    problem = F.concat(F.col("file_name"), F.lit(f": {name} is not {kind}: "), given)
    return F.when(given.isNotNull() & ~F.coalesce(fits, F.lit(False)), F.raise_error(problem).cast(kind)).otherwise(value)


def read_landing(spark: SparkSession, root: str, feed: str, header: bool = True) -> DataFrame:
    """Every landing file of ``feed``, typed, with the ``load_date`` of its name.

    CSV fields bind by position to the declared columns; with ``header`` the first line must name
    them. JSON files hold one array of records or one record per line, and a missing key reads as
    NULL. So does an empty field. A value of another type fails the read, naming its file.
    """
    fmt, ddl = FEED_FORMATS[feed]
    fields = [c.split() for c in ddl.split(", ")]
    text = ", ".join(f"{name} string" for name, _ in fields)
    path, files = f"{root.rstrip('/')}/{feed}", f"{feed}_*.{fmt}"
    rows = read_csv_text(spark, path, text, header, files) if fmt == "csv" else _read_json_text(spark, path, text, files)
    day = F.to_date(F.nullif(F.regexp_extract("file_name", FILE_DATE_PATTERN, 1), F.lit("")), "yyyyMMdd")
    return rows.select(*[_typed(name, kind).alias(name) for name, kind in fields], day.alias("load_date"))


def landing_dates(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """(feed, load_date) for every landing file of ``feed``, from the file listing alone (no
    file contents are read)."""
    fmt, _ = FEED_FORMATS[feed]
    files = spark.read.format("binaryFile").option("pathGlobFilter", f"{feed}_*.{fmt}") \
        .load(f"{root.rstrip('/')}/{feed}").select("path")
    date_text = F.regexp_extract(F.col("path"), FILE_DATE_PATTERN, 1)
    return files.select(F.lit(feed).alias("feed"), F.to_date(date_text, "yyyyMMdd").alias("load_date"))
