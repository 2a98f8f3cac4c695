"""Raw CSV feed files: splitting lines into fields, binding them by header, validating files.

Input is a table of lines (``file_name``, ``line_no``, ``line``), the form in
which feed files are landed; ``lines_from_path`` builds it from files.
Each file's line 1 is its header and binds columns by name, so files may order
their columns differently and add columns of their own.

Field rules: fields are separated by commas. A field starting with a double
quote runs to the next unescaped double quote, which must be followed by a
comma or the end of the line; inside it a backslash makes the next character
literal. An unquoted empty field is null and nothing is trimmed. Splitting is a
single regular-expression scan on the JVM; a line whose fields do not cover it
exactly (an unclosed quote, text after a closing quote) is malformed.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.schema import MATCH_COLUMNS

EXTRA_COLUMNS = ["attendance"]
RECORD_COLUMNS = MATCH_COLUMNS + EXTRA_COLUMNS

QUOTED_FIELD = r'"(?:[^"\\]|\\.)*+"'
PLAIN_FIELD = r'(?:[^,"][^,]*+)?'
FIELD = rf'(?s)({QUOTED_FIELD}|{PLAIN_FIELD})(?:,|\z)'


def strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.substr(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """Decoded fields of a CSV line, or null when the line is malformed."""
    pieces = F.regexp_extract_all(line, F.lit(FIELD), F.lit(0))
    raw = F.regexp_extract_all(line, F.lit(FIELD), F.lit(1))
    # the scan ends with an empty match at the end unless the line ends in a comma
    spurious = F.when((line != "") & ~line.endswith(","), 1).otherwise(0)
    fields = F.slice(raw, 1, F.size(raw) - spurious)
    decoded = F.transform(
        fields,
        lambda f: F.when(f == "", F.lit(None).cast("string"))
        .when(f.startswith('"'), F.regexp_replace(F.substr(f, F.lit(2), F.length(f) - 2), r"(?s)\\(.)", "$1"))
        .otherwise(f),
    )
    return F.when(F.array_join(pieces, "") == line, decoded)


def lines_from_path(spark: SparkSession, path: str) -> DataFrame:
    """Line table (file_name, line_no, line) of the text file at ``path``, or of all files in that folder.

    Spark splits large files among tasks. A line's number is its place in its
    split plus the lines of the file's earlier splits.
    """
    read = spark.read.option("recursiveFileLookup", "true").text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = read.groupBy("file_name", "split").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines")).select(
        "file_name", "split", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return read.join(splits, ["file_name", "split"]).select(
        "file_name", (F.col("place") + F.col("shift")).alias("line_no"), "line")


def _classified(lines: DataFrame) -> DataFrame:
    """Every line with its kind, fields and the file's header."""
    clean = lines.select("file_name", "line_no", strip_carriage_return(F.col("line")).alias("line"))
    headers = clean.where(F.col("line_no") == 1).select(
        "file_name", F.col("line").alias("header_line"), F.split("line", ",").alias("header")
    )
    body = clean.where(F.col("line_no") >= 1).join(headers, "file_name", "inner")
    # fields get a projection of their own, so that a line is split once for its kind and its values
    split = body.select("*", split_fields(F.col("line")).alias("fields"))
    kind = (
        F.when(F.col("line_no") == 1, "header")
        .when(F.col("line") == "", "blank")
        .when(F.col("line") == F.col("header_line"), "repeated_header")
        .when(F.col("fields").isNull(), "open_quote")
        .when(F.size("fields") != F.size("header"), "field_count")
        .otherwise("data")
    )
    return split.select("file_name", "line_no", "line", "header", "fields", kind.alias("kind"))


def split_lines(lines: DataFrame) -> DataFrame:
    """Every line with its ``kind``: data lines as match records, the others with their text.

    ``read_matches_csv`` and ``malformed_lines`` take this result in place of
    lines, so a job that needs both, or reads the records several times, splits
    the lines once and stores them. Lines already split are returned as they are.
    """
    if "kind" in lines.columns:
        return lines

    def bound(name):
        pos = F.array_position(F.col("header"), name)
        return F.when((F.col("kind") == "data") & (pos > 0), F.try_element_at(F.col("fields"), pos.cast("int"))).alias(name)

    text = F.when(F.col("kind") != "data", F.col("line")).alias("line")
    return _classified(lines).select("file_name", "line_no", text, "kind", *[bound(c) for c in RECORD_COLUMNS])


def missing_columns(header: Column) -> Column:
    """Match columns absent from a header, in match-column order."""
    return F.filter(F.array(*[F.lit(c) for c in MATCH_COLUMNS]), lambda c: ~F.array_contains(header, c))


def check_headers(lines: DataFrame, show: int = 20) -> None:
    """Fail when a file's header lacks one of the twelve match columns.

    An eager check over line 1 of every file (the line filter reaches the
    scan); only the names of at most ``show`` offending files reach the driver.
    """
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name", missing_columns(F.split(strip_carriage_return(F.col("line")), ",")).alias("missing")
    )
    bad = headers.where(F.size("missing") > 0)
    first = bad.limit(show).collect()
    if first:
        listed = "; ".join(f"{r.file_name} lacks columns: {', '.join(r.missing)}" for r in first)
        raise ValueError(f"{bad.count()} feed files lack match columns: {listed}")


def read_matches_csv(lines: DataFrame) -> DataFrame:
    """All-string match records of the data lines, bound by each file's header.

    Output: the twelve match columns and ``attendance`` (null where a file lacks
    it), then ``file_name`` and ``line_no``. Raises ValueError at once when a
    header lacks a match column (``check_headers``). Blank lines, repeated
    headers and malformed lines yield no row (see ``malformed_lines``).
    """
    check_headers(lines)
    return split_lines(lines).where(F.col("kind") == "data").select(*RECORD_COLUMNS, "file_name", "line_no")


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Quarantine of lines that yield no record because they are malformed, with file and line number."""
    return split_lines(lines).where(F.col("kind").isin("open_quote", "field_count")).select(
        "file_name", "line_no", "line", F.col("kind").alias("reason")
    )


def feed_file_validation(lines: DataFrame) -> DataFrame:
    """Per file: header, missing and extra columns, and counts of each kind of later line."""
    headers = (
        lines.where(F.col("line_no") == 1)
        .select("file_name", F.split(strip_carriage_return(F.col("line")), ",").alias("header"))
    )
    counts = _classified(lines).groupBy("file_name").agg(
        *[F.count_if(F.col("kind") == k).alias(n) for k, n in (
            ("data", "data_lines"), ("blank", "blank_lines"), ("repeated_header", "repeated_headers"),
        )],
        F.count_if(F.col("kind").isin("open_quote", "field_count")).alias("malformed_lines"),
    )
    known = F.array(*[F.lit(c) for c in MATCH_COLUMNS])
    out = headers.join(counts, "file_name", "left")
    return out.select(
        "file_name", "header",
        missing_columns(F.col("header")).alias("missing_columns"),
        F.filter("header", lambda h: ~F.array_contains(known, h)).alias("extra_columns"),
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("data_lines", "blank_lines", "repeated_headers", "malformed_lines")],
    )
