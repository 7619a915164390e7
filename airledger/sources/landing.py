"""Landing-zone text files as Spark rows: lines of each file, fields bound by the file's own header.

The input is a binary-file table (``path``, ``content``, ...) as ``spark.read.format('binaryFile')``
returns it. Each file's text is split into lines on the executors; fields are split by one
pattern (JVM side), however many there are, and every target column is looked up by name in that file's
header, so a file with reordered columns gives the same values as one in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

# A comma and the field after it: in quotes, where two quotes stand for one, or up to the next comma.
_FIELD = r',("(?:[^"]++|"")*+"|[^,]*)'

# Latin-1 is the encoding of the flight report files.
FLIGHT_CSV_ENCODING = "ISO-8859-1"


def csv_fields(line: Column) -> Column:
    """One CSV line to an array of all its fields (quotes removed, empty fields NULL)."""
    quoted = lambda x: F.replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))
    return F.transform(fields, lambda x: F.when(x.startswith('"') & x.endswith('"') & (F.length(x) > 1), quoted(x)).when(x != "", x))


def file_lines(files: DataFrame, text: Column, keep: list[str]) -> DataFrame:
    """Data lines of each file with their 1-based number after the header, and the header.

    Blank lines (such as the one after the final newline) are dropped and not numbered. Lines are
    spread over all tasks before anything parses them, so one large file is not one task's work.
    """
    split = files.select(*keep, F.split(text, r"\r?\n").alias("_lines"))
    data = F.filter("_lines", lambda x, i: (i > 0) & (F.length(x) > 0))
    exploded = split.select(*keep, F.get(F.col("_lines"), F.lit(0)).alias("header"), F.posexplode(data).alias("line_number", "line"))
    return exploded.withColumn("line_number", F.col("line_number") + 1).repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def bind_by_header(lines: DataFrame, names: list[str], keep: list[str]) -> DataFrame:
    """Select the named fields of every line, each looked up in its own file's header."""
    with_arrays = lines.select(*keep, csv_fields(F.col("header")).alias("_h"), csv_fields(F.col("line")).alias("_f"))
    return with_arrays.select(
        *keep, *[F.get(F.col("_f"), F.array_position(F.col("_h"), name) - 1).alias(name) for name in names]
    )


def header_names(header: Column) -> Column:
    """The non-empty names of a header line (a trailing comma adds no column)."""
    return F.filter(csv_fields(header), lambda x: x.isNotNull() & (F.length(x) > 0))


def typed_columns(names_types: list[tuple[str, T.DataType]]) -> list[Column]:
    """Text columns converted to their declared types; unparsable text and empty fields, quoted or not, give NULL."""
    return [
        (F.nullif(F.col(n), F.lit("")) if isinstance(t, T.StringType) else F.trim(F.col(n)).try_cast(t.simpleString())).alias(n)
        for n, t in names_types
    ]


def select_files(raw: DataFrame, contains: str, suffix: str) -> DataFrame:
    return raw.filter(F.col("path").contains(contains) & F.lower(F.col("path")).endswith(suffix))
