"""Delimited text files: dated series and labelled measurement rows.

Every column is read as text, so no pass over the data infers types, and is
then parsed by the same strict rules as the tables: dates must be
year-month-day and numbers plain decimals. Anything else becomes NULL, or,
with ``strict=True``, fails the job naming the bad value. Spark splits large
files across tasks, and each row keeps the path of the file it came from.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furrow.functions.parsing import parse_decimal, parse_ymd


def _quoted(name: str) -> Column:
    """A column whose header may hold spaces, dots or slashes."""
    return F.col("`" + name.replace("`", "``") + "`")


def _checked(parsed: Column, raw: Column, what: str, strict: bool) -> Column:
    if not strict:
        return parsed
    bad = parsed.isNull() & raw.isNotNull() & (F.trim(raw) != F.lit(""))
    return F.when(bad, F.raise_error(F.concat(F.lit(f"unparsable {what}: "), raw))).otherwise(parsed)


def read_series_csv(spark: SparkSession, path: str, date_column: str,
                    value_columns: Sequence[str] | Mapping[str, str], sep: str = ",",
                    strict: bool = False) -> DataFrame:
    """A dated series file (or folder of files) with a header row.

    Returns ``date`` (DateType), one double column per value column (named
    as in ``value_columns`` when it maps header names to output names, else
    by the header name) and ``source_file``. Header names are matched
    exactly, so names such as ``USD/EUR`` or ``Exchange rate`` work as they
    are.
    """
    names = dict(value_columns) if isinstance(value_columns, Mapping) else {c: c for c in value_columns}
    raw = spark.read.options(header=True, inferSchema=False, sep=sep, mode="PERMISSIVE").csv(path)
    missing = [c for c in [date_column, *names] if c not in raw.columns]
    if missing:
        raise ValueError(f"{path}: no column {missing}; header has {raw.columns}")
    d = _quoted(date_column)
    cols = [_checked(parse_ymd(d), d, "date", strict).alias("date")]
    for header, out in names.items():
        v = _quoted(header)
        cols.append(_checked(parse_decimal(v), v, f"number in {header}", strict).alias(out))
    return raw.select(*cols, F.col("_metadata.file_path").alias("source_file"))


def read_labeled_csv(spark: SparkSession, path: str, n_features: int, prefix: str = "rv_",
                     id_column: str = "sample_id", label_column: str = "diagnosis", sep: str = ",",
                     header: bool = True, strict: bool = False) -> DataFrame:
    """Rows of an id, a text label and ``n_features`` numbers, by position.

    Columns come out as ``id_column`` (long), ``label_column`` (string) and
    ``{prefix}1`` ... ``{prefix}n`` (double): the shape of the labelled
    tumour table, so its cleaning applies unchanged.
    """
    if n_features < 1:
        raise ValueError("n_features must be positive")
    text = [f"_c{i}" for i in range(n_features + 2)]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in text])
    raw = spark.read.options(header=header, sep=sep, mode="PERMISSIVE").schema(schema).csv(path)
    ident = F.col(text[0])
    ident_num = F.when(F.trim(ident).rlike(r"^[+-]?[0-9]+$"), F.trim(ident).cast("long"))
    cols = [_checked(ident_num, ident, id_column, strict).alias(id_column),
            F.col(text[1]).alias(label_column)]
    for i in range(1, n_features + 1):
        v = F.col(text[i + 1])
        cols.append(_checked(parse_decimal(v), v, f"{prefix}{i}", strict).alias(f"{prefix}{i}"))
    return raw.select(*cols)
