"""CSV files of other programs, read by a declared schema and encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Stands for a field without quotes and content while a file is read; a control character that no text should hold.
_NO_FIELD = "\x00null\x00"


def read_quoted_csv(spark: SparkSession, path: str, schema: T.StructType | str, encoding: str = "UTF-8", header: bool = True,
                    separator: str = ",") -> DataFrame:
    r"""The records of the CSV files at ``path``, with every value exactly as written.

    A quoted field may hold separators, line breaks and doubled quotes. An empty field without quotes is null; ``""`` is an
    empty string. Blanks and backslashes are kept. Records end with ``\n``. A header must name the columns of the schema, and a
    record that does not fit the schema is an error. As line breaks may stand inside a record, one task reads a whole file, so a large
    export should come in several.
    """
    return (spark.read.schema(schema).option("encoding", encoding).option("header", header).option("sep", separator)
            .option("multiLine", True).option("lineSep", "\n").option("quote", '"').option("escape", '"')
            .option("nullValue", _NO_FIELD).option("emptyValue", "").option("enforceSchema", False).option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
