"""CSV export and import that keep values exactly as they are.

Spark's CSV defaults trim white space on write and read an empty quoted
string back as NULL, which would erase the very defects the audits look
for. The writer and reader here turn both off and mark NULL as ``\\N``, and
write dates as ISO text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_NULL_MARK = "\\N"


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder with a header line; overwrites ``path``."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("sep", ",")
        .option("dateFormat", "yyyy-MM-dd")
        .option("nullValue", _NULL_MARK)
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV folder written by ``write_csv`` with a declared schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", ",")
        .option("dateFormat", "yyyy-MM-dd")
        .option("nullValue", _NULL_MARK)
        .option("mode", "FAILFAST")
        .csv(path)
    )
