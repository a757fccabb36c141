"""Reader for unquoted text files with multiple field delimiters."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.functions.core import all_of

COMMA_OR_TAB = "[,\t]"
STATUS_OK = "ok"
STATUS_MALFORMED = "broken"


def read_multi_delimited(
    spark: SparkSession, path: str, schema: str, pattern: str = COMMA_OR_TAB
) -> DataFrame:
    """Split each line on the regular expression ``pattern`` into the columns of ``schema``.

    Header lines are detected by column name (``Last Price`` matches ``last_price``) and skipped.
    Empty fields become null. A line with the wrong number of fields, or a value that can't be cast
    to its type, gets ``status`` ``broken`` instead of ``ok``: only its first column is parsed, as
    an identifier, and the original text is preserved in ``raw_line``.
    """
    target_schema = StructType.fromDDL(schema)
    fields = F.col("fields")
    is_header = (F.size(fields) == len(target_schema)) & all_of(
        F.get(fields, position).rlike(_build_header_pattern(name))
        for position, name in enumerate(target_schema.names)
    )
    lines = (
        spark.read.text(path)
        # explode() stops the optimizer from inlining the split into every filter on a field.
        .withColumn("fields", F.explode(F.array(F.split("value", pattern, -1)))).filter(
            ~is_header
        )
    )

    raw_values = [
        F.nullif(F.get(fields, position), F.lit(""))
        for position in range(len(target_schema))
    ]
    values = [
        raw.try_cast(field.dataType) for raw, field in zip(raw_values, target_schema)
    ]
    is_castable = all_of(
        raw.isNull() | value.isNotNull() for raw, value in zip(raw_values, values)
    )
    validated = lines.withColumn(
        "intact", (F.size(fields) == len(target_schema)) & is_castable
    )

    is_valid = F.col("intact")
    return validated.select(
        values[0].alias(target_schema.names[0]),
        F.when(is_valid, STATUS_OK).otherwise(STATUS_MALFORMED).alias("status"),
        *(
            F.when(is_valid, value).alias(name)
            for name, value in zip(target_schema.names[1:], values[1:])
        ),
        F.when(~is_valid, F.col("value")).alias("raw_line"),
    )


def _build_header_pattern(name: str) -> str:
    name_pattern = r"(?:_|\s+)".join(map(re.escape, name.split("_")))
    return rf"(?iu)^\s*{name_pattern}\s*\z"
