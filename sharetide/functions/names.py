"""Actor name normalization for matching spelling variants."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def _lower_nfkc(names: pd.Series) -> pd.Series:
    return names.str.normalize("NFKC").str.lower()


def with_normalized_name(df: DataFrame, name_col: str) -> DataFrame:
    """Add ``plain``: the lowercase NFKC form of the name, with whitespace collapsed and trimmed. Accents are preserved.

    Spark has no built-in Unicode normalization, so a pandas UDF is used, but only for rows with non-ASCII names.
    """
    is_ascii = F.octet_length(name_col).eqNullSafe(F.length(name_col))
    ascii_df = df.where(is_ascii).withColumn("plain", F.lower(name_col))
    lowercase_df = ascii_df.unionByName(
        df.where(~is_ascii).withColumn("plain", _lower_nfkc(name_col))
    )
    return lowercase_df.withColumn(
        "plain", F.trim(F.regexp_replace("plain", r"[ \t\r\n]+", " "))
    )
