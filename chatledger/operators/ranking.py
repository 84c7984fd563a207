"""Top-N ranking."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number


def top_n(df: DataFrame, limit: int, *order_by: Column) -> DataFrame:
    """Return the top `limit` rows with a leading `position`; only these are ranked in one task."""
    position = row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(limit).select(position.alias("position"), "*")
