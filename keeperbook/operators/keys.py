"""Hashed surrogate keys that reduce the shuffle size of long string keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keeperbook.operators.joins import skew_join
from keeperbook.session import materialize


def _hashed(value: Column) -> Column:
    return F.when(value.isNotNull(), F.xxhash64(value))


class KeyHasher:
    """Replaces a string column with 8-byte hashes, which preserve equality but not ordering.

    All distinct values are checked for hash collisions first. If there is a collision, or the
    column is not a string column, the values are left unchanged, so results are always exact.
    """

    def __init__(self, rows: DataFrame, column: str) -> None:
        self._column, self._texts = column, None
        if dict(rows.dtypes)[column] == "string":
            lookup = rows.select(column).dropna().distinct()
            lookup = materialize(
                lookup.select(_hashed(F.col(column)), column).toDF("key", "text")
            )
            if lookup.groupBy("key").count().where("count > 1").isEmpty():
                self._texts = lookup

    def shorten(self, rows: DataFrame) -> DataFrame:
        """Hash the key column. Its values must be among those checked for collisions."""
        if self._texts is None:
            return rows
        return rows.withColumn(self._column, _hashed(F.col(self._column)))

    def restore(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Replace the hashes in ``columns`` with the original strings."""
        if self._texts is None:
            return rows
        for column in columns:
            joined = skew_join(
                rows, self._texts.toDF(column, "_text"), [column], "left"
            )
            rows = joined.withColumn(column, F.col("_text")).select(*rows.columns)
        return rows
