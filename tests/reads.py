"""Test helper for counting how many times Spark jobs read a DataFrame's rows."""

from pyspark.sql.functions import udf


class ReadCounter:
    def __init__(self, spark):
        self._rows = spark.sparkContext.accumulator(0)

    @property
    def rows(self):
        return self._rows.value

    def watch(self, df):
        """Return the rows unchanged, counting every read even if a downstream filter drops the row."""
        accumulator = self._rows
        return df.filter(
            udf(lambda: accumulator.add(1) or True, "boolean").asNondeterministic()()
        )
