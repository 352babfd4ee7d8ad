"""Steps shared by the corpus operators: numbered rows and text scans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.sinks.staged import materialise

# Words everywhere in this package are runs of characters other than ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Texts go to Python in batches of at most this many bytes, so that a worker's
# memory does not depend on how long the documents are.
ARROW_BATCH_BYTES = 4 << 20


def number_rows(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """A written copy of ``df`` with a unique number in every row, and the new column's name, which no other column has."""
    key, taken = "row_id", {c.lower() for c in df.columns}
    while key in taken:
        key += "_"
    return materialise(df.withColumn(key, F.monotonically_increasing_id()), name), key


def bound_batches(spark: SparkSession) -> None:
    """Bound the batches that Python workers receive, by bytes as well as by rows."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES))


def read_documents(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The named columns of the whole ``documents`` table."""
    bound_batches(spark)
    return spark.read.parquet(f"{root}/documents.parquet").select(*columns)


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of documents that no model may learn from, by checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2
