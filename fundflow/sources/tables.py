"""Read input tables from a dataset: a folder with one ``<name>.parquet`` file or folder per table."""

from pyspark.sql import DataFrame, SparkSession

from fundflow.schemas import TABLE_SCHEMAS
from fundflow.storage import folders

# Tables with a whole document per row. They compress so well that a small file can take minutes to parse.
_DOCUMENT_TABLES = {"listing_pages", "report_files"}
_DOCUMENT_BYTES_PER_CORE = 4 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the dataset using its declared schema."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    if (
        name in _DOCUMENT_TABLES
        and folders.size_in_bytes(spark, path) < num_cores * _DOCUMENT_BYTES_PER_CORE
    ):
        # Spark would split an input this small into fewer partitions than there are cores.
        return df.repartition(num_cores, TABLE_SCHEMAS[name].names[0])
    return df
