"""Corpus table schemas and reader. Each table is a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns mapped to None keep their stored type.
TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int"},
    "benchmark": {"item_id": None, "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<double>"},
}


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table, selecting and casting the schema columns that are present. Other columns are dropped."""
    raw_df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    column_types = {
        name: dtype
        for name, dtype in TABLE_SCHEMAS[table].items()
        if name in raw_df.columns
    }
    return raw_df.select(
        *(
            F.col(name).cast(dtype) if dtype else name
            for name, dtype in column_types.items()
        )
    )
