"""Read tables from a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from wickline.sources.files import get_dataset_path


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a corpus table. The operators require these columns:

    - ``documents``: ``doc_id``, ``text``, ``source``
    - ``labels``: ``doc_id``, ``toxic``
    - ``pages``: ``page_id``, ``url``, ``html``
    - ``embeddings``: ``vec_id``, ``embedding``, ``label``
    """
    return spark.read.parquet(get_dataset_path(data_dir, name))
