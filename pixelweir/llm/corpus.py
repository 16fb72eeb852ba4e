"""Load the text tables of a data directory and define the key that identifies a document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, isnull, lit, struct, xxhash64

from pixelweir import storage
from pixelweir.llm.joins import with_join_hint
from pixelweir.session import configure
from pixelweir.sources.catalog import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
}

KEY_TYPE = "struct<unnamed: boolean, doc_id: long, text_hash: long>"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from a single file or a directory of files."""
    return (
        configure(spark)
        .read.schema(SCHEMAS[table_name])
        .parquet(table_path(data_dir, table_name))
    )


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def document_key() -> Column:
    """Return a non-null document key that sorts by ``doc_id``, with null ids last.

    The key is cast to the type it has when read back from storage. Otherwise a join would cast one
    side and reshuffle rows that are already partitioned correctly.
    """
    return struct(isnull("doc_id"), "doc_id", xxhash64(text_or_empty())).cast(KEY_TYPE)


def select_keyed_text(docs_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the document key as ``doc``, a non-null ``text`` and any ``extra_cols``."""
    configure(docs_df.sparkSession)
    return docs_df.select(
        document_key().alias("doc"), text_or_empty().alias("text"), *extra_cols
    )


def packed(docs_df: DataFrame) -> DataFrame:
    """Select the key as ``doc`` and nest all columns in a ``row`` struct to avoid name collisions."""
    return docs_df.select(document_key().alias("doc"), struct("*").alias("row"))


def exclude_documents(docs_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join ``docs_df`` against the ``doc`` keys of ``rejected_df``, keeping all columns."""
    rejected_keys_df = with_join_hint(storage.stage(rejected_df.select("doc")))
    return packed(docs_df).join(rejected_keys_df, "doc", "left_anti").select("row.*")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``crc32(str(doc_id)) % n_folds`` equals ``fold``. Null ids are in no fold."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)
