"""File-based sources and sinks.

* raw document folders (``{root}/{doc_type}/{doc_id}.{ext}``) read as one binary table;
* converted text folders (``{root}/{doc_type}/{doc_id}.txt``), listed by name or read whole,
  and written as one file for each document;
* CSV datasets whose cells hold whole documents and JSON, read and written so that
  multi-line and quoted cells survive a round trip;
* keyed JSON ledgers (one object, key to record);
* raw and text documents stored as tables partitioned by type.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsignals.sources.document_files import DocumentFiles
from docsignals.sources.storage import path_exists

# Null cells are written empty and unquoted, empty strings as "". On read, an
# unquoted empty cell comes back as the marker below (a private-use character that
# never stands alone in a cell), which Spark turns into null; "" stays ''.
_NULL_MARKER = "\ue000"
_CSV_READ = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "quote": '"',
    "mode": "FAILFAST",
    "nullValue": _NULL_MARKER,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_WRITE = {
    "header": True,
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _file_parts(path_col):
    name = F.element_at(F.split(path_col, "/"), -1)
    parent = F.element_at(F.split(path_col, "/"), -2)
    has_dot = name.contains(".")
    stem = F.when(has_dot, F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)).otherwise(name)
    ext = F.when(has_dot, F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1))).otherwise(F.lit(""))
    return parent, stem, ext


HTML_FILES = "*.[hH][tT][mM]*"


def list_documents(spark: SparkSession, root: str, names: str = "*", with_content: bool = False) -> DataFrame:
    """Files under ``{root}/{doc_type}/`` whose names match a glob: doc_type, doc_id (the name up
    to its last dot, as written), file_ext (lower-cased suffix) and landed_at.

    Without ``with_content`` no file is opened, so listing costs the same for files of any size.
    A missing folder has no files.
    """
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    if path_exists(spark, root):
        reader = spark.read.format("binaryFile").schema(schema)
        df = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", names).load(root)
    else:
        df = spark.createDataFrame([], schema)
    parent, stem, ext = _file_parts(F.col("path"))
    columns = [parent.alias("doc_type"), stem.alias("doc_id"), ext.alias("file_ext"), F.col("modificationTime").alias("landed_at")]
    return df.select(*columns, *(["content"] if with_content else []))


def scan_raw_documents(spark: SparkSession, root: str, doc_types: list[str] | None = None) -> DataFrame:
    """Every file under ``{root}/{doc_type}/`` as in ``list_documents``, with its ``content``.
    Only the chosen type folders are listed."""
    folders = [f"{root.rstrip('/')}/{t}" for t in doc_types] if doc_types else [root]
    return reduce(DataFrame.unionByName, (list_documents(spark, folder, with_content=True) for folder in folders))


def scan_files_to_convert(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``{root}/{doc_type}/``; only HTML files are opened for their ``content``
    (PDF text comes from the page table, other formats are skipped)."""
    others = list_documents(spark, root).where(~F.col("file_ext").startswith("htm"))
    html = list_documents(spark, root, HTML_FILES, with_content=True).where(F.col("file_ext").startswith("htm"))
    return html.unionByName(others.withColumn("content", F.lit(None).cast("binary")))


def scan_text_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every ``*.txt`` under ``{root}/{doc_type}/``: doc_type, doc_id, local_path, text."""
    df = spark.read.text(root, wholetext=True, pathGlobFilter="*.txt", recursiveFileLookup=True)
    df = df.select("value", F.url_decode(F.replace(F.input_file_name(), F.lit("+"), F.lit("%2B"))).alias("path"))
    parent, stem, _ = _file_parts(F.col("path"))
    return df.select(
        parent.alias("doc_type"),
        stem.alias("doc_id"),
        F.concat_ws("/", parent, F.concat(stem, F.lit(".txt"))).alias("local_path"),
        F.col("value").alias("text"),
    )


def read_csv_dataset(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A headed CSV dataset with a declared schema; multi-line quoted cells are kept."""
    return spark.read.options(**_CSV_READ).schema(schema).csv(path)


def csv_columns(spark: SparkSession, path: str) -> list[str]:
    """Column names of a headed CSV dataset."""
    return spark.read.options(**_CSV_READ).csv(path).columns


def write_csv_dataset(df: DataFrame, path: str) -> None:
    """Write ``df`` to the new folder ``path`` as headed CSV, cells quoted and kept verbatim.

    An existing folder is an error: a dataset is written next to the old one, never over it.
    """
    df.write.mode("errorifexists").options(**_CSV_WRITE).csv(path)


def read_ledger(spark: SparkSession, path: str, value_schema: str = "string") -> DataFrame:
    """A keyed JSON ledger (one object mapping key to record) as rows ``key, value``.

    The object is unpacked entry by entry and its entries are dealt over tasks; a value that
    does not fit the schema is null. A missing file is an empty ledger."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], f"key string, value {value_schema}")
    text = spark.read.text(path, wholetext=True).select(F.parse_json("value").alias("ledger"))
    entries = text.lateralJoin(spark.tvf.variant_explode(F.col("ledger").outer()))
    entries = entries.select("key", F.try_variant_get("value", "$", value_schema).alias("value"))
    return entries.repartition("key")  # after the whole object is out of the rows


def write_raw_documents(df: DataFrame, path: str, mode: str = "append") -> None:
    """Store raw documents (doc_type, doc_id, file_ext, content, ...) by type."""
    df.write.mode(mode).partitionBy("doc_type").parquet(path)


def write_document_files(df: DataFrame, root: str) -> None:
    """Write each row (doc_type, file_name, content) as the file ``{root}/{doc_type}/{file_name}``.

    A file appears whole or not at all, and a task that runs again replaces its own files.
    """
    df.sparkSession.dataSource.register(DocumentFiles)
    df.select("doc_type", "file_name", "content").write.format(DocumentFiles.name()).mode("append").save(root)


def write_text_documents(df: DataFrame, root: str) -> None:
    """Write converted texts (doc_type, doc_id, text) as ``{root}/{doc_type}/{doc_id}.txt`` in UTF-8."""
    name = F.concat("doc_id", F.lit(".txt"))
    write_document_files(df.select("doc_type", name.alias("file_name"), F.encode("text", "UTF-8").alias("content")), root)


def store_texts(df: DataFrame, path: str, mode: str = "append") -> None:
    """Store converted texts (doc_type, doc_id, text, ...) as a table by type."""
    df.write.mode(mode).partitionBy("doc_type").parquet(path)
