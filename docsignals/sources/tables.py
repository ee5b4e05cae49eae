"""Reading the input tables.

Every table lives as ``{folder}/{name}.parquet``. Readers return plain DataFrames;
column pruning and filter push-down reach the Parquet scan because nothing here
forces a projection. Known tables are read with their declared schema, so opening
a table starts no schema-inference job and a file with a drifted type fails at
the scan rather than deep inside a query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from docsignals.config import MAX_CONFIG_BYTES, MAX_CONFIG_ROWS

TABLE_SCHEMAS = {
    "doc_sources": "doc_type string, prefix string, annotation_type string, available_from date, "
    "priority int, template string",
    "chair_terms": "start_date date, end_date date, name string",
    "annotator_models": "model_key string, model_id string, max_tokens int, "
    "input_price decimal(10,4), output_price decimal(10,4)",
    "prompt_routes": "prompt_key string, prompt_text string, doc_types array<string>",
    "calendar_pages": "page_id bigint, issuer string, url string, html string, fetched_at timestamp",
    "http_fetches": "url string, status_code int, content binary, error string, fetched_at timestamp",
    "fetch_ledger": "doc_id string, meeting_date string, doc_type string, fmt string, url string, "
    "status string, recorded_at timestamp",
    "raw_files": "doc_type string, doc_id string, file_ext string, content binary, landed_at timestamp",
    "pdf_pages": "doc_id string, page_no int, page_text string",
    "conversion_log": "doc_type string, doc_id string, status string, recorded_at timestamp",
    "annotation_input": "doc_id bigint, doc_type string, doc_date date, text string",
    "model_responses": "doc_id bigint, model_key string, prompt_key string, request_hash string, "
    "raw string, input_tokens bigint, output_tokens bigint, error string, received_at timestamp",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet``, with its declared schema when the table is known."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, folder).fetch_ledger``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)


def value_bytes(df: DataFrame) -> F.Column:
    """Approximate bytes of one row's values: text and binary by length, others at eight."""
    sizes = [
        F.coalesce(F.octet_length(F.col(f"`{f.name}`")), F.lit(0))
        if isinstance(f.dataType, (StringType, BinaryType))
        else F.lit(8)
        for f in df.schema.fields
    ]
    return sum(sizes[1:], sizes[0]) if sizes else F.lit(0)


def _fits(df: DataFrame, max_rows: int, max_bytes: int) -> bool:
    """Whether a table is of the given size at most; reads ``max_rows + 1`` rows."""
    size = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n"), F.sum(value_bytes(df)).alias("b")).first()
    return size["n"] <= max_rows and (size["b"] or 0) <= max_bytes


def small(df: DataFrame, max_rows: int = MAX_CONFIG_ROWS, max_bytes: int = MAX_CONFIG_BYTES) -> DataFrame:
    """Broadcast hint for the configuration side of an equi-join after checking its size.

    The table is broadcast only when it holds at most ``max_rows`` rows whose values
    take at most ``max_bytes``; otherwise it is returned unhinted, so Spark plans a
    shuffle join instead. The check reads at most ``max_rows + 1`` rows, so it stays
    cheap whatever the table holds. Nested values (arrays, structs) count eight bytes.
    """
    return F.broadcast(df) if _fits(df, max_rows, max_bytes) else df


def as_array(df: DataFrame, max_rows: int = MAX_CONFIG_ROWS, max_bytes: int = MAX_CONFIG_BYTES) -> Column:
    """All rows of a configuration table as one sorted array of structs, to add as a column.

    Ranges of a configuration table are looked up in this array, which needs neither a
    join nor a shuffle. A table beyond the limits is refused: it is no configuration.
    """
    if not _fits(df, max_rows, max_bytes):
        raise ValueError(f"a configuration table has over {max_rows} rows or {max_bytes} bytes: {df.columns}")
    return df.agg(F.array_sort(F.collect_list(F.struct(*df.columns)))).scalar()
