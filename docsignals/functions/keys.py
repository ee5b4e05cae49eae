"""Document keys and compact dates.

Collection keys look like ``{prefix}_{YYYYMMDD}_{issuer}``; the second piece is the
meeting date. Dates are written as eight digits and parsed strictly: impossible
days such as ``20190631`` give null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_yyyymmdd(col: Column) -> Column:
    """DATE from exactly eight digits ``yyyyMMdd``; null for anything else."""
    return F.when(col.rlike("^[0-9]{8}$"), F.try_to_date(col, "yyyyMMdd"))


def key_piece(doc_id: Column, index: int) -> Column:
    """The index-th (0-based) '_' piece of a key, null when absent."""
    return F.get(F.split(doc_id, "_", -1), index)


def key_date(doc_id: Column) -> Column:
    """Meeting date carried by a document key (second '_' piece)."""
    return parse_yyyymmdd(key_piece(doc_id, 1))


def key_issuer(doc_id: Column) -> Column:
    """Issuer carried by a document key (third '_' piece)."""
    return key_piece(doc_id, 2)


def make_doc_id(prefix: Column, meeting_date: Column, issuer: Column) -> Column:
    """``{prefix}_{yyyyMMdd}_{issuer}`` from a prefix, a DATE and an issuer."""
    return F.concat_ws("_", prefix, F.date_format(meeting_date, "yyyyMMdd"), issuer)
