"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes what the one before kept and is written before the next one reads it, so
a lost executor costs only its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.llm.decontaminate import drop_contaminated
from encore.llm.language import keep_identified
from encore.llm.packing import pack_sequences
from encore.llm.private_data import redact
from encore.llm.simhash import keep_one_of_each_group
from encore.llm.tables import table, written

STAGES = [
    ("identify language", keep_identified),
    ("drop near duplicates", keep_one_of_each_group),
    ("drop benchmark text", drop_contaminated),
    ("redact personal data", redact),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``source_dir``."""
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, source_dir), name.replace(" ", "_"))
    return docs
