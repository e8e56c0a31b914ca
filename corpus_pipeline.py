"""The corpus pipeline: raw documents in, tokens of a clean, deduplicated, balanced mix out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postimpact.llm import jobs
from postimpact.session import written

STAGES = [
    ("toxicity", jobs.drop_toxic),
    ("line dedup", jobs.drop_repeated_lines),
    ("near dedup", jobs.drop_near_duplicates),
    ("source mix", jobs.take_mix),
    ("tokens", jobs.encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents table; each stage's rows are written before the next reads them."""
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
