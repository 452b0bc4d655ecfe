"""Turn raw documents into packed training sequences: ``python corpus_pipeline.py INPUT OUTPUT``.

Each stage takes a Spark session, the previous stage's output and the input table directory. Its result is
checkpointed to Parquet and read back, so losing an executor recomputes at most one stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from storepulse.llm import queries
from storepulse.llm.corpus import stored
from storepulse.llm.exact_dedup import drop_exact_duplicates
from storepulse.llm.mixing import mix_documents
from storepulse.llm.near_dedup import drop_near_duplicates
from storepulse.llm.toxicity import drop_toxic_documents
from storepulse.session import build_session
from storepulse.workspace import scratch_scope


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``.

    Null and empty texts are scored with the model's bias term alone.
    """
    return drop_toxic_documents(docs, queries.toxicity_model(spark, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts with no words are never clustered."""
    return drop_near_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the ordered training mix. Each row is sampled zero to three times; rows with no words are dropped."""
    return mix_documents(docs, queries.MIX_CONFIG)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the packed segments of all rows with their token ids. ``row_id`` distinguishes upsampled copies."""
    return queries.pack_with_checksums(docs)


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed segments. Empty input gives empty output."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and clean up its intermediate tables."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "input", help="folder that holds the tables documents and labels"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    with scratch_scope(spark):
        run(spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
