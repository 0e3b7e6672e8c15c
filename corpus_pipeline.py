"""Pipeline that turns raw documents into packed training data. This module belongs to `sensorlake.llm`.

Each stage consumes the full output of the previous one. Stage outputs are written to Parquet and read back, so losing
an executor does not recompute earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.llm.exact_dedup import drop_exact_duplicates
from sensorlake.llm.jaccard_join import drop_near_duplicates
from sensorlake.llm.language import filter_by_language, train_language_model
from sensorlake.llm.mixing import mix_sources
from sensorlake.llm.packing import pack_chunks
from sensorlake.llm.queries import MIXTURE, build_document_chunks, read_corpus_table
from sensorlake.session import make_work_path


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents not mostly in one known language.

    Texts that are null or contain no letters are dropped. If no document is labelled, all documents are dropped.
    """
    return filter_by_language(docs, train_language_model(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the lowest id. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Texts without words never match."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, with up to three copies per id. Texts without words are dropped."""
    return mix_sources(docs, MIXTURE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token chunks with their ids and packed sequence positions. Null text is treated as empty."""
    return pack_chunks(build_document_chunks(docs))


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_copies),
    ("ngram_jaccard", remove_near_duplicates),
    ("mix_sources", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed chunks.

    Each stage writes to a new directory under `output_dir`, which defaults to a path in the shared work directory. All
    stages drop rows with a null `doc_id`. All but the last deduplicate by id and pass every column through unchanged.
    Empty input produces empty output.
    """
    output_dir = output_dir or make_work_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
