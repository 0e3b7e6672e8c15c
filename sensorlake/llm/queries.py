"""Named queries that run the corpus operators on full tables in a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    regexp_extract,
    sha2,
    size,
    substring_index,
    when,
)

from sensorlake.llm import warc
from sensorlake.llm.embedding_dedup import find_near_duplicate_vectors
from sensorlake.llm.exact_dedup import find_exact_duplicate_groups, with_single_spaces
from sensorlake.llm.frames import deduplicate_by_id
from sensorlake.llm.jaccard_join import find_near_duplicate_groups
from sensorlake.llm.language import identify_languages, train_language_model
from sensorlake.llm.line_dedup import drop_repeated_lines
from sensorlake.llm.mixing import Mixture, plan_mix, round_robin_weights
from sensorlake.llm.packing import pack_chunks, tokenize_into_chunks
from sensorlake.llm.tasks import resolve_tokenizer_path
from sensorlake.llm.tokens import WordEncoder
from sensorlake.llm.url_filter import filter_urls, build_rule_table
from sensorlake.session import make_work_path

PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
MIXTURE = Mixture(round_robin_weights(1, 2, 3), budget=1.0, max_epochs=3)
ALLOWED_URLS = ("com/", "www.example.com/en/")
BLOCKED_URLS = ("example.com/en/", "net/es/", "net/fr/")
CAPTURED_AT = datetime(2025, 1, 1)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links and group within its label, at a cosine threshold of 0.93."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), 0.93, label_column="label"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any runs of lines that appear earlier in the corpus."""
    return drop_repeated_lines(read_corpus_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in a working directory, then read back each page's capture metadata."""
    archive_dir = make_work_path(spark, "archives")
    warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), archive_dir, CAPTURED_AT
    )
    captures = warc.assemble_captures(
        warc.read_records(spark, archive_dir, with_payloads=False)
    ).captures
    page_id, original_id = (
        regexp_extract(
            col(metadata_column)[0]["head"], rf"{warc.PAGE_ID_FIELD}: (-?\d+)", 1
        ).cast("long")
        for metadata_column in ("metadata", "original.metadata")
    )
    return warc.with_originals(captures).select(
        page_id.alias("page_id"),
        "original.capture.payload_bytes",
        substring_index("original.capture.payload_digest", ":", -1).alias(
            "payload_digest"
        ),
        "capture.record_type",
        when(col("capture.record_type") == "revisit", original_id).alias("refers_to"),
        "capture.target_uri",
        (1 + size("requests") + size("metadata")).alias("n_records"),
    )


def build_document_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks and add a CRC32 checksum of each chunk's token ids."""
    chunks = tokenize_into_chunks(
        docs,
        WordEncoder(resolve_tokenizer_path(PACKING_VOCABULARY, tokenizer_dir)),
        END_OF_DOCUMENT,
    )
    return chunks.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "doc_tokens",
        "token_ids",
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences and return each chunk's sequence id and offset."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pack_chunks(build_document_chunks(docs, tokenizer_dir).drop("token_ids"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at a Jaccard threshold of 0.75 over five-word shingles."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its canonical copy and add a digest of its normalized text for auditing."""
    docs = read_corpus_table(spark, data_dir, "documents")
    digest = sha2(with_single_spaces(col("text")), 256)
    return find_exact_duplicate_groups(docs).join(
        deduplicate_by_id(docs, "doc_id").select("doc_id", digest.alias("text_sha256")),
        "doc_id",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% marked `held_out` from model training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        array_join("languages", ",").alias("languages"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to sample from each document for a data mix the same size as the corpus."""
    return plan_mix(read_corpus_table(spark, data_dir, "documents"), MIXTURE)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by rule, falling back to models trained on the rule labels."""
    return filter_urls(
        read_corpus_table(spark, data_dir, "pages"),
        build_rule_table(spark, ALLOWED_URLS, BLOCKED_URLS),
    )
