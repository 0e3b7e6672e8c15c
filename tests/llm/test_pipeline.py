"""End-to-end tests for the corpus pipeline on synthetic documents with injected duplicates and edge cases."""

import random
from collections import Counter

import corpus_pipeline
from tests.builders import sorted_values
from tests.llm.corpora import add_conflicting_columns, generate_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_consumes_previous_stage_output(spark, make, tmp_path):
    rng = random.Random(3)
    clean_rows = [
        (
            n,
            " ".join(generate_words(rng, 60)),
            "xx" if n else None,
            "big" if n < 20 else None,
            None,
        )
        for n in range(26)
    ]
    injected_rows = [
        (30, None),
        (31, ""),
        (32, "12345"),
        (33, clean_rows[1][1].replace(" ", "\n")),
        (34, clean_rows[2][1] + " w1"),
    ]
    long_doc = (26, " ".join(generate_words(rng, 1500)), "xx", "big", 0)
    rows = [
        *clean_rows,
        long_doc,
        clean_rows[3],
        (None, "w1", "xx", "big", 2),
        *((*row, "xx", "big", 0) for row in injected_rows),
    ]
    docs = add_conflicting_columns(make.frame(SCHEMA, rows))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    stages = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    lang_filtered_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = (
        sorted_values(stage, "doc_id") for stage in stages
    )
    assert all(stage.dtypes == docs.dtypes for stage in stages)
    assert (lang_filtered_ids, exact_dedup_ids, near_dedup_ids) == (
        [*range(27), 33, 34],
        [*range(27), 34],
        list(range(27)),
    )
    assert [mixed_ids.count(n) for n in range(20, 26)] == [3] * 6 and set(
        mixed_ids
    ) < set(near_dedup_ids)
    chunks = packed_df.collect()
    assert Counter(chunk.doc_id for chunk in chunks if chunk.start == 0) == Counter(
        mixed_ids
    )
    assert sum(len(chunk.token_ids) for chunk in chunks) == 4 * sum(
        row.doc_tokens for row in chunks if row.start == 0
    )


def test_empty_input_returns_no_rows(spark, make, tmp_path):
    make.frame(SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert not corpus_pipeline.run(spark, str(tmp_path)).collect()
