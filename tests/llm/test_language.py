"""Tests for language identification on held-out documents and mixtures of synthetic languages."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from sensorlake.llm import queries
from sensorlake.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.builders import sorted_values
from tests.llm.corpora import make_documents

SYLLABLES = {
    "aa": ["ka", "ta", "ma", "ra"],
    "bb": ["schu", "ber", "ung", "ein"],
    "cc": ["да", "ни", "ко", "ра"],
}
LABELLED_SCHEMA = "lang string, text string"


def generate_text(language, word_count, seed=0):
    rng = random.Random(seed)
    return "".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) + " " for _ in range(word_count)
    )


@pytest.fixture(scope="module")
def model(make):
    rows = [(language, generate_text(language, 500, seed=1)) for language in SYLLABLES]
    return train_language_model(
        make.frame(
            LABELLED_SCHEMA,
            [*rows, (None, "zzz"), ("dd", None), ("ee", "123"), ("und", "zzz")],
        )
    )


def test_estimates_language_proportions_and_ignores_single_foreign_word(make, model):
    mixed = (
        generate_text("bb", 100) + generate_text("aa", 300) + generate_text("cc", 600)
    )
    with_foreign_word = generate_text("aa", 50) + "ber " + generate_text("aa", 50)
    very_long = generate_text("aa", 50_000) + generate_text("bb", 75_000)
    predictions = sorted(
        identify_languages(
            make_documents(make, [mixed, with_foreign_word.upper(), very_long]), model
        ).collect()
    )
    assert [(row.lang_pred, row.languages) for row in predictions] == [
        ("cc", ["cc", "aa", "bb"]),
        ("aa", ["aa"]),
        ("bb", ["bb", "aa"]),
    ]
    assert predictions[0].proportions == pytest.approx([0.6, 0.3, 0.1], abs=0.01)
    assert [row.score for row in predictions] == pytest.approx([0.6, 1, 0.6], abs=0.01)


def test_texts_without_letters_or_in_unknown_scripts_are_rejected(make, model):
    texts = [
        None,
        "",
        "12 %% \u0301",
        "温度 湿度 " * 50,
        generate_text("aa", 20),
        generate_text("bb", 20),
    ]
    docs = make_documents(make, texts, (4, texts[4]), (None, texts[4]))
    predictions = sorted(identify_languages(docs, model).collect())
    assert model.languages == ("aa", "bb", "cc")
    assert [row[1:] for row in predictions[:3]] == [("und", 0.0, [], [])] * 3
    assert (
        predictions[3].lang_pred in model.languages
        and predictions[3].score < 0.1
        and predictions[3].languages == ["und"]
    )
    filtered_df = filter_by_language(docs, model)
    assert (filtered_df.columns, sorted_values(filtered_df, "doc_id")) == (
        docs.columns,
        [4, 5],
    )
    assert sorted_values(filter_by_language(docs, model, ["bb"]), "doc_id") == [5]


def test_filter_avoids_shuffle_and_keeps_rows_aligned_across_blocks(
    make, model, crowded, capsys
):
    texts = [
        generate_text("aa", 40) * 5000,
        None,
        generate_text("bb", 30),
        generate_text("bb", 40) * 5000,
        generate_text("aa", 30),
        "42",
    ]
    filtered_df = filter_by_language(
        make_documents(make, texts).coalesce(1), model, ["aa"]
    )
    filtered_df.explain()
    assert (
        sorted_values(filtered_df, "doc_id") == [0, 4]
        and "Exchange" not in capsys.readouterr().out
    )


def test_ties_break_alphabetically_and_too_many_labels_raise(make):
    tied_df = make.frame(LABELLED_SCHEMA, [("zz", "kata"), ("yy", "kata")])
    assert sorted_values(
        identify_languages(
            make_documents(make, ["kata"]), train_language_model(tied_df)
        ),
        "lang_pred",
    ) == ["yy"]
    with pytest.raises(ValueError, match="more than 1 language"):
        train_language_model(tied_df, max_languages=1)


def test_empty_input_returns_no_rows_and_empty_model_predicts_undetermined(make, model):
    assert not identify_languages(make_documents(make, []), model).collect()
    empty_model = train_language_model(make.frame(LABELLED_SCHEMA, []))
    assert sorted_values(
        identify_languages(make_documents(make, ["kata"]), empty_model),
        "lang_pred",
        "score",
    ) == [("und", 0)]


def test_held_out_documents_are_classified_accurately(spark, sample_dir):
    predictions = queries.document_languages(spark, sample_dir).filter("held_out")
    labelled_df = predictions.join(
        queries.read_corpus_table(spark, sample_dir, "documents"), "doc_id"
    )
    count, accuracy = labelled_df.agg(
        F.count("*"), avg((col("lang") == col("lang_pred")).cast("int"))
    ).first()
    assert count > 150 and accuracy > 0.95
