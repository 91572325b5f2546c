from foldbook.llm import jobs
from foldbook.llm.language_id import fit_language_model, identify_language
from tests.helpers import make_df, read_pandas
from tests.llm.corpora import documents_from_texts, generate_text

# Synthetic languages. Alphabets in the same family differ by a single letter.
ALPHABETS = {
    "es": "aeiolmnrñ",
    "pt": "aeiolmnrã",
    "de": "eustchkwß",
    "nl": "eustchkwj",
    "xx": "абвгдежзи",
}


def fit_test_model(spark):
    rows = [
        (generate_text(seed, 40, letters), lang)
        for lang, letters in ALPHABETS.items()
        for seed in range(20)
    ]
    invalid_rows = [(None, "es"), ("12 34", "zz"), ("unlabelled words", None)]
    return fit_language_model(
        make_df(spark, "text string, lang string", *rows, *rows[:3], *invalid_rows)
    )


def test_distinguishes_similar_languages_within_family(spark):
    model = fit_test_model(spark)
    assert {
        family: classifier.classes for family, classifier in model.languages.items()
    } == {
        "germanic": ("de", "nl"),
        "romance": ("es", "pt"),
        "xx": ("xx",),
    }
    texts = [
        generate_text(seed, 40, letters)
        for letters in ALPHABETS.values()
        for seed in range(100, 110)
    ]
    mostly_german = (
        generate_text(0, 200, ALPHABETS["es"])
        + " "
        + generate_text(0, 3000, ALPHABETS["de"])
    )
    rows = identify_language(
        documents_from_texts(spark, [*texts, mostly_german]), model
    ).collect()
    assert [row.lang_pred for row in rows] == [
        lang for lang in ALPHABETS for _ in range(10)
    ] + ["de"]


def test_texts_without_letters_are_undetermined(spark, odd_docs, no_docs):
    model = fit_test_model(spark)
    rows = identify_language(odd_docs, model).collect()
    assert [row.doc_id for row in rows if row.lang_pred not in ALPHABETS] == [1, 2, 3]
    assert all(0 <= row.score <= 1 for row in rows)
    assert model.predict("12 + 3 …") == ("und", "und", 0.0)
    assert identify_language(no_docs, model).collect() == []


def test_model_without_training_rows_predicts_undetermined(no_docs):
    assert fit_language_model(no_docs, label_col="label").predict("words") == (
        "und",
        "und",
        0.0,
    )


def test_job_is_accurate_on_held_out_documents(spark, data_dir):
    predictions = (
        jobs.language_predictions(spark, data_dir)
        .toPandas()
        .merge(read_pandas(data_dir, "documents"))
    )
    held_out = predictions[predictions.held_out]
    assert len(held_out) > 300 and (held_out.lang == held_out.lang_pred).mean() >= 0.98
