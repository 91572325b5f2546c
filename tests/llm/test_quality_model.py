import random

import numpy as np

from foldbook.llm import jobs
from foldbook.llm.quality_model import fit_ordinal_model, score_quality
from foldbook.llm.sampling import bounded_sample
from tests.helpers import make_df, read_pandas
from tests.llm.corpora import EDGE_CASE_ROWS, documents_from_texts, generate_text

SPAM_FRACTION_BY_GRADE = {1: 0.6, 2: 0.3, 4: 0.1, 5: 0.0}


def generate_graded_text(seed: int, grade: int) -> str:
    words = generate_text(seed, 100).split()
    for index in random.Random(seed).sample(
        range(100), int(100 * SPAM_FRACTION_BY_GRADE[grade])
    ):
        words[index] = "BUY!!!"
    return " ".join(words)


def test_predictions_preserve_grade_order_on_unseen_texts(spark, odd_docs, no_docs):
    labeled_rows = [
        (generate_graded_text(100 * grade + seed, grade), grade)
        for grade in SPAM_FRACTION_BY_GRADE
        for seed in range(60)
    ]
    model = fit_ordinal_model(
        make_df(
            spark, "text string, grade int", *labeled_rows, (None, 1), ("unrated", None)
        )
    )
    assert (
        model.grades.tolist() == [1, 2, 4, 5] and (np.diff(model.thresholds) > 0).all()
    )

    texts = [
        generate_graded_text(seed, grade)
        for grade in SPAM_FRACTION_BY_GRADE
        for seed in range(10)
    ]
    rows = score_quality(
        documents_from_texts(spark, texts), model, min_grade=4
    ).collect()
    predicted_grades = np.reshape([row.expected_grade for row in rows], (4, 10))
    assert (predicted_grades.max(axis=1)[:-1] < predicted_grades.min(axis=1)[1:]).all()
    assert [row.kept for row in rows] == [False] * 20 + [True] * 20

    edge_case_scores = score_quality(odd_docs, model, min_grade=4).collect()
    assert (
        len(edge_case_scores) == len(EDGE_CASE_ROWS)
        and edge_case_scores[0].expected_grade == edge_case_scores[1].expected_grade
    )
    assert all(
        0 <= row.tail_probability <= 1 and 0.999 < row.expected_grade < 5.001
        for row in edge_case_scores
    )
    assert score_quality(no_docs, model, min_grade=4).collect() == []


def test_single_grade_or_empty_input_fits_constant_model(spark):
    labeled_df = make_df(spark, "text string, grade int", ("fine", 3))
    assert fit_ordinal_model(labeled_df).rate("anything", min_grade=2) == (3.0, 1.0)
    assert fit_ordinal_model(labeled_df.limit(0)).rate("anything", min_grade=2) == (
        None,
        0.0,
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(4950).selectExpr(
        "string(IF(id % 3 = 1, 1, id)) AS text", "IF(id % 99 = 0, 1, 0) AS label"
    )
    first, second = (
        bounded_sample(df.repartition(num_partitions), 200).toPandas()
        for num_partitions in (1, 5)
    )
    assert sorted(first.text) == sorted(second.text) and first.text.is_unique
    assert (first.label == 1).sum() == 50 and 50 < (first.label == 0).sum() <= 100
    assert first.weight[first.label == 1].sum() / first.weight.sum() < 0.03


def test_job_is_accurate_on_held_out_documents(spark, data_dir):
    predictions = (
        jobs.quality_grades(spark, data_dir)
        .toPandas()
        .merge(read_pandas(data_dir, "labels"))
    )
    held_out = predictions[predictions.held_out]
    assert (held_out.kept == (held_out.quality == 1)).mean() >= 0.96
