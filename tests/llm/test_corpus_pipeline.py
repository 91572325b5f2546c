from pyspark.sql import functions as F

import corpus_pipeline
from foldbook.sources.workspace import materialize
from tests.llm.corpora import make_documents, apply_random_edits, generate_text

# Dummy token for testing; not a real credential.
SECRET_SNIPPET = ' token = "0123456789abcdef0123456789abcdef"'


def test_each_stage_produces_expected_output_for_edge_cases(spark, odd_docs):
    extra_df = make_documents(
        spark,
        [
            (20, apply_random_edits(generate_text(1), 1, 0)),
            (21, generate_text(5) + SECRET_SNIPPET),
            (22, generate_text(6) + " ###" * 9),
        ],
    )
    docs = odd_docs.unionByName(extra_df, allowMissingColumns=True).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    expected_dtypes = docs.dtypes
    doc_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, "unused"), name)
        assert docs.dtypes == expected_dtypes
        doc_ids_by_stage.append(
            [row.doc_id for row in docs.select("doc_id").sort("doc_id").collect()]
        )
    assert doc_ids_by_stage == [
        [None, 6, 7, 8, 8, 9, 20, 21],
        [None, 6, 8, 9, 20, 21],
        [None, 6, 8, 9, 21],
        [None, 6, 8, 9, 21],
    ]

    docs_by_id = {row.doc_id: row for row in docs.collect()}
    assert docs_by_id[21].text == generate_text(
        5
    ) + ' token = "[SECRET]"' and docs_by_id[6].text == generate_text(1)
    assert all(row.n_chars == len(row.text) for row in docs_by_id.values())
    assert {
        row.doc_id
        for row in corpus_pipeline.pack_sequences(spark, docs, "unused").collect()
    } == set(docs_by_id)


def test_downstream_stages_handle_null_and_empty_text(spark, odd_docs):
    docs = odd_docs.filter("doc_id <= 4").withColumn("n_chars", F.lit(0))
    for stage in (corpus_pipeline.drop_near_copies, corpus_pipeline.redact):
        assert stage(spark, docs, "unused").sort("doc_id").collect() == docs.collect()


def test_pipeline_handles_empty_input(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.collect() == [] and {
        "doc_id",
        "ids",
        "sequence_id",
        "offset",
    } <= set(packed_df.columns)
