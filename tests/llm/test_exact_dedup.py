import pytest
from pyspark.sql import functions as F

from foldbook.llm import jobs, jobs_sql
from foldbook.llm.exact_dedup import drop_duplicates, mark_duplicates, md5_bytes
from tests.helpers import assert_same_rows, final_plan
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, documents_from_texts
from tests.llm.sql import run_sql


def colliding_hash(content):
    return F.octet_length(content) % 2


def brute_force_dedup(rows, select_id):
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = select_id(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        yield doc_id, keep_id, len(group_ids), doc_id == keep_id


@pytest.mark.parametrize(
    "keep, choose, content_hash",
    [("smallest", min, md5_bytes), ("largest", max, colliding_hash)],
)
def test_dedup_matches_brute_force_despite_hash_collisions(
    odd_docs, keep, choose, content_hash
):
    marked_df = mark_duplicates(odd_docs, keep=keep, content_hash=content_hash)
    assert marked_df.columns == [*odd_docs.columns, "keep_id", "group_size"]
    expected = list(brute_force_dedup(EDGE_CASE_ROWS, choose))
    assert_same_rows(
        marked_df.select("doc_id", "keep_id", "group_size", "kept"), expected
    )

    deduped_df = drop_duplicates(odd_docs, keep=keep, content_hash=content_hash)
    assert deduped_df.dtypes == odd_docs.dtypes
    expected_deduped = {
        row for row, (*_, is_kept) in zip(EDGE_CASE_ROWS, expected) if is_kept
    }
    assert_same_rows(deduped_df.select("doc_id", "text"), list(expected_deduped))


def test_salts_skewed_group_without_changing_result(spark, as_if_huge):
    rows = [
        (doc_id, "same" if doc_id % 3 == 0 else f"text {doc_id // 2}")
        for doc_id in range(300)
    ] + [(None, "same")]
    marked_df = mark_duplicates(make_documents(spark, rows)).drop("text")
    assert "_salt" in final_plan(marked_df)
    assert_same_rows(marked_df, list(brute_force_dedup(rows, min)))


def test_deduplicates_only_byte_identical_text(spark):
    assert (
        drop_duplicates(
            documents_from_texts(spark, ["é", "é", "É", "é ", "é"])
        ).count()
        == 4
    )


def test_empty_input_returns_no_rows(no_docs):
    assert (
        mark_duplicates(no_docs).collect() == drop_duplicates(no_docs).collect() == []
    )


def test_job_matches_reference_sql_and_uses_no_python_udfs(spark, data_dir):
    groups_df = jobs.exact_duplicate_groups(spark, data_dir)
    assert "Python" not in final_plan(groups_df)
    assert_same_rows(groups_df, run_sql(data_dir, jobs_sql.EXACT_DUPLICATE_GROUPS))
