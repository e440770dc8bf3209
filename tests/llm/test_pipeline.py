import pytest

import corpus_pipeline
from starmart.llm.queries import read_table
from starmart.storage.scratch import materialize
from tests.llm.support import generate_text, make_df_with_collisions
from tests.support.frames import collect_multiset

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}


def collect_stage_results(spark, docs, sf_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = materialize(stage(spark, docs, sf_dir), name)
    return results


# The password is a dummy test value.
EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "src1", 0),
    (None, "password: made-up-value", None, "src1", None),
    *[(3, generate_text(1, 60_000), "en", None, 1)] * 2,
]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_all_stages_handle_edge_case_rows_and_empty_input(spark, data_dir, rows):
    docs = make_df_with_collisions(spark, DOCUMENTS_SCHEMA, rows)
    results = collect_stage_results(spark, docs, str(data_dir / "sf0.001"))
    assert results["mixing"].dtypes == docs.dtypes
    expected = (
        {(1, None), (None, 20), (3, len(EDGE_CASE_ROWS[-1][1]))} if rows else set()
    )
    assert collect_multiset(results["secrets"], "doc_id", "n_chars") == dict.fromkeys(
        expected, 1
    )
    assert set(collect_multiset(results["tokens"], "doc_id")) == (
        {(None,), (3,)} if rows else set()
    )
