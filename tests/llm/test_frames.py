import pytest

from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents_df,
    add_conflicting_columns,
)
from viewtide.llm.frames import PREFILTER_CELLS, prefilter_by_key


@pytest.mark.parametrize(("cells", "most_passing"), [(1, 200), (PREFILTER_CELLS, 4)])
def test_prefilter_preserves_all_rows_and_has_no_false_negatives(
    spark, cells, most_passing
):
    ids = [*range(1000), 7, None]
    docs = add_conflicting_columns(
        make_documents_df(spark, ["text"] * len(ids), ids), "Cell", "bits"
    )
    keys_df = spark.createDataFrame([(7,), (7,), (500,), (None,), (-1,)], "doc_id int")

    candidates_df, unmatched_df = prefilter_by_key(docs, keys_df, "doc_id", cells)

    assert candidates_df.columns == unmatched_df.columns == docs.columns
    assert collect_sorted_by_id(
        candidates_df.union(unmatched_df)
    ) == collect_sorted_by_id(docs)
    assert unmatched_df.filter("doc_id in (7, 500) or doc_id is null").isEmpty()
    assert candidates_df.count() <= most_passing


def test_prefilter_returns_no_candidates_for_empty_key_set(spark):
    candidates_df, unmatched_df = prefilter_by_key(
        make_documents_df(spark, ["a", None]), make_documents_df(spark, []), "doc_id"
    )

    assert (candidates_df.count(), unmatched_df.count()) == (0, 2)
