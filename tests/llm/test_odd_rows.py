"""Every document operator gives a defined result for odd rows, extra columns and empty tables."""

import pytest

from cardwatch.llm.host_rules import good_documents, judge_documents
from cardwatch.llm.line_dedup import without_repeated_lines
from cardwatch.llm.mixing import mix_sources, mixed_documents
from cardwatch.llm.packing import packed_documents
from cardwatch.llm.quality_model import fit_quality, score_documents, statistics
from cardwatch.llm.simhash import distinct_documents, near_duplicate_groups


def scored(docs):
    measured = docs.select("doc_id", statistics(docs["text"]).alias("statistics"))
    labels = docs.selectExpr("doc_id", "cast(null as int) as quality")
    return score_documents(measured, fit_quality(measured, labels))


ONE_ROW_EACH = [judge_documents, without_repeated_lines, mix_sources, near_duplicate_groups, scored]
SOME_ROWS = [good_documents, mixed_documents, distinct_documents]


@pytest.mark.parametrize("operator", ONE_ROW_EACH)
def test_one_row_for_each_odd_row(odd_documents, operator):
    assert sorted(r["doc_id"] for r in operator(odd_documents).collect()) == sorted([*range(11), 4])


@pytest.mark.parametrize("operator", SOME_ROWS)
def test_rows_keep_their_columns(odd_documents, operator):
    kept = operator(odd_documents)
    assert kept.columns == odd_documents.columns
    assert {tuple(r) for r in kept.collect()} <= {tuple(r) for r in odd_documents.collect()}


@pytest.mark.parametrize("operator", [*ONE_ROW_EACH, *SOME_ROWS, packed_documents])
def test_empty_table(no_documents, operator):
    assert operator(no_documents).count() == 0


def test_scores_without_labels_are_even(odd_documents):
    assert {r["score"] for r in scored(odd_documents).collect()} == {0.5}
