"""Tests for line deduplication against hand-written cases and a single-pass reference that runs in id order."""

import re
from random import Random

from policyloom.llm.line_dedup import remove_repeated_lines
from tests.llm.corpora import make_documents_df, make_edge_case_rows, split_words
from tests.support import to_multiset, get_executed_plan


def reference_line_dedup(rows):
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), set()
        non_blank_indices = [i for i, line in enumerate(lines) if split_words(line)]
        for indices in zip(
            non_blank_indices, non_blank_indices[1:], non_blank_indices[2:]
        ):
            if (window := tuple(lines[i] for i in indices)) in seen:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        yield doc_id, "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        ), len(lines), len(removed_indices)


def test_removes_later_occurrences_and_merges_overlapping_windows(spark):
    rows = [
        (2, "x\na\nb\nc\nd\ny\na\nb"),
        (1, "a\nb\nc\nd"),
        (1, "a\nb\nc\nd"),
        (3, "b\n \nc\nd"),
        (4, "A\nb\nc"),
    ]
    rows += [(5, "p\nq\nr"), (None, "p\nq\nr"), (6, "z\nz\nz\nz")]
    results = remove_repeated_lines(
        make_documents_df(spark, rows), carry=["lang"]
    ).collect()
    assert to_multiset(
        (row.doc_id, row.text, tuple(map(tuple, row.removed)), row.lang)
        for row in results
    ) == to_multiset(
        [
            *[(1, "a\nb\nc\nd", (), "en")] * 2,
            (2, "x\ny\na\nb", ((1, 5),), "en"),
            (3, "", ((0, 4),), "en"),
            (4, "A\nb\nc", (), "en"),
            (None, "p\nq\nr", (), "en"),
            (5, "", ((0, 3),), "en"),
            (6, "z", ((1, 4),), "en"),
        ]
    )


def test_matches_single_pass_reference_on_random_texts(spark):
    rng = Random(4)
    lines = ["", " ", *"abcdefghijk"]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randrange(25)))) for n in range(150)]
    rows.append((150, "\n".join(str(rng.randrange(40)) for _ in range(30_000))))
    rows.append((151, "one line over and over\n" * 100_000))
    deduped_df = remove_repeated_lines(make_documents_df(spark, rows))
    assert to_multiset(
        deduped_df, "doc_id", "text", "n_lines", "n_removed_lines"
    ) == to_multiset(reference_line_dedup(rows))


def test_preserves_edge_cases_and_empty_input_without_python_udfs(spark):
    deduped_df = remove_repeated_lines(make_documents_df(spark, make_edge_case_rows()))
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_executed_plan(deduped_df)
    )
    assert to_multiset(deduped_df, "doc_id", "text") == to_multiset(
        make_edge_case_rows()
    )
    assert remove_repeated_lines(make_documents_df(spark, [])).collect() == []
