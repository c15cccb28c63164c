"""Test cross-document line deduplication against hand-written expected results."""

from martwright.llm.line_dedup import (
    drop_shared_lines,
    drop_shared_lines_without_counts,
)
from tests.comparing import assert_same_rows, rows
from tests.llm.building import (
    DOCS_SCHEMA,
    INTERNAL_COLUMN_NAMES,
    make_edge_case_docs,
    with_clashing_columns,
)

FOOTER = "subscribe to the letter of café number 9"


def test_line_shared_by_five_documents_is_kept_only_in_the_last(frame, at_any_scale):
    assert len(FOOTER) == 40
    short_line = FOOTER[:39]
    rare_line = f"{FOOTER}!"
    accented_line = FOOTER.replace("é", "É")
    docs = [
        (1, f"a\n{FOOTER}\n\nb\n{FOOTER}"),
        (2, f" \t{FOOTER.replace('sub', 'SUB')}\r\n{short_line} "),
        (3, FOOTER),
        (4, f"{FOOTER}\n"),
        (10, f"{FOOTER}\n{FOOTER}"),
        *(
            (id_, f"{short_line}\n{rare_line}\n{rare_line}\n{accented_line}")
            for id_ in range(11, 15)
        ),
    ]
    assert_same_rows(
        drop_shared_lines(frame(DOCS_SCHEMA, docs)),
        [
            (1, "a\n\nb", 5, 2),
            (2, f"{short_line} ", 2, 1),
            (3, "", 1, 1),
            (4, "", 2, 1),
            (*docs[4], 2, 0),
            *((*doc, 4, 0) for doc in docs[5:]),
        ],
    )


def test_handles_edge_case_rows(frame):
    duplicate_rows = [(1, "b" * 50)] * 3 + [(None, "b" * 50)]
    shared_line_rows = [
        (2, FOOTER),
        (2, FOOTER),
        (2, f"own\n{FOOTER}"),
        (None, FOOTER),
        (3, FOOTER),
    ]
    docs_df = with_clashing_columns(
        frame(DOCS_SCHEMA, duplicate_rows + shared_line_rows + make_edge_case_docs())
    )
    result_df = drop_shared_lines(
        docs_df.withColumn("n_lines", docs_df.text), min_documents=2
    )
    assert rows(result_df.select(INTERNAL_COLUMN_NAMES).distinct()) == [
        tuple(INTERNAL_COLUMN_NAMES)
    ]
    assert_same_rows(
        result_df.select("doc_id", "text", "n_lines"),
        [
            *[(2, "", 1), (2, "", 1), (2, "own", 2), (None, "", 1), (3, FOOTER, 1)],
            *(
                (*doc, (doc[1] or "").count("\n") + 1)
                for doc in duplicate_rows + make_edge_case_docs()
            ),
        ],
    )


def test_without_counts_preserves_input_columns(frame):
    docs_df = frame(f"{DOCS_SCHEMA}, n_lines string", [(1, "text", "mine")])
    assert rows(drop_shared_lines_without_counts(docs_df)) == [(1, "text", "mine")]
