import pytest
import regex
from pyspark.sql import functions as F

from riskloom.llm.queries import deduplicated_lines
from riskloom.llm.repeated_units import remove_repeated_units
from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    random_text,
    positions_to_spans,
    read_table_rows,
)
from tests.support import assert_same_rows, collect_sorted_tuples

COPYRIGHT_NOTICE = "All rights are reserved by the author."


def split_lines_and_sentences(text):
    """Yield (unit type, start offset, text) for each line and sentence."""
    for unit_type, boundary in {
        "line": r"(?<=\n)",
        "sentence": r"(?<=\n|[.!?][ \t\r\v\f]+(?![ \t\r\v\f]))|(?=\n)",
    }.items():
        start = 0
        for unit in regex.split(boundary, text):
            yield unit_type, start, unit
            start += len(unit)


def brute_force_deduplicate_units(rows):
    """Return each row's ID, remaining text and removed spans by scanning documents in ID order, nulls last."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        duplicate_positions, removed_positions = {
            "line": set(),
            "sentence": set(),
        }, set()
        for unit_type, start, unit in split_lines_and_sentences(text or ""):
            dedup_key = (unit_type, *regex.findall(r"[\p{L}\p{M}\p{N}]+", unit.lower()))
            if dedup_key[1:] and dedup_key in seen:
                duplicate_positions[unit_type].update(range(start, start + len(unit)))
            seen.add(dedup_key)
        for unit_type, min_chars in {"line": 16, "sentence": 60}.items():
            removed_positions.update(
                *(
                    range(start, end)
                    for start, end in positions_to_spans(duplicate_positions[unit_type])
                    if end - start >= min_chars
                )
            )
        remaining_text = "".join(
            character
            for offset, character in enumerate(text or "")
            if offset not in removed_positions
        )
        results[doc_id, text] = (
            doc_id,
            remaining_text,
            positions_to_spans(removed_positions),
        )
    return [results[row] for row in rows]


def test_removes_later_duplicate_lines_and_reports_offsets(spark, many_partitions):
    rows = [
        (
            doc_id,
            f"{random_text(doc_id, 9)}\n{COPYRIGHT_NOTICE}\nOk.\n\n{random_text(doc_id % 7, 5)}",
        )
        for doc_id in range(1, 60)
    ]
    rows += [
        (
            70,
            f"\N{GRINNING FACE}\r\n  ALL rights,  are reserved by the AUTHOR\r\n{COPYRIGHT_NOTICE}",
        ),
        (None, COPYRIGHT_NOTICE),
    ]
    rows += [(71, f"{random_text('twice', 8)}\n" * 20_000), *edge_case_rows()]
    deduplicated_rows = remove_repeated_units(
        create_documents_df(spark, rows)
    ).collect()
    assert_same_rows(
        [(*row[:2], [span[:2] for span in row.removed]) for row in deduplicated_rows],
        brute_force_deduplicate_units(rows),
    )


def test_removes_duplicate_passage_within_line_but_keeps_short_repeats(spark):
    passage = (
        f"{random_text('first', 6)}! Yes. Version 1.5 of {random_text('second', 6)}. "
    )
    rows = [
        (1, f"Mine. {passage}Thanks."),
        (2, f"Yours. {passage}Bye.\n"),
        (3, "Theirs. Yes. Version 1.5 of it."),
    ]
    expected = [
        (*rows[0], []),
        (2, "Yours. Bye.\n", [(7, 7 + len(passage), 1, 6)]),
        (*rows[2], []),
    ]
    assert_same_rows(remove_repeated_units(create_documents_df(spark, rows)), expected)


def test_keeps_duplicate_paragraph_in_document_with_lowest_rank(spark):
    paragraph = "The first line of it\nand the second line"
    rows = [
        (1, f"{paragraph}\n \nOwn words.", None, None),
        (2, f"Before.\n\n{paragraph}", None, "b"),
        (3, f"{paragraph}\n\n\nAfter.", None, "a"),
        (4, paragraph, None, "a"),
        (5, "The first line of it\n\nand the second line", None, "a"),
    ]
    deduplicated_df = remove_repeated_units(
        create_documents_df(spark, rows), {"paragraph": 16}, rank=F.col("source")
    )
    expected = [
        (1, "Own words."),
        (2, "Before.\n\n"),
        rows[2][:2],
        (4, ""),
        rows[4][:2],
    ]
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == expected


def test_empty_input_returns_no_rows_and_unknown_unit_raises(spark):
    assert remove_repeated_units(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="unit"):
        remove_repeated_units(create_documents_df(spark, []), {"page": 1})


def test_query_matches_brute_force(spark, small_dir):
    expected = []
    for doc_id, text, spans in brute_force_deduplicate_units(
        read_table_rows(small_dir, "documents", "doc_id", "text")
    ):
        formatted_spans = ",".join(f"{start}:{end}" for start, end, *_ in spans)
        expected.append(
            (
                doc_id,
                len(spans),
                sum(end - start for start, end, *_ in spans),
                formatted_spans,
                text,
            )
        )
    assert_same_rows(deduplicated_lines(spark, small_dir), expected)
