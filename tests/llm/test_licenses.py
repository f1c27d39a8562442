"""Test the license scan against brute-force comparison of every block with every notice. All documents are synthetic."""

import random
import re
from collections import Counter

import pytest

from stockwright.llm.license_notices import (
    LICENSE_NOTICES,
    LICENSE_PHRASES,
    LicenseNotice,
)
from stockwright.llm.licenses import (
    drop_documents_by_license,
    license_report,
    annotate_licenses,
    find_matching_blocks,
    scan_licenses,
)
from tests.llm.brute_force import extract_terms
from tests.llm.support import schema_string, documents, edge_case_rows, stored


def brute_force_matches(rows, notices, min_percent: int) -> Counter:
    matches = Counter()
    for doc_id, text in rows:
        for block_index, block in enumerate(
            re.split(r"[.!?][ \t\r]*\n|\n[^\n0-9A-Za-z\x80-\U0010ffff]*\n", text or "")
        ):
            block_terms = set(extract_terms(block))
            for notice_index, notice_terms in enumerate(
                set(extract_terms(notice.text)) for notice in notices
            ):
                if 100 * len(notice_terms & block_terms) >= min_percent * len(
                    notice_terms
                ):
                    matches[
                        doc_id,
                        block_index,
                        notice_index,
                        len(notice_terms & block_terms) / len(notice_terms),
                    ] += 1
    return matches


def find_match_positions(text: str | None) -> list[tuple[int, str]]:
    words = extract_terms(text)
    phrases = [(phrase.split(), label) for phrase, label in LICENSE_PHRASES.items()]
    return [
        (i, label)
        for i in range(len(words))
        for terms, label in phrases
        if words[i : i + len(terms)] == terms
    ]


@pytest.mark.parametrize("percent", [35, 70, 100])
def test_candidate_filters_have_no_false_negatives(spark, percent):
    rng = random.Random(percent)
    vocabulary = [f"w{i}" for i in range(40)]

    def generate_sentence(max_words: int) -> str:
        return " ".join(
            rng.choices(vocabulary, range(40, 0, -1), k=rng.randint(1, max_words))
        )

    notices = [LicenseNotice(f"label {i}", generate_sentence(12)) for i in range(25)]
    rows = [
        (
            n,
            rng.choice([".\n", "\n", "\n * \n"]).join(
                generate_sentence(30) for _ in range(4)
            ),
        )
        for n in range(150)
    ]
    rows += [*edge_case_rows(), rows[0]]
    result = find_matching_blocks(documents(spark, rows), notices, percent / 100)
    assert (
        Counter(map(tuple, result.collect()))
        == brute_force_matches(rows, notices, percent)
        != Counter()
    )


def test_reworded_and_wrapped_notices_get_closest_license_label(spark):
    wrapped_notice = "# Permission is hereby granted, free of charge, to anyone\n# obtaining a copy of this software and\n"
    expected = {
        wrapped_notice
        + "# documentation files, to deal in it without restriction.": ["mit"],
        "Distributed under the BSD license": ["bsd"],
        "Licensed under the GNU Lesser General Public License": ["lgpl"],
        "This work is licensed under the GNU General Public License, version 3.": [
            "gpl"
        ],
        "Licensed under CC BY-SA 4.0": ["cc-by-sa"],
        "Licensed under CC BY 4.0": ["cc-by"],
        "Licensed under the BSD license or version 2.0 of the Apache one": [
            "apache-2",
            "bsd",
        ],
        "RELEASED UNDER\n\nTHE MIT_LICENSE.\n(c) Example Ltd. All rights reserved.": [
            "all-rights-reserved",
            "mit",
        ],
        "She drove under the bridge, licensed or not, without a license.": [],
        "All is well.\nRights matter.\nSeats are reserved.": [],
    }
    scanned = (
        scan_licenses(documents(spark, list(enumerate(expected))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.labels for row in scanned] == list(expected.values())
    assert (
        0.8 <= scanned[0].score < 1 and scanned[7].score == 1 and scanned[8].score == 0
    )


def test_scan_returns_one_result_per_edge_case_row(spark):
    rows = [
        *edge_case_rows(),
        (8, "cc by nc cc by nc, cc by"),
        (None, "x " * 30_000 + "Apache License, Version 2.0"),
    ]
    scanned = scan_licenses(documents(spark, rows)).collect()
    actual = Counter(
        (row.doc_id, row.n_words, *map(tuple, row.places)) for row in scanned
    )
    assert actual == Counter(
        (doc_id, len(extract_terms(text)), *find_match_positions(text))
        for doc_id, text in rows
    )
    assert all(row.score == bool(row.places) == bool(row.labels) for row in scanned)


def test_empty_tables_and_notice_lists(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
    assert (
        scan_licenses(documents(spark, [(1, "under the MIT license")]), [], {})
        .first()
        .labels
        == []
    )
    with pytest.raises(ValueError, match="distinct words"):
        scan_licenses(documents(spark, []), [LicenseNotice("blank", "...")])


def test_report_matches_brute_force(spark, tiny):
    rows = stored(tiny, "documents", "doc_id", "text")
    report = license_report(spark, tiny)
    assert schema_string(report) == (
        "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
        "base_labels string, labels string, score double"
    )
    report_by_id = {row.doc_id: row for row in report.collect()}
    matches = brute_force_matches(rows, LICENSE_NOTICES, 80)
    assert len(report_by_id) == len(rows) and any(
        row.labels != row.base_labels for row in report_by_id.values()
    )
    for doc_id, text in rows:
        starts = [start for start, _ in find_match_positions(text)]
        base_labels = {label for _, label in find_match_positions(text)}
        start_bounds = min(starts, default=None), max(starts, default=None)
        assert report_by_id[doc_id][1:6] == (
            len(extract_terms(text)),
            len(starts),
            *start_bounds,
            ",".join(sorted(base_labels)),
        )
        notice_labels = {
            LICENSE_NOTICES[notice_index].label
            for match_doc_id, _, notice_index, _ in matches
            if match_doc_id == doc_id
        }
        labels = set(report_by_id[doc_id].labels.split(",")) - {""}
        assert base_labels <= labels <= base_labels | notice_labels and bool(
            labels
        ) == bool(base_labels | notice_labels)


LICENSE_NOTICE_ROWS = [
    (
        20,
        "Olé 😀 first.\r\nLICENSED under the\nBSD license\n--\nMore prose!\nAll rights reserved",
    ),
    *[(21, "All rights are reserved.\nThe end.")] * 2,
    (21, "It is cc by nc, says a phrase."),
    (None, "A line.\n" * 5000 + "Licensed under the BSD License.\n"),
]


def test_notice_spans_cover_matching_blocks(spark):
    docs = documents(spark, [*edge_case_rows(), *LICENSE_NOTICE_ROWS])
    annotated_df = annotate_licenses(docs)
    assert annotated_df.columns == [*docs.columns, "licenses", "notice_spans"]
    actual = Counter(
        (
            ",".join(row.licenses),
            *(
                (span.label, row.text[span.start : span.end])
                for span in row.notice_spans
            ),
        )
        for row in annotated_df.collect()
    )
    reserved_label = "all-rights-reserved"
    assert actual == {
        ("",): len(edge_case_rows()),
        (
            f"{reserved_label},bsd",
            ("bsd", "LICENSED under the\nBSD license"),
            (reserved_label, "All rights reserved"),
        ): 1,
        (reserved_label, (reserved_label, "All rights are reserved")): 2,
        ("cc-by-nc",): 1,
        ("bsd", ("bsd", "Licensed under the BSD License")): 1,
    }


def test_drops_only_rows_with_excluded_license(spark):
    docs = documents(spark, [*edge_case_rows(), *LICENSE_NOTICE_ROWS])
    filtered_df = drop_documents_by_license(docs, {"all-rights-reserved", "gpl"})
    assert filtered_df.columns == docs.columns
    assert Counter(row[:2] for row in filtered_df.collect()) == Counter(
        [*edge_case_rows(), *LICENSE_NOTICE_ROWS[3:]]
    )
    with pytest.raises(ValueError, match="GPL"):
        drop_documents_by_license(docs, ["GPL"])


def test_annotate_and_drop_handle_empty_table(spark):
    assert (
        annotate_licenses(drop_documents_by_license(documents(spark, []), [])).collect()
        == []
    )
