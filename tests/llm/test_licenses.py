"""Tests for license marker detection and template matching."""

from returnrisk.llm import queries
from returnrisk.llm.license_templates import Template, standard_templates
from returnrisk.llm.licenses import MARKERS, build_index, scan_licenses
from tests.helpers import assert_rows_equal, get_data_dir
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    generate_text,
    read_column,
)


def labels(df) -> list[list[str]]:
    return [
        [match.label for match in matches]
        for matches in collect_by_doc_id(df, "licenses")
    ]


def markers(text) -> list[tuple[int, str]]:
    words = brute_force.plain_words(text)
    return [
        (start, label)
        for start in range(len(words))
        for phrase, label in MARKERS.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]


def test_markers_and_word_counts_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "cc CC-BY cc\nby cc",
        "écc by; all rights reservedé",
        "ALL_RIGHTS_RESERVED",
        "ALL RİGHTS RESERVED",
    ]
    actual = collect_by_doc_id(
        scan_licenses(documents(spark, texts)), "n_words", "markers", "licenses"
    )
    assert actual == [
        (len(brute_force.plain_words(text)), markers(text), []) for text in texts
    ]


def test_splits_only_on_ascii_separators(spark, capsys):
    # Synthetic texts place each character, including control codes, before, between and after words.
    chars = [*map(chr, range(256)), "\N{KELVIN SIGN}", "\N{LINE SEPARATOR}", "😞"]
    texts = [None, "", *(f"{char}CC{char}{char}by{char}" for char in chars)] * 2
    scanned_df = scan_licenses(documents(spark, texts))
    scanned_df.explain()
    assert "regexp_extract_all" not in capsys.readouterr().out
    actual = collect_by_doc_id(scanned_df, "n_words", "markers")
    assert actual == [
        (len(brute_force.plain_words(text)), markers(text)) for text in texts
    ]


def test_each_template_matches_only_its_own_license(spark):
    templates = standard_templates()
    texts = [
        f"{generate_text(1, 9)}\n{template.text.upper()}. {generate_text(2, 9)}"
        for template in templates
    ]
    assert labels(scan_licenses(documents(spark, texts))) == [
        [template.label] for template in templates
    ]


def test_match_requires_aligned_words_and_complete_key_phrases(spark):
    cases = {
        "Licensed to you under the MIT License": ["mit"],
        generate_text(1, 20_000)
        + " Released under the ISC License; licensed under CC BY 4.0": [
            "cc-by-4.0",
            "isc",
        ],
        f"Licensed under the {generate_text(2, 20)} MIT {generate_text(3, 20)} License": [],
        "Licensed under the MIT campus license": [],
        "Licensed under the GNU General Public License, version 9": [],
    }
    assert labels(scan_licenses(documents(spark, cases))) == list(cases.values())


def test_corpus_frequency_determines_postings_and_score_weights(spark):
    template = Template("house", "common usual rare scarce", ("rare scarce",))
    docs = documents(
        spark,
        ["so common usual rare scarce", "usual rare scarce"] + ["common usual"] * 40,
    )
    index = build_index(docs, [template])
    assert set(index.postings) == {"rare"}
    [full_match], [partial_match], *rest = collect_by_doc_id(
        scan_licenses(docs, index), "licenses"
    )
    assert (
        full_match == ("house", 1.0, 1)
        and 0.8 < partial_match.score < 1
        and not any(rest)
    )


def test_dropping_text_column_does_not_change_matches(spark):
    # Synthetic notices: verbatim, with an inserted word, reworded, and in reverse word order.
    notices = [template.text for template in standard_templates()]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(1, 9)} {notice} {generate_text(2, 9)}"
            for notice in notices
        ),
        *(notice.replace(" ", " stray ", 1) for notice in notices),
        *(" ".join(reversed(notice.split())) for notice in notices),
        *MARKERS,
        "all stray rights reserved",
        "Licensed under the MIT Licence; see license",
        "Licensed under the 2-Clause BSD License",
        "Distributed under the terms of the GNU General Public License v3",
    ]
    ids = [None, *range(len(texts) - 2), 0]
    docs = documents(spark, texts * 2, ids * 2)
    assert_rows_equal(
        scan_licenses(docs, keep_text=False), scan_licenses(docs).drop("text")
    )
    assert_rows_equal(scan_licenses(documents(spark, []), keep_text=False), [])


def test_report_does_not_rescan_documents(spark):
    files = queries.license_scan(spark, get_data_dir("sf0.001")).inputFiles()
    assert files and not any("documents.parquet" in path for path in files)


def test_report_matches_brute_force_without_python_udfs(spark, capsys):
    report = queries.license_scan(spark, get_data_dir("sf0.01"))
    report.explain()
    assert not any(
        plan_node in capsys.readouterr().out for plan_node in ("Python", "Exchange")
    )
    rows = collect_by_doc_id(
        report, "n_base", "first_word", "last_word", "base_labels", "labels"
    )
    for text, (*base_values, all_labels) in zip(
        read_column("documents", scale="sf0.01"), rows, strict=True
    ):
        starts = [start for start, _ in markers(text)]
        marker_labels = {label for _, label in markers(text)}
        bounds = min(starts, default=None), max(starts, default=None)
        assert base_values == [len(starts), *bounds, ",".join(sorted(marker_labels))]
        assert marker_labels <= set(all_labels.split(","))
        assert (
            "Released under the MIT License" not in text
            or "mit" in all_labels.split(",")
        )
        assert "licens" in text.lower() or all_labels == base_values[-1]
