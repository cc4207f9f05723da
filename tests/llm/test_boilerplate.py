"""Tests that a line is removed if and only if it appears on enough distinct sites."""

from pathlib import Path

import duckdb

from shelfline.llm import queries
from shelfline.llm.boilerplate import remove_boilerplate
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    make_document_rows,
    with_conflicting_columns,
)


def test_matches_exact_sql_reference_on_sample_data(spark, sample_data):
    reference_sql = (
        Path(queries.__file__).with_name("texts_without_boilerplate.sql").read_text()
    )
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS FROM '{sample_data(0.01)}/documents.parquet'"
        )
        expected = sorted(connection.sql(reference_sql).fetchall())
    assert any(removed_count for _, _, removed_count in expected)
    assert (
        sorted(queries.texts_without_boilerplate(spark, sample_data(0.01)).collect())
        == expected
    )


def test_threshold_is_exact_despite_sketch_error(spark):
    site_counts = [1, 20, *range(190, 211), 900]
    rows = [
        {
            "doc_id": site,
            "source": f"site {site}",
            "text": "\n".join(
                f"on {count} sites" for count in site_counts if site < count
            ),
        }
        for site in range(900)
    ]
    cleaned = remove_boilerplate(
        make_documents_df(spark, rows), min_sites=200, sketch_bits=7
    )
    assert collect_by_doc_id(cleaned)[0]["text"].split("\n") == [
        f"on {n} sites" for n in site_counts if n < 200
    ]


def test_can_preserve_full_page_duplicates(spark):
    texts = ["Story\n\nMenu", "Story\nMenu", "Story\nOwn"]
    rows = [
        {"doc_id": i, "source": str(i), "text": text} for i, text in enumerate(texts)
    ]
    cleaned = remove_boilerplate(
        make_documents_df(spark, rows), min_sites=2, spare_whole_copies=True
    )
    actual = sorted(cleaned.select("doc_id", "text", "n_removed_lines").collect())
    assert actual == [(0, texts[0], 0), (1, texts[1], 0), (2, "Own", 1)]


def test_preserves_all_boilerplate_page_only_if_duplicated_across_sites(spark):
    cross_site_pages = [
        ("a", "Story\nMenu\nFooter"),
        (None, " Story\n\nMenu\nFooter\n"),
    ]
    single_site_pages = [
        ("b", "Footer"),
        ("c", "Footer\nMenu\nStory"),
        ("d", "Menu"),
        ("d", "Menu"),
    ]
    rows = [
        {"doc_id": i or None, "source": source, "text": text}
        for i, (source, text) in enumerate(cross_site_pages + single_site_pages)
    ]
    cleaned = remove_boilerplate(
        make_documents_df(spark, rows), min_sites=3, spare_whole_copies=True
    )
    actual = cleaned.orderBy("doc_id").select("text", "n_removed_lines").collect()
    assert actual == [
        *((text, 0) for _, text in cross_site_pages),
        ("", 1),
        ("", 3),
        ("", 1),
        ("", 1),
    ]


def test_handles_edge_case_rows(spark):
    other_site_rows = [
        {"source": name, "text": "Menu\n\n \nRare"} for name in ("a", None)
    ]
    cases = {
        None: (None, 0),
        "": ("", 0),
        "Menu": ("", 1),
        "Menu\nBody\n\n\t Menu\r\nEnd\n": ("Body\n\nEnd\n", 2),
        "Refrain\n" * 9 + "menu": ("Refrain\n" * 9 + "menu", 0),
        "Menu\nLong\n" * 50_000: ("Long\n" * 50_000, 50_000),
    }
    docs = with_conflicting_columns(
        make_documents_df(
            spark, (make_document_rows(cases, source="") + other_site_rows) * 2
        )
    )
    cleaned = remove_boilerplate(docs, min_sites=3)
    assert cleaned.columns == [*docs.columns, "n_removed_lines"]
    actual = [tuple(row) for row in cleaned.select("text", "n_removed_lines").collect()]
    expected = [*cases.values(), *[("\n \nRare", 1)] * 2] * 2
    assert sorted(actual, key=str) == sorted(expected, key=str)
