"""Tests that searching resumes by section matches searching their full text. All resumes are synthetic."""

import pytest

from scanledger.operators.pages import PAGES_PER_SECTION
from scanledger.operators.resumes import (
    extract_resume_contacts,
    shortlist_resumes,
    extract_skill_mentions,
)
from scanledger.plans import resumes
from tests.support import (
    assert_matches_reference_sql,
    read_rows,
    collect_sorted_rows,
    table,
    write_tables,
)


def make_multi_section_resumes(spark, **pages_by_resume: list[str | None]):
    """Build a DataFrame of resume pages with each page in a separate section."""
    pages = [
        {"fichier": name, "page_no": index * 2 * PAGES_PER_SECTION, "text": text}
        for name, page_texts in pages_by_resume.items()
        for index, text in enumerate(page_texts)
    ]
    return table(spark, "cv_pages", pages)


def test_phone_number_matches_across_four_sections(spark):
    pages_df = make_multi_section_resumes(
        spark,
        spanning=["Tél:+216", "20", "000", "001 ou +216 20 000 002"],
        interrupted=["+216 20", None, "000 003"],
        elsewhere=["+216 20", "000 a b c d e", "004"],
    )
    phone_by_resume = dict(
        collect_sorted_rows(extract_resume_contacts(pages_df), "fichier", "telephone")
    )
    assert phone_by_resume == {
        "spanning": "+216 20 000 001",
        "interrupted": None,
        "elsewhere": None,
    }


def test_skill_matches_across_two_sections(spark):
    pages_df = make_multi_section_resumes(
        spark,
        whole=["Power", "BI"],
        inside=["Manpower", "bilan"],
        apart=["Power", "", "BI"],
    )
    assert collect_sorted_rows(extract_skill_mentions(pages_df, ["Power BI"])) == [
        ("inside", "Power BI", False),
        ("whole", "Power BI", True),
    ]


def test_shortlist_supports_custom_vacancy_skills(spark):
    pages_df = make_multi_section_resumes(
        spark,
        a=["Amazon", "Web", "Services"],
        b=["Rust, Linux"],
        c=["Rust"],
        d=["Linux"],
    )
    shortlist_df = shortlist_resumes(
        pages_df, {"cloud": ["Amazon Web Services", "Rust"]}, length=2
    )
    assert collect_sorted_rows(shortlist_df, "rank", "fichier") == [(1, "b"), (2, "a")]


@pytest.mark.parametrize(
    "job", [resumes.resume_skill_mentions, resumes.shortlist_candidates]
)
def test_edge_case_resumes_match_reference_sql_across_sections(
    spark, odd, tmp_path, job
):
    pages = [
        {**page, "page_no": (page["page_no"] - 2) * 150}
        for page in read_rows(odd, "cv_pages")
    ]
    data_dir = write_tables(tmp_path, cv_pages=pages)
    assert (
        assert_matches_reference_sql(job.__name__, job(spark, data_dir), data_dir) > 0
    )
