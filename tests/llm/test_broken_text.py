"""Test that text operators tolerate invalid UTF-8, using synthetically corrupted input."""

import pytest

from tallyworks.llm.decontamination import find_contamination
from tallyworks.llm.licenses import scan_licenses
from tallyworks.llm.pages.extraction import extract_main_text

SENTENCE = "This work is licensed under the GNU General Public License, version 3."


@pytest.fixture
def broken(corpus):
    return corpus([SENTENCE]).selectExpr("doc_id", "text || string(X'FF') AS text")


def test_license_scan_handles_invalid_utf8(broken):
    assert scan_licenses(broken).first().licenses == ["GPL-3.0"]


def test_contamination_check_handles_invalid_utf8(broken):
    assert (
        find_contamination(broken, broken.toDF("item_id", "text")).first().contaminated
    )


def test_text_extraction_replaces_invalid_utf8(broken):
    pages = broken.selectExpr(
        "doc_id AS page_id", "'' AS url", "'<article><p>' || text AS html"
    )
    assert (
        extract_main_text(pages).first().text == SENTENCE + "\N{REPLACEMENT CHARACTER}"
    )
