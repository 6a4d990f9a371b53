import random
import re

import numpy as np
import pyarrow as pa
import pytest

from furrowlake.llm.jobs import declared_licenses, read_table
from furrowlake.llm.license_notices import COMMON_LICENSES, License
from furrowlake.llm.licenses import LicenseScanner, scan_licenses
from furrowlake.llm.window_minhash import (
    WindowLshIndex,
    required_shingles,
    window_shape,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    prose,
    with_extra_columns,
)
from tests.support import assert_rows_equal, collect_rows, sample_data_dir

NOTICES = [
    (license.name, notice) for license in COMMON_LICENSES for notice in license.notices
]


def normalize_text(text: str) -> str:
    return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "


def detect_licenses(texts: list[str], scanner: LicenseScanner) -> list[list[str]]:
    return [
        [match["license"] for match in matches]
        for matches in scanner.matches(pa.array(texts)).to_pylist()
    ]


def test_window_shape_covers_any_template_length_span():
    for shingles in range(1, 600):
        level, blocks = window_shape(shingles)
        assert (
            blocks <= 3 and 2**level - 1 + shingles <= blocks * 2**level <= 3 * shingles
        )


@pytest.mark.parametrize("shingles", [1, 2, 4, 6, 10, 34])
def test_lsh_meets_target_recall_at_containment_threshold(shingles):
    rng = np.random.default_rng(shingles)
    retrieved = 0
    for seed in range(300):
        template, text = (
            rng.integers(2**64, size=size, dtype=np.uint64) for size in (shingles, 200)
        )
        shared_indices = rng.permutation(shingles)[: required_shingles(shingles, 0.8)]
        text[rng.integers(200 - shingles) + shared_indices] = template[shared_indices]
        retrieved += WindowLshIndex([template], 0.8, 0.99, 2, seed).candidates(
            text, np.array([0, 200])
        ) == {(1, 0)}
    assert retrieved >= 292


def test_distinguishes_similar_licenses_regardless_of_formatting():
    rng = random.Random(12)
    formatters = [
        str,
        str.upper,
        lambda text: text.replace(" ", "\n * ", 3),
        lambda text: f"“{text.replace(' ', chr(0xA0))}”",
    ]
    cases = [
        (name, formatter(notice))
        for name, notice in NOTICES
        for formatter in formatters
    ]
    texts = [
        f"{prose(rng, rng.randrange(80))} {notice} {prose(rng, rng.randrange(3))}"
        for _, notice in cases
    ]
    assert detect_licenses(texts, LicenseScanner()) == [[name] for name, _ in cases]


def test_containment_threshold_is_exact():
    # The synthetic license has 20 shingles, and a span must contain at least 16 to match.
    words = [f"term{i}" for i in range(24)]
    filler = ["other"] * 50
    scanner = LicenseScanner([License("Own", "permissive", (" ".join(words),))])
    texts = [
        words[:20],
        words[:19],
        words[:12] + ["changed"] + words[13:],
        words[:15] + filler + words[9:],
        filler + words[2:],
    ]
    assert detect_licenses(list(map(" ".join, texts)), scanner) == [
        ["Own"],
        [],
        [],
        [],
        ["Own"],
    ]
    assert scanner.matches(pa.array([" ".join(texts[-1])])).to_pylist() == [
        [
            {
                "start": 50,
                "stop": 72,
                "license": "Own",
                "usage": "permissive",
                "containment": 0.9,
            }
        ]
    ]


@pytest.mark.parametrize("gap", [" ", " and some other words "])
def test_matches_every_occurrence_of_a_notice(gap):
    texts = [gap.join([notice] * 3) for _, notice in NOTICES]
    assert detect_licenses(texts, LicenseScanner()) == [
        [name] * 3 for name, _ in NOTICES
    ]


def test_detects_corrupted_notice_after_exact_match_of_similar_license():
    # Synthetic corruptions: a substituted word, a truncated start and a truncated end.
    exact, words = (
        max((notice for name, notice in NOTICES if name == gpl), key=len)
        for gpl in ("GPL-3.0", "GPL-2.0")
    )
    words = normalize_text(words).split()
    corrupted = [[*words[:8], "changed", *words[9:]], words[5:], words[:-5]]
    texts = [
        f"{exact}{gap}{' '.join(variant)}"
        for variant in corrupted[:2]
        for gap in (" ", " other" * 50 + " ")
    ]
    assert detect_licenses(texts, LicenseScanner()) == [["GPL-3.0", "GPL-2.0"]] * 4
    truncated = " ".join(corrupted[2])
    assert list(
        map(
            len,
            detect_licenses(
                [f"{exact} {truncated}", f"{truncated} {truncated}"], LicenseScanner()
            ),
        )
    ) == [2, 2]


def test_matches_do_not_cross_document_boundaries():
    assert detect_licenses(
        ["All rights", "reserved. Released under the", "MIT License."], LicenseScanner()
    ) == [[], [], []]


def test_handles_edge_cases_extra_columns_and_empty_input(spark):
    long_text = f"Released under the MIT License. {prose(random.Random(13), 60_000)} all RIGHTS reserved"
    docs = with_extra_columns(
        documents(
            spark, [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (None, long_text)]
        ),
        "matches",
        "Usage",
    )
    scanned = scan_licenses(docs)
    expected_match = (None, ["All-Rights-Reserved", "MIT"], "reserved")
    assert_rows_equal(
        scanned.select("doc_id", "licenses", "usage"),
        [
            *((doc_id, [], "unknown") for doc_id in range(7)),
            expected_match,
            expected_match,
        ],
    )
    assert_extra_columns_preserved(scanned)
    assert_rows_equal(scan_licenses(docs.limit(0)), [])


def test_job_matches_exact_substring_search(spark):
    data_dir = sample_data_dir("sf0.01")
    texts = {
        doc_id: normalize_text(text)
        for doc_id, text in collect_rows(
            read_table(spark, data_dir, "documents").select("doc_id", "text")
        )
    }
    expected = {
        (doc_id, name)
        for name, notice in NOTICES
        for doc_id, text in texts.items()
        if normalize_text(notice) in text
    }
    matches = declared_licenses(spark, data_dir).selectExpr("doc_id", "inline(matches)")
    assert (
        expected
        and set(
            collect_rows(matches.filter("containment = 1").select("doc_id", "license"))
        )
        == expected
    )
