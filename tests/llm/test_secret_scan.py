import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldbook.llm import jobs
from foldbook.llm.char_cnn import CharCnn, Snippet, encode_windows
from foldbook.llm.secret_examples import generate_synthetic_findings
from foldbook.llm.secret_scan import (
    PATTERN_KINDS,
    as_ascii,
    find_spans,
    redact_secrets,
    scan_secrets,
)
from foldbook.llm.secret_training import fit_scanner, threshold_for_recall
from tests.helpers import read_pandas
from tests.llm.corpora import EDGE_CASE_ROWS, documents_from_texts, generate_text

# All credentials in this file are fake test data.
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
FRAGMENTS = [
    "token",
    "PassWd",
    "api_key",
    "ſecret",
    "=",
    ": ",
    '"',
    " ",
    "\n",
    "é𝔘",
    "AKIA",
    "0123456789",
    "abcdef",
]


def brute_force_secret_spans(text, *, whole_matches=False):
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def scanner(odd_docs):
    return fit_scanner(generate_synthetic_findings(odd_docs))


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(st.sampled_from([*FRAGMENTS, ".", "token=", "012345678901234"])).map(
        "".join
    )
)
def test_pattern_findings_match_reference_regexes(text):
    assert [
        span for span in find_spans(as_ascii(text)) if span.kind in PATTERN_KINDS
    ] == brute_force_secret_spans(text)


def test_cnn_gradients_match_finite_differences():
    network, rng = CharCnn(), np.random.default_rng(0)
    network.parameters = [parameter.astype(float) for parameter in network.parameters]
    char_ids = rng.integers(128, size=(5, 72))
    targets = np.array([0.0, 1, 1, 0, 1])

    def compute_loss():
        logits = network.forward(char_ids)[-1]
        return np.mean(np.logaddexp(0, logits) - targets * logits)

    for parameter, gradient in zip(
        network.parameters, network.gradients(char_ids, targets), strict=True
    ):
        loss_before = compute_loss()
        perturbation = 1e-8 * rng.normal(size=parameter.shape)
        parameter += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3, abs=1e-14
        )


def test_windows_fully_cover_long_candidate():
    candidate = bytes(range(1, 101))
    assert set(encode_windows(Snippet(b"", candidate, b"").windows()).ravel()) == {
        0,
        *candidate,
    }


@pytest.mark.parametrize(
    "frame, secret",
    [
        ("clone it with {} tomorrow", "ghp_Zx81LmQw0vTb7RkP4sYc9HdN2eUa5JfG6oWi"),
        ("é𝔘 Authorization: Bearer {}", "q8ZrT2vLx0Pm7KdW4nBy9CfH3sJu"),
        ("open mysql://root:{}@localhost", "Vx7#pQ2m!Lr9"),
        ('token = "{}"', "aaaaaaaaaa"),
    ],
)
def test_redacts_secrets_with_or_without_pattern_match(scanner, frame, secret):
    assert scanner.redact(frame.format(secret), "[SECRET]") == frame.format("[SECRET]")


@pytest.mark.parametrize(
    "text",
    [
        "call getAccountBalanceById from src/main/handlers2.html",
        "write to marta.lindqvist84@example.com or see https://www.example.org/guide2",
        "request 3f2b8c1e-9a4d-4e7b-8c55-0d1e2f3a4b5c failed. Note: nothing else",
        'token = "[SECRET]"',
        "password = ${DB_PASSWORD}",
    ],
)
def test_non_secret_candidates_are_not_flagged(scanner, text):
    assert find_spans(as_ascii(text)) and scanner.findings(text) == []


def test_recall_and_calibration_generalize_to_unseen_texts(spark, scanner):
    findings_df = generate_synthetic_findings(
        documents_from_texts(spark, [generate_text(seed) for seed in range(50, 90)]),
        examples=3000,
    )
    rows = findings_df.where("kind IN ('token', 'value')").toPandas()
    snippets = [
        Snippet(*map(as_ascii, parts))
        for parts in zip(rows.before, rows.candidate, rows.after)
    ]
    probabilities = scanner.probabilities(snippets)
    flagged = probabilities >= rows.kind.map(scanner.thresholds)
    assert (
        flagged[rows.is_secret].mean() >= 0.96
        and rows.is_secret[flagged].mean() >= 0.95
    )
    assert probabilities.mean() == pytest.approx(rows.is_secret.mean(), abs=0.02)
    with pytest.raises(ValueError, match="findings that are not"):
        fit_scanner(findings_df.where("is_secret"))


def test_cnn_converges_across_random_seeds(odd_docs):
    rows = generate_synthetic_findings(odd_docs, examples=3000).toPandas()
    snippets = [
        Snippet(*map(as_ascii, parts))
        for parts in zip(rows.before, rows.candidate, rows.after)
    ]
    for seed in range(6):
        predictions = CharCnn(seed).fit(snippets, rows.is_secret).logits(snippets) > 0
        assert (predictions == rows.is_secret).mean() >= 0.98, seed


def test_selects_highest_threshold_meeting_target_recall():
    weighted_scores = [(0.9, 90), (0.1, 2), (0.4, 8)]
    assert [
        threshold_for_recall(weighted_scores, recall) for recall in (0.9, 0.98, 0.99)
    ] == [0.9, 0.4, 0.1]


def test_edge_case_rows_have_no_findings_and_are_unchanged(scanner, odd_docs, no_docs):
    assert [row.findings for row in scan_secrets(odd_docs, scanner).collect()] == [
        []
    ] * len(EDGE_CASE_ROWS)
    assert redact_secrets(odd_docs, scanner).collect() == odd_docs.collect()
    assert scan_secrets(no_docs, scanner).collect() == []


def test_overlapping_findings_at_end_of_long_text_share_one_placeholder(scanner):
    prefix = generate_text(0, 50_000) + " secret="
    assert scanner.redact(prefix + "AKIA" + "0123456789" * 3, "#") == prefix + "#"


def test_job_reports_pattern_findings_without_false_positives(spark, data_dir):
    rows = (
        jobs.secret_report(spark, data_dir)
        .toPandas()
        .merge(read_pandas(data_dir, "documents"))
    )
    assert rows.n_assign.sum() > 10
    for row in rows.itertuples():
        spans = brute_force_secret_spans(row.text, whole_matches=True)
        assert row.spans == ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        ]


def test_job_reports_assignment_spans_starting_at_key_name(spark, tmp_path):
    # Fake credentials. In the last text, the hex span starts before the key name and overlaps it, so it is listed first.
    expected = {
        'é𝔘 "Api_Key" : "abcdef"': "assign:4:22",
        "token=" + "0" * 24: "assign:0:30,hex:6:30",
        "passwd=short secret=AKIA" + "Z" * 16: "assign:13:40,access:20:40",
        "0" * 24 + "apikey=abcdef": "hex:0:25,assign:24:37",
    }
    docs_df = spark.createDataFrame(
        list(enumerate(expected)), "doc_id bigint, text string"
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(jobs.secret_report(spark, str(tmp_path)).collect())
    for row, spans in zip(rows, expected.values(), strict=True):
        assert (
            ",".join(
                span for span in row.spans.split(",") if span.startswith(PATTERN_KINDS)
            )
            == spans
        )
        assert row.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
