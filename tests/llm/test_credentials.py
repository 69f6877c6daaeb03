import hashlib
import random
import re

from pyspark.sql import functions as F

from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_id, documents, with_dirty_rows
from tests.work import SLOW_OPERATORS, ExecutionMetrics
from tillflow.llm import queries
from tillflow.llm.credentials import find_secrets, redact

# All credentials in this file are fake test values.
HEX = "0123456789abcdef" * 2
ACCESS_KEY = "AKIA" + "MADEUP0123456789"
VENDOR_TOKEN = "ghp_" + "madeUp0123456789" * 2

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def find_base_spans(text: str) -> list[str]:
    rules = [
        ("assign", ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(spans)]


def test_query_matches_reference_regexes_and_runs_in_jvm(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        "Token",
        "API_KEY",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀é",
        "short",
        "AKIA",
        HEX[:23],
        HEX,
        ACCESS_KEY,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=40)) for _ in range(200)),
        "token=token: abcdefg",
    ]
    texts.append(f"é {HEX} " * 20_000)
    documents(spark, texts, source=[None] * len(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    metrics = ExecutionMetrics(spark)
    actual = collect_by_id(queries.secret_spans(spark, tmp_path))
    assert not re.search(SLOW_OPERATORS, metrics.plans())
    for doc_id, spans in enumerate(find_base_spans(text or "") for text in texts):
        row, expected_spans = actual[doc_id], ",".join(spans)
        assert (row["spans"], row["base_sha256"]) == (
            expected_spans,
            hashlib.sha256(expected_spans.encode()).hexdigest(),
        )
        assert all(
            row[f"n_{kind}"] == expected_spans.count(kind)
            for kind in ("assign", "access", "hex")
        )


def test_assignment_span_starts_at_keyword_but_only_value_is_masked(spark, tmp_path):
    cases = [
        ("token=q7Zp-1", "assign:0:12", "token=[SECRET]"),
        ("password=q7Zp-", "", "password=q7Zp-"),
        (
            f'😀 "Api_Key" : "{HEX}"',
            "assign:3:47,hex:15:47",
            '😀 "Api_Key" : "[SECRET]"',
        ),
        (
            f"token=no secret: {ACCESS_KEY}",
            "assign:9:37,access:17:37",
            "token=no secret: [SECRET]",
        ),
    ]
    docs = documents(spark, [text for text, *_ in cases], source=["one"] * len(cases))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_by_id(queries.secret_spans(spark, tmp_path))
    redacted = collect_by_id(redact(docs, find_secrets(docs)))
    for doc_id, (_, expected_spans, expected_text) in enumerate(cases):
        row = actual[doc_id]
        assert (row["spans"], row["base_sha256"]) == (
            expected_spans,
            hashlib.sha256(expected_spans.encode()).hexdigest(),
        )
        assert redacted[doc_id]["text"] == expected_text


def test_owner_counts_distinguish_examples_from_live_credentials(spark):
    occurrences = [(f"{HEX} {VENDOR_TOKEN}", f"owner {n % 4}") for n in range(300)]
    occurrences += [(f"password = q7Zp-1x {VENDOR_TOKEN}9", "alone")] * 6
    occurrences += [
        (ACCESS_KEY, "one"),
        (ACCESS_KEY, None),
        ("secret: your_key_here", "one"),
    ]
    occurrences += [("db://app:changeme@host db://app:k9-Lm3x@host", "one")]
    texts, owners = zip(*occurrences)
    secrets_df = find_secrets(with_dirty_rows(documents(spark, texts, source=owners)))
    assert set(
        map(
            tuple,
            secrets_df.groupBy("kind", "owners", "repositories", "verdict")
            .count()
            .collect(),
        )
    ) == {
        ("hex", 4, 300, "example", 300),
        ("assign", 1, 6, "live", 6),
        ("vendor", 1, 6, "live", 6),
        ("access", 2, 2, "shared", 2),
        ("assign", 1, 1, "placeholder", 1),
        ("url", 1, 1, "live", 1),
    }


def test_redaction_masks_overlapping_secrets_once_and_preserves_other_text(spark):
    private_key = (
        f"-----BEGIN PRIVATE KEY-----\n{'MadeUpKey' * 5}\n-----END PRIVATE KEY-----"
    )
    texts = [
        f'é token = "x{HEX}.y" and {ACCESS_KEY}',
        "passwd=xxxxxx 😀",
        private_key,
        "eyJmade-up-1.made-up-2.made-up-3!",
    ]
    expected = ['é token = "[SECRET]" and [SECRET]', "passwd=[EXAMPLE] 😀"]
    expected += [
        "-----BEGIN PRIVATE KEY-----\n[SECRET]-----END PRIVATE KEY-----",
        "[SECRET]!",
    ]
    docs = with_dirty_rows(documents(spark, [*texts, *EDGE_CASE_TEXTS]))
    redacted_df = redact(docs, find_secrets(docs, owner="label"))
    assert redacted_df.dtypes == docs.dtypes
    assert {n: row["text"] for n, row in collect_by_id(redacted_df).items()} == dict(
        enumerate([*expected, *EDGE_CASE_TEXTS])
    )


def test_redacts_long_checksum_list_and_sparse_checksums(spark):
    paddings = [
        ("é😀\r\n " * 200)[:size] for size in (0, 1, 223, 224, 255, 256, 257, 512, 999)
    ]
    texts = [
        f"é {HEX}\n" * 50_000,
        *(f"{prefix}{HEX} {HEX}{suffix}" for prefix in paddings for suffix in paddings),
    ]
    docs = documents(spark, texts, source=["one"] * len(texts))
    redacted = collect_by_id(redact(docs, find_secrets(docs)))
    assert all(
        redacted[n]["text"] == text.replace(HEX, "[SECRET]")
        for n, text in enumerate(texts)
    )


def test_invalid_utf8_before_secret_does_not_shift_mask(spark):
    # Deliberately invalid UTF-8: the lead byte of a four-byte character without its continuation bytes.
    text = F.lit(b"\xf0 key " + ACCESS_KEY.encode() + b" end").cast("string")
    docs = documents(spark, [""], source=["one"]).withColumn(
        "text", F.concat("text", text)
    )
    assert redact(docs, find_secrets(docs)).first().text == "\ufffd key [SECRET] end"


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(documents(spark, [], source=[])).isEmpty()
