"""Test secret detection. All keys, passwords and digests here are synthetic."""

import base64
import hashlib
import random
import re
import string
import uuid

import pyarrow as pa
import pyarrow.parquet as pq

from batchwright.llm.queries import secret_spans
from batchwright.llm.secret_scan import find_secrets
from tests.llm.made_up import EDGE_CASE_TEXTS, collect_by_id, make_docs_df, table

# Secret kind -> (regex, capture group to check, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def pattern_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_random_strings(spark, texts):
    rows_by_id = collect_by_id(find_secrets(make_docs_df(spark, texts)))
    return [
        [
            text[s["start"] : s["end"]]
            for s in rows_by_id[i]["spans"]
            if s["kind"] == "random"
        ]
        for i, text in enumerate(texts)
    ]


def test_detects_random_keys_at_any_offset(spark):
    rng = random.Random(0)
    encoders = (base64.b64encode, base64.urlsafe_b64encode, base64.b32encode)
    keys = [encoders[i % 3](rng.randbytes(24 + i % 17)).decode() for i in range(300)]
    detected = detect_random_strings(spark, [f"😀 send {key}, please" for key in keys])
    assert (
        sum(strings == [key] for strings, key in zip(detected, keys, strict=True))
        >= 297
    )

    blob = base64.b64encode(rng.randbytes(300_000)).decode()
    assert detect_random_strings(spark, [f"{EDGE_CASE_TEXTS[-1]} {blob}"]) == [[blob]]


def test_query_detects_all_lowercase_and_all_uppercase_keys(spark, tmp_path):
    rng = random.Random(1)
    alphabets = (string.ascii_lowercase, string.ascii_uppercase)
    texts = [
        f"é use {''.join(rng.choices(alphabets[i % 2], k=32))} here" for i in range(400)
    ]
    pq.write_table(
        pa.table({"doc_id": range(400), "text": texts}), tmp_path / "documents.parquet"
    )
    actual = secret_spans(spark, str(tmp_path)).collect()
    assert {row.spans for row in actual} <= {"", "random:6:38"}
    assert {row.base_sha256 for row in actual} == {hashlib.sha256().hexdigest()}
    for case in range(2):
        assert sum(bool(row.spans) for row in actual if row.doc_id % 2 == case) >= 185


def test_digests_identifiers_and_words_are_not_flagged_as_random(spark):
    sha = hashlib.sha256(b"made up")
    non_secrets = [
        hashlib.md5(b"made up").hexdigest().upper(),
        f"https://example.org/project/commit/{hashlib.sha1(b'made up').hexdigest()}",
        f"sha256-{base64.b64encode(sha.digest()).decode()}",
        f"request-{uuid.uuid5(uuid.NAMESPACE_DNS, 'example.org')}",
        "01HZX3K9QW7T5R2M8N4B6V0CDE",
        "AbstractSingletonProxyFactoryBean XMLHttpRequestUploadHandlerV2",
        "MAX_UTF8_BYTES_PER_CODE_POINT x86_64-unknown-linux-gnu usr/lib/python3/dist-packages",
        "Donaudampfschifffahrtsgesellschaft 31415926535897932384626433832795",
        "-" * 80 + " " + "aB3" * 3,
        *EDGE_CASE_TEXTS,
    ]
    assert detect_random_strings(spark, non_secrets) == [[]] * len(non_secrets)


def test_handles_empty_tables_and_null_ids(spark):
    assert find_secrets(make_docs_df(spark, [])).count() == 0
    docs = table(spark, [(None, "token=abcdef")] * 2, "doc_id bigint, text string")
    assert [row.spans for row in find_secrets(docs).collect()] == [
        [("assign", 0, 12)]
    ] * 2


def test_query_matches_regex_spans_without_false_positives_in_prose(
    spark, tmp_path, documents
):
    secret_texts = [
        'é😀 PassWord\' : "hunter22" apikey=short api_key=' + "0a" * 12,
        "token=token: abcdefgh ſecret=abcdefgh secret=\tabcdefgh",
        "AKIA" + "A" * 15 + " AKIA" + "0" * 24 + " " + "f" * 23,
    ]
    texts = [*secret_texts, *EDGE_CASE_TEXTS, *(doc["text"] for doc in documents)]
    docs = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(docs, tmp_path / "documents.parquet")
    actual = collect_by_id(secret_spans(spark, str(tmp_path)))
    for doc_id, spans in enumerate(map(pattern_spans, texts)):
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert actual[doc_id] == {
            "doc_id": doc_id,
            **{
                f"n_{kind}": sum(span[0] == kind for span in spans) for kind in PATTERNS
            },
            "base_sha256": hashlib.sha256(serialized_spans.encode()).hexdigest(),
            "spans": serialized_spans,
        }
