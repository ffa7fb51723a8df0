"""Secret detection in text using known patterns and token efficiency.

A vocabulary trained on ordinary text encodes words and identifiers as a few long tokens. It has
no long tokens for a random string, which is split into tokens of one or two characters.
"""

import base64
import re
from collections.abc import Iterator
from functools import cache

import tiktoken
from pyspark.sql import DataFrame

from batchwright.llm.corpus import select_id_and_text, tokenizer_path
from batchwright.llm.tasks import Batches, Columns, map_batches, iter_chunks

# Span kinds, in tie-break order for spans with the same start offset.
PATTERN_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"

_ASSIGNMENT = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_VALUE_LENGTH = 6
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

# Allowlist of formats that tokenize poorly but are not secrets: algorithm-prefixed digests, hex
# digests of MD5, SHA-1 and SHA-2 length, UUIDs, ULIDs and content ids.
_KNOWN_FORMAT = re.compile(
    r"""(?<![A-Za-z0-9])(?:
        (?:md5|sha1|sha256|sha384|sha512)-[A-Za-z0-9+/]+
        | (?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})
        | (?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})
        | [0-7][0-9A-HJKMNP-TV-Z]{25}
        | Qm[1-9A-HJ-NP-Za-km-z]{44}
    )(?![A-Za-z0-9])""",
    re.VERBOSE,
)

# An identifier or path segment: a number, or a single-case or camel-case word with an optional
# short numeric suffix.
_NAME_PART = re.compile(
    r"[0-9]+[A-Za-z]{0,2}|(?:[A-Z]+|[a-z]*(?:[A-Z][a-z]{2,})*)[0-9]{0,4}"
)
_PART = re.compile(r"[A-Za-z0-9]+")

# A single-case run this long could be a key or a word; only tokenization can distinguish them.
_LONG_RUN = re.compile(r"[a-z]{16}|[A-Z]{16}")

# The pre-tokenization pattern used by public byte-level BPE vocabularies.
_WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# BPE merging is quadratic in word length, so very long strings are tokenized in chunks.
_CHUNK_LENGTH = 1024

Span = tuple[str, int, int]


def find_secrets(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    vocabulary: str = "byte_bpe_50k.tiktoken",
    min_length: int = 20,
    max_characters_per_token: float = 1.9,
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans`` as (kind, start, end), sorted by start.

    Offsets are 0-based code points, and the end is exclusive. Spans of different kinds may overlap:

    - assign: a key such as password or api_key with a value of at least six characters
    - access: a cloud access key id
    - hex: 24 or more lowercase hexadecimal digits
    - random: ``min_length`` or more Base64 characters that, excluding known digest and id formats,
      average at most ``max_characters_per_token``, unless already matched by a pattern

    ``vocabulary`` is a tiktoken rank file that must be available on every executor. Texts are
    scanned in full, without a shuffle. Null or empty texts have no spans, and duplicate rows are
    preserved. Empty input produces empty output. Other columns are ignored.
    """
    return map_batches(
        select_id_and_text(docs, id_column, text_column),
        _scan,
        "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint>>",
        path=tokenizer_path(vocabulary),
        min_length=min_length,
        max_ratio=max_characters_per_token,
    )


def _scan(
    batches: Batches, path: str, min_length: int, max_ratio: float
) -> Iterator[Columns]:
    encoding = _load_encoding(path)

    def find_spans(text: str) -> list[Span]:
        spans = list(_find_pattern_spans(text))
        start_by_end = {end: start for _, start, end in reversed(spans)}
        for start, end in _find_random_strings(text, encoding, min_length, max_ratio):
            if start < start_by_end.get(end, end):
                spans.append((RANDOM_KIND, start, end))
        return sorted(spans, key=lambda span: span[1])

    for batch in iter_chunks(batches, "text"):
        yield {
            "doc_id": batch["doc_id"],
            "spans": list(map(find_spans, batch["text"].to_pylist())),
        }


def _find_pattern_spans(text: str) -> Iterator[Span]:
    assignments = (
        m for m in _ASSIGNMENT.finditer(text) if len(m["value"]) >= _MIN_VALUE_LENGTH
    )
    matches_per_kind = (assignments, _ACCESS_KEY.finditer(text), _HEX.finditer(text))
    for kind, matches in zip(PATTERN_KINDS, matches_per_kind, strict=True):
        for match in matches:
            yield kind, *match.span()


def _find_random_strings(
    text: str, encoding: tiktoken.Encoding, min_length: int, max_ratio: float
) -> Iterator[tuple[int, int]]:
    def tokenizes_poorly(string: str) -> bool:
        chunks = (
            string[i : i + _CHUNK_LENGTH] for i in range(0, len(string), _CHUNK_LENGTH)
        )
        return len(string) <= max_ratio * sum(
            map(len, map(encoding.encode_ordinary, chunks))
        )

    def is_identifier_part(part: str) -> bool:
        if not _NAME_PART.fullmatch(part):
            return False
        return not (_LONG_RUN.search(part) and tokenizes_poorly(part))

    for match in re.finditer(f"[A-Za-z0-9+/_-]{{{min_length},}}=*", text):
        candidate = _KNOWN_FORMAT.sub("", match[0].rstrip("="))
        suspicious_chars = sum(
            len(part)
            for part in _PART.findall(candidate)
            if not is_identifier_part(part)
        )
        if (
            len(candidate) >= min_length
            and 2 * suspicious_chars >= min_length
            and tokenizes_poorly(candidate)
        ):
            yield match.span()


@cache
def _load_encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as rank_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file)
        }
    return tiktoken.Encoding(
        path, pat_str=_WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
