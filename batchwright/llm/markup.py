"""What a web page's markup and address say about its language, as native expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Comments, code, and the parts of a page that a whole site shares. An unclosed one runs to the end.
_NOT_CONTENT = r"<!--.*?(?:-->|\z)|<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)"
_TAG_OR_ENTITY = r"<[^<>]*+>|&#?\w++;"

_HTML_LANG = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]+)"""
_META_LANG = (
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]+)"""
)

_HOST = r"^(?:[a-z][a-z0-9+.-]*+://|//)?(?:[^/?#@]*+@)?([^/?#:]*?)\.?(?:[/?#:]|$)"

# Labels under which countries register domains, as in example.co.uk.
_SECOND_LEVELS = "ac|co|com|edu|gob|gouv|gov|net|org"
_DOMAIN = rf"(?:^|\.)([^.]*+(?:\.(?:{_SECOND_LEVELS})(?=\.[a-z]{{2}}$))?(?:\.[^.]*+)?)$"


def extract_content_text(html: Column) -> Column:
    """The running text of a page, without markup, code, navigation or footer."""
    return F.regexp_replace(html, f"(?is){_NOT_CONTENT}|{_TAG_OR_ENTITY}", " ")


def extract_declared_language(html: Column) -> Column:
    """What the ``lang`` attribute says, or else the Content-Language tag; null without either."""
    found = (F.regexp_extract(html, tag, 1) for tag in (_HTML_LANG, _META_LANG))
    return F.coalesce(*(F.nullif(code, F.lit("")) for code in found))


def parse_language_code(tag: Column) -> Column:
    """The lower-case language of a tag such as en-GB; null if it does not start with one."""
    return F.nullif(
        F.regexp_extract(F.lower(tag), r"^\s*([a-z]{2,3})(?![a-z])", 1), F.lit("")
    )


def parse_url_parts(address: Column) -> list[Column]:
    """The ``host``, registered ``domain`` and ``suffix`` of a URL or host; empty where absent."""
    host = F.coalesce(F.regexp_extract(F.lower(F.trim(address)), _HOST, 1), F.lit(""))
    return [
        host.alias("host"),
        F.regexp_extract(host, _DOMAIN, 1).alias("domain"),
        F.regexp_extract(host, r"\.([^.]*+)$", 1).alias("suffix"),
    ]
