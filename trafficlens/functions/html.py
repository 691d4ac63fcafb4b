"""Find script elements in HTML using Spark's regex functions.

A page is split into segments, each either one script element or the content between scripts.
Splitting follows HTML tokenization rules, so script-like markup in a comment, an attribute value
or a raw text element does not get its own segment. Concatenating the segments reproduces the page.

Every repeated group is possessive, so matching takes linear time and constant stack space for any page
size. Runs of plain text within these groups use greedy quantifiers, which Java matches faster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    substring,
    when,
)

# Elements whose content browsers parse as raw text until the matching end tag.
RAW_TEXT_TAGS = (
    "textarea",
    "title",
    "style",
    "xmp",
    "iframe",
    "noembed",
    "noframes",
    "noscript",
)

_WHITESPACE = r"\t\n\f\r "
_NAME_END = rf"(?=[{_WHITESPACE}/>])"
_EQUALS = rf"[{_WHITESPACE}]*+=[{_WHITESPACE}]*+"
_VALUE = rf"""(?:"[^"]*+"?+|'[^']*+'?+|[^{_WHITESPACE}>]*+)"""
_ATTRIBUTE = rf"[^{_WHITESPACE}/>][^{_WHITESPACE}/>=]*+(?:{_EQUALS}{_VALUE})?+"
_ATTRIBUTES = rf"(?:[{_WHITESPACE}/]++|{_ATTRIBUTE})*+"

_SCRIPT_START = rf"<script{_NAME_END}{_ATTRIBUTES}>"
_SCRIPT_END = rf"</script{_NAME_END}"
# Between "<!--" and "-->" a script may contain a nested script, whose end tag does not close the outer one.
_DOUBLE_ESCAPED_SCRIPT_DATA = (
    rf"<script{_NAME_END}(?:(?!-->|{_SCRIPT_END}).)*+(?:{_SCRIPT_END})?+"
)
_ESCAPED_SCRIPT_DATA = (
    rf"<!(?=--)(?:{_DOUBLE_ESCAPED_SCRIPT_DATA}|(?!-->|{_SCRIPT_END}).)*+"
)
_SCRIPT_DATA = rf"(?:[^<]+|{_ESCAPED_SCRIPT_DATA}|(?!{_SCRIPT_END})<)*+"
_SCRIPT = rf"{_SCRIPT_START}{_SCRIPT_DATA}(?:{_SCRIPT_END}{_ATTRIBUTES}>?+)?+"

# Non-script markup that may follow "<", tried in order of precedence. If none matches, the "<" is plain text.
_TAG = rf"[a-z][^{_WHITESPACE}/>]*+(?:>|{_ATTRIBUTES}>?+)"
_END_TAG = rf"/{_TAG}"
_COMMENT = r"!--(?:-?>|(?:[^-]+|(?!--!?>)-)*+(?:--!?>)?+)"
_DECLARATION = r"[!?/][^>]*+>?+"
_RAW_TEXT_ELEMENT = (
    rf"(?<name>{'|'.join(RAW_TEXT_TAGS)}){_NAME_END}{_ATTRIBUTES}"
    rf"(?:[^<]+|(?!</\k<name>{_NAME_END})<)*+"
)
_PLAINTEXT = rf"plaintext{_NAME_END}.*+"
_MARKUP = "|".join(
    (_END_TAG, _COMMENT, _DECLARATION, _RAW_TEXT_ELEMENT, _PLAINTEXT, _TAG)
)

_SEGMENT = rf"(?is){_SCRIPT}|(?:[^<]+|(?!{_SCRIPT_START})<(?:{_MARKUP}|))++"

_BEFORE_SRC = rf"(?:[{_WHITESPACE}/]++|(?!src[{_WHITESPACE}/>=]){_ATTRIBUTE})*+"
_UNQUOTED_VALUE = rf"""["']?+((?<=")[^"]*+|(?<=')[^']*+|[^{_WHITESPACE}>]*+)"""
_SRC = rf"\A(?is)(?={_SCRIPT_START})<script{_BEFORE_SRC}src{_EQUALS}{_UNQUOTED_VALUE}"


def is_html(content_type: Column) -> Column:
    """Return true for the HTML content types that are screened. The match is case-sensitive."""
    return content_type.isNotNull() & content_type.contains("text/html")


def split_html_segments(html: Column | str) -> Column:
    """Split a page into an array of script elements and the content between them."""
    return regexp_extract_all(html, lit(_SEGMENT), 0)


def is_script(segment: Column) -> Column:
    """Return true if the segment is a script element."""
    return _has_script_prefix(segment) & segment.rlike(rf"\A(?is){_SCRIPT_START}")


def extract_script_src(segment: Column) -> Column:
    """Extract a script's first raw ``src`` value without quotes, or an empty string if there is none."""
    return regexp_extract(segment, _SRC, 1)


def extract_script_body(segment: Column) -> Column:
    """Extract the text between a script's tags, or an empty string for a non-script segment."""
    return regexp_extract(segment, rf"\A(?is){_SCRIPT_START}({_SCRIPT_DATA})", 1)


def is_marked_script(segment: Column, marker: str) -> Column:
    """Return true if ``marker`` is in a script's ``src`` or, if it has none, case-insensitively in its body."""
    if not marker:
        raise ValueError("The script marker must not be empty")
    src = extract_script_src(segment)
    body_has_marker = lower(extract_script_body(segment)).contains(marker.lower())
    has_marker = when(src == "", body_has_marker).otherwise(src.contains(marker))
    return _has_script_prefix(segment) & has_marker


def _has_script_prefix(segment: Column) -> Column:
    """Check for a ``<script`` prefix to avoid decoding long non-script segments for regex matching."""
    return lower(substring(segment, 1, len("<script"))) == "<script"
