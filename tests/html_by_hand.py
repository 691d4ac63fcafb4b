"""A slow reference HTML tokenizer that follows the standard's state machine one character at a time.

It is the test oracle for the library's regexes and shares no code with them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

WHITESPACE = "\t\n\f\r "
RAW_TEXT_TAGS = {
    "textarea",
    "title",
    "style",
    "xmp",
    "iframe",
    "noembed",
    "noframes",
    "noscript",
}


class Script(NamedTuple):
    start: int
    end: int
    src: str
    code: str

    def is_marked(self, marker: str) -> bool:
        return marker in self.src if self.src else marker in self.code.lower()


def find_scripts(page: str) -> Iterator[Script]:
    """Yield the script elements in an HTML page."""
    pos = 0
    while (start := page.find("<", pos)) >= 0:
        is_end_tag = page.startswith("</", start)
        first_char = page[start + 1 + is_end_tag : start + 2 + is_end_tag]
        if page.startswith("<!--", start):
            pos = _find_comment_end(page, start + 4)
        elif first_char.isascii() and first_char.isalpha():
            tag_name, attributes, pos = _parse_tag(page, start + 1 + is_end_tag)
            if is_end_tag or pos > len(page):
                continue
            if tag_name == "plaintext":
                return
            if tag_name in RAW_TEXT_TAGS:
                while pos < len(page) and not _matches_tag_at(
                    page, pos, f"</{tag_name}"
                ):
                    pos += 1
            elif tag_name == "script":
                body_end = _find_script_body_end(page, pos)
                end = min(_parse_tag(page, body_end + 2)[2], len(page))
                yield Script(start, end, attributes.get("src", ""), page[pos:body_end])
                pos = end
        elif is_end_tag or first_char in ("!", "?"):
            pos = page.find(">", start) + 1 or len(page)
        else:
            pos = start + 1


def remove_marked_scripts(page: str, marker: str) -> tuple[int, str]:
    """Return the number of scripts matching ``marker`` and the page with those scripts removed."""
    marked_scripts = [
        script for script in find_scripts(page) if script.is_marked(marker)
    ]
    for script in reversed(marked_scripts):
        page = page[: script.start] + page[script.end :]
    return len(marked_scripts), page


def _matches_tag_at(page: str, pos: int, tag: str) -> bool:
    name_end = pos + len(tag)
    return (
        page[pos:name_end].lower() == tag
        and name_end < len(page)
        and page[name_end] in WHITESPACE + "/>"
    )


def _find_comment_end(page: str, pos: int) -> int:
    for abrupt_closing in (">", "->"):
        if page.startswith(abrupt_closing, pos):
            return pos + len(abrupt_closing)
    end_offsets = [
        page.find(delimiter, pos) + len(delimiter)
        for delimiter in ("-->", "--!>")
        if delimiter in page[pos:]
    ]
    return min(end_offsets, default=len(page))


def _parse_tag(page: str, start: int) -> tuple[str, dict[str, str], int]:
    """Return a tag's name, attributes and end offset. The offset exceeds ``len(page)`` if the tag is truncated."""
    tag_name, attributes, state = "", [], "tag name"
    for pos in range(start, len(page)):
        char = page[pos]
        if state in "\"'":
            if char == state:
                state = "before name"
            else:
                attributes[-1][1] += char
        elif char == ">":
            return tag_name, dict(reversed(attributes)), pos + 1
        elif char in WHITESPACE:
            transitions = {
                "tag name": "before name",
                "name": "after name",
                "value": "before name",
            }
            state = transitions.get(state, state)
        elif state == "before value" and char in "\"'":
            state = char
        elif state in ("before value", "value"):
            state = "value"
            attributes[-1][1] += char
        elif char == "/":
            state = "before name"
        elif state == "tag name":
            tag_name += char.lower()
        elif char == "=" and state != "before name":
            state = "before value"
        elif state == "name":
            attributes[-1][0] += char.lower()
        else:
            state = "name"
            attributes.append([char.lower(), ""])
    return tag_name, {}, len(page) + 1


def _find_script_body_end(page: str, start: int) -> int:
    state = "plain"
    for pos in range(start, len(page)):
        if _matches_tag_at(page, pos, "</script"):
            if state != "double escaped":
                return pos
            state = "escaped"
        elif state == "plain" and page.startswith("<!--", pos):
            state = "escaped"
        elif state == "escaped" and _matches_tag_at(page, pos, "<script"):
            state = "double escaped"
        elif page.startswith("-->", pos):
            state = "plain"
    return len(page)
