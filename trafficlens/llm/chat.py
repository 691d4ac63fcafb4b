"""Chat template formatting with round-trip validation, using only built-in Spark functions.

::

    conversation = begin turn*
    turn         = opening content closing              (roles defined in the template)
                 | opening url-encoded-role "\\n" content closing          (any other role)
    content      = any text without a control string

Each turn is rendered unescaped, parsed back and compared with its input. On a mismatch, it is retried
with more of its text escaped as numeric character references: first the control strings, then every
character that could start a control string or a reference. Ordinary text is therefore left unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    inline,
    length,
    lit,
    octet_length,
    raise_error,
    regexp_extract_all,
    replace,
    sort_array,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    try_url_decode,
    url_encode,
    when,
)

from trafficlens.llm.blocks import named, text_or_empty

# Control strings must start with one of these, which never occur in character references or URL-encoded roles.
CONTROL_START_CHARS = "<[{|"


@dataclass(frozen=True)
class Template:
    """A chat template's control strings: ``begin``, per-role turn delimiters and the ``other`` fallback."""

    begin: str
    roles: Mapping[str, tuple[str, str]]
    other: tuple[str, str]

    def __post_init__(self) -> None:
        if not all(
            control.startswith(tuple(CONTROL_START_CHARS)) for control in self._controls
        ):
            raise ValueError(
                f"Every control string must start with one of {CONTROL_START_CHARS}"
            )
        openings = [opening for opening, _ in self._frames]
        if any(
            sum(other.startswith(opening) for other in openings) > 1
            for opening in openings
        ):
            raise ValueError("No turn's opening may be the start of another's")

    @property
    def _frames(self) -> list[tuple[str, str]]:
        return [*self.roles.values(), self.other]

    @property
    def _controls(self) -> list[str]:
        return sorted(
            {
                self.begin,
                *(control for delimiters in self._frames for control in delimiters),
            }
        )

    @property
    def _escapable(self) -> list[str]:
        return ["&", *sorted({control[0] for control in self._controls})]

    def frame(self, role: Column) -> tuple[Column, Column]:
        """Return the opening and closing delimiters for a turn with the given role."""
        opening = concat(lit(self.other[0]), url_encode(role), lit("\n"))
        closing = lit(self.other[1])
        for name, (role_opening, role_closing) in self.roles.items():
            opening = when(role == name, role_opening).otherwise(opening)
            closing = when(role == name, role_closing).otherwise(closing)
        return opening, closing

    def escapes(self, text: Column) -> list[Column]:
        """Return the text at each escape level: unescaped, control strings escaped and fully escaped."""
        controls_escaped = fully_escaped = text
        for control in self._controls:
            controls_escaped = replace(
                controls_escaped,
                lit(control),
                lit(_to_char_reference(control[0]) + control[1:]),
            )
        for character in self._escapable:
            fully_escaped = replace(
                fully_escaped, lit(character), lit(_to_char_reference(character))
            )
        return [text, controls_escaped, fully_escaped]

    def unescape(self, content: Column) -> Column:
        """Decode a turn's escaped content back to the original text."""
        for character in reversed(self._escapable):
            content = replace(
                content, lit(_to_char_reference(character)), lit(character)
            )
        return content

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into ``(role, text)`` turns, or null if it is malformed."""
        start_chars = _pattern("".join(self._escapable[1:]))
        content_pattern = f"(?:[^{start_chars}]++|(?!{'|'.join(map(_pattern, self._controls))})[{start_chars}])*+"
        turn_pattern = "|".join(
            _pattern(opening) + content_pattern + _pattern(closing)
            for opening, closing in self._frames
        )

        def parse_turns(turns: Column) -> Column:
            is_full_match = concat(lit(self.begin), array_join(turns, "")) == formatted
            return when(is_full_match, transform(turns, self._read_turn))

        return transform(
            array(regexp_extract_all(formatted, lit(turn_pattern), 0)), parse_turns
        )[0]

    def _read_turn(self, turn: Column) -> Column:
        def strip_delimiters(opening: str, closing: str) -> Column:
            return substring(
                turn, len(opening) + 1, length(turn) - len(opening) - len(closing)
            )

        header = substring_index(strip_delimiters(*self.other), "\n", 1)
        role = try_url_decode(header)
        content = substr(strip_delimiters(*self.other), length(header) + 2)
        for name, (opening, closing) in self.roles.items():
            role = when(turn.startswith(opening), name).otherwise(role)
            content = when(
                turn.startswith(opening), strip_delimiters(opening, closing)
            ).otherwise(content)
        return struct(role.alias("role"), self.unescape(content).alias("text"))


INSTRUCT_TEMPLATE = Template(
    begin="<s>",
    roles={
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    },
    other=("[TURN]", "[/TURN]"),
)


def format_turns(
    turns: DataFrame, template: Template = INSTRUCT_TEMPLATE, id_column: str = "conv_id"
) -> DataFrame:
    """Render and validate each ``(id, turn, role, text)`` row independently, without a shuffle.

    Adds ``opening``, ``content``, ``closing`` and ``escape_level``, the lowest level (0-based) at which
    the turn round-trips. A null role or text is treated as an empty string. Other columns are ignored.
    """
    role, text = col("role"), col("text")
    normalized_df = turns.select(
        named(id_column),
        "turn",
        *(text_or_empty(name).alias(name) for name in ("role", "text")),
    )
    opening, closing = template.frame(role)
    delimited_df = normalized_df.withColumns({"opening": opening, "closing": closing})

    def try_round_trip(level: int, content: Column) -> Column:
        parsed = template.parse(
            concat(lit(template.begin), "opening", content, "closing")
        )
        candidate = struct(content.alias("content"), lit(level).alias("escape_level"))
        return when(parsed == array(struct(role, text)), candidate)

    attempts = (
        try_round_trip(level, content)
        for level, content in enumerate(template.escapes(text))
    )
    parse_error = raise_error("The template cannot be parsed back")
    return delimited_df.select("*", inline(array(coalesce(*attempts, parse_error))))


def format_conversations(
    turns: DataFrame,
    template: Template = INSTRUCT_TEMPLATE,
    id_column: str = "conv_id",
    loss_role: str = "assistant",
) -> DataFrame:
    """Return the ``formatted`` text, ``loss_mask`` and ``escaped_turns`` count for each conversation.

    The mask has one span for the content of each ``loss_role`` turn, given as a 0-based ``start`` and
    ``length`` in code points, and as ``byte_start`` and ``byte_length`` in UTF-8. Turns are ordered by
    ``turn`` (nulls last), then by role and text. Duplicate rows are kept as separate turns, and rows with
    a null id form one conversation. Each formatted conversation must fit in a single column value; for
    longer transcripts, write the output of :func:`format_turns` instead.
    """
    sort_keys = [col("turn").asc_nulls_last(), "role", "text"]
    cumulative_window = (
        Window.partitionBy(named(id_column))
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rendered = concat("opening", "content", "closing")
    span_fields = []
    for prefix, length_fn in (("", length), ("byte_", octet_length)):
        content_end = (
            length_fn(lit(template.begin))
            + F.sum(length_fn(rendered)).over(cumulative_window)
            - length_fn("closing")
        )
        span_fields += [
            (content_end - length_fn("content")).alias(f"{prefix}start"),
            length_fn("content").alias(f"{prefix}length"),
        ]

    spans_df = format_turns(turns, template, id_column).select(
        named(id_column),
        "role",
        "escape_level",
        rendered.alias("rendered"),
        struct(*span_fields).alias("span"),
    )
    sorted_turns = sort_array(collect_list(struct("span.start", "rendered")))[
        "rendered"
    ]
    return spans_df.groupBy(named(id_column)).agg(
        concat(lit(template.begin), array_join(sorted_turns, "")).alias("formatted"),
        sort_array(collect_list(when(col("role") == loss_role, col("span")))).alias(
            "loss_mask"
        ),
        count_if(col("escape_level") > 0).alias("escaped_turns"),
    )


def extract_loss_mask_texts(template: Template = INSTRUCT_TEMPLATE) -> Column:
    """Extract the unescaped text of each ``loss_mask`` span from ``formatted``."""

    def extract_spans(formatted_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            content = substring(
                formatted_bytes, span["byte_start"].cast("int") + 1, span["byte_length"]
            )
            return template.unescape(content.cast("string"))

        return transform("loss_mask", extract_span)

    return transform(array(col("formatted").cast("binary")), extract_spans)[0]


def _to_char_reference(character: str) -> str:
    return f"&#{ord(character)};"


def _pattern(literal: str) -> str:
    return "".join(f"\\x{{{ord(character):x}}}" for character in literal)
