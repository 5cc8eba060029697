"""Render conversations as training text that is guaranteed to parse back into the original turns.

Each turn is first rendered unescaped, parsed and compared with its source. If the round trip fails, the next escape
level is tried. Ordinary text is therefore left unchanged, and content cannot inject or terminate a turn.
"""

import re
from dataclasses import dataclass
from enum import IntEnum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.llm.columns import null_to_empty, span


class EscapeLevel(IntEnum):
    """Escape levels for a turn's content, in the order they are tried."""

    NOTHING = 0
    MARKERS = 1
    MARKER_INITIALS = 2


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template with the grammar ``(opening role separator text closing line-feed)*``.

    Within content, ``escape`` followed by a digit encodes ``escape`` itself (0) or the first character of a marker.
    """

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"
    escape: str = "\\"

    def __post_init__(self) -> None:
        marker_chars = "".join(self._markers)
        has_conflict = self.escape in marker_chars or re.search(
            r"\d", marker_chars + self.escape
        )
        if len(self.escape) != 1 or not all(self._markers) or has_conflict:
            raise ValueError(
                "Markers must not be empty or hold digits, and the escape is one character of its own."
            )

    @property
    def _markers(self) -> tuple[str, str, str]:
        return self.opening, self.closing, self.separator

    @property
    def _codes(self) -> dict[str, str]:
        characters = dict.fromkeys(
            [self.escape, *(marker[0] for marker in self._markers)]
        )
        return {
            character: f"{self.escape}{digit}"
            for digit, character in enumerate(characters)
        }

    def escaped(self, turn: Column, level: EscapeLevel) -> Column:
        """Escape a turn's role and text. Parsing splits on the first separator, so the text may contain others."""

        def escape_field(content: Column, markers: tuple[str, ...]) -> Column:
            if level is not EscapeLevel.NOTHING:
                for marker in (self.escape, *markers):
                    target = marker if level is EscapeLevel.MARKERS else marker[0]
                    content = F.replace(
                        content,
                        F.lit(target),
                        F.lit(self._codes[marker[0]] + target[1:]),
                    )
            return content

        return _turn_struct(
            escape_field(turn.role, self._markers),
            escape_field(turn.text, (self.opening, self.closing)),
        )

    def unescaped(self, content: Column) -> Column:
        for character, code in reversed(self._codes.items()):
            content = F.replace(content, F.lit(code), F.lit(character))
        return content

    def head(self, turn: Column) -> Column:
        return F.concat(F.lit(self.opening), turn.role, F.lit(self.separator))

    def render(self, turn: Column) -> Column:
        return F.concat(self.head(turn), turn.text, F.lit(self.closing + "\n"))

    def parse(self, rendered: Column) -> Column:
        """Parse rendered text into an array of ``(role, text)`` structs."""

        def parse_turn(segment: Column) -> Column:
            body = F.substring_index(segment, self.closing, 1)
            role = F.substring_index(body, self.separator, 1)
            text = F.substr(body, F.length(role) + len(self.separator) + 1)
            return _turn_struct(self.unescaped(role), self.unescaped(text))

        return F.transform(
            F.filter(F.split(rendered, re.escape(self.opening)), lambda _, i: i > 0),
            parse_turn,
        )

    def masked_text(self, rendered: Column, spans: Column) -> Column:
        """Return the unescaped text covered by the loss mask ``spans``."""
        parts = F.transform(
            spans,
            lambda s: self.unescaped(F.substr(rendered, s.start + 1, s.end - s.start)),
        )
        return F.array_join(parts, "")


DEFAULT_TEMPLATE = ChatTemplate()


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    loss_role: str = "assistant",
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training text with a loss mask.

    Returns ``conv_id``, ``part``, the rendered ``text``, its ``loss_spans`` in code points and the number of escaped
    turns, ``n_escaped``. Each part covers ``turns_per_part`` turn numbers, so very long conversations are distributed
    across tasks; concatenating the parts in order gives the full conversation. The job fails if a part does not
    round-trip, which can only happen when the template's own markers overlap.

    Null roles and texts are treated as empty strings. Rows are ordered by turn (nulls last), then by role and text;
    duplicate rows become repeated turns. Null ids form one conversation, other columns are ignored, and empty input
    produces empty output.
    """
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    df = turns_df.select(
        "conv_id",
        F.floor(turn_number / turns_per_part).alias("part"),
        turn_number.alias("number"),
        _turn_struct(null_to_empty("role"), null_to_empty("text")).alias("source"),
    )
    source, safe = F.col("source"), F.col("safe")
    candidates = [template.escaped(source, level) for level in EscapeLevel]
    validated = [
        F.when(template.parse(template.render(turn)) == F.array(source), turn)
        for turn in candidates[:-1]
    ]
    df = df.withColumn("safe", F.coalesce(*validated, candidates[-1]))

    turn_window = Window.partitionBy("conv_id", "part").orderBy("number", "source")
    offset = F.sum(F.length(template.render(safe))).over(
        turn_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    df = df.withColumn(
        "start", F.coalesce(offset, F.lit(0)) + F.length(template.head(safe))
    )
    loss_span = F.when(
        source.role == loss_role,
        span(F.col("start"), F.col("start") + F.length(safe.text)),
    )
    parts_df = df.groupBy("conv_id", "part").agg(
        F.sort_array(
            F.collect_list(
                F.struct("start", "source", template.render(safe).alias("text"))
            )
        ).alias("turns"),
        F.sort_array(F.collect_list(loss_span)).alias("loss_spans"),
        F.count_if(safe != source).alias("n_escaped"),
    )
    text = F.array_join("turns.text", "")
    error_message = F.format_string(
        "Conversation %s does not parse back under this template.", "conv_id"
    )
    verified_text = F.when(
        template.parse(text) == F.col("turns.source"), text
    ).otherwise(F.raise_error(error_message))
    return parts_df.select(
        "conv_id", "part", verified_text.alias("text"), "loss_spans", "n_escaped"
    )


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))
