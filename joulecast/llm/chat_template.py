"""A chat template that delimits turns and reversibly escapes its control strings."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_char_reference(character: str) -> str:
    return f"&#{ord(character)};"


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``turn_start``, the role, ``role_end``, the text and ``turn_end``.

    If a role or text contains one of these delimiters or a ``reserved`` string, the first
    character of the match is replaced with a numeric character reference, as in ``&#60;/s>``.
    This prevents message text from injecting turns. Text that already looks like a reference has
    its ampersand escaped; everything else is unchanged.
    """

    turn_start: str = "<|"
    role_end: str = "|>\n"
    turn_end: str = "</s>\n"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        if any(
            not control or control[0] in "&#;0123456789" for control in self.controls
        ):
            raise ValueError(
                "A control string must not be blank or begin with &, #, ; or a digit."
            )

    @property
    def controls(self) -> list[str]:
        """The control strings, which appear in formatted text only where the template adds them."""
        markers = (self.turn_start, self.role_end, self.turn_end, *self.reserved)
        return [marker.strip() for marker in markers]

    def _initials(self) -> list[str]:
        return sorted({control[0] for control in self.controls})

    def escape(self, text: Column) -> Column:
        """Escape every control string in ``text``."""
        text = F.regexp_replace(text, r"&(?=#\d+;)", _to_char_reference("&"))
        for first_char in self._initials():
            suffixes = [
                re.escape(control[1:])
                for control in self.controls
                if control[0] == first_char
            ]
            pattern = f"{re.escape(first_char)}(?={'|'.join(suffixes)})"
            text = F.regexp_replace(text, pattern, _to_char_reference(first_char))
        return text

    def unescape(self, text: Column) -> Column:
        """Restore text that was escaped by ``escape``."""
        for character in [*self._initials(), "&"]:
            text = F.replace(
                text, F.lit(_to_char_reference(character)), F.lit(character)
            )
        return text

    def header(self, role: Column) -> Column:
        """Build the role header that precedes a turn's text."""
        return F.concat(F.lit(self.turn_start), self.escape(role), F.lit(self.role_end))

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of (``role``, ``text``) structs."""

        def parse_turn(parts: Column) -> Column:
            role = F.substr(parts[0], F.lit(len(self.turn_start) + 1))
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(parts[1]).alias("text")
            )

        raw_turns = F.array_remove(F.split(formatted, re.escape(self.turn_end)), "")
        turn_parts = F.transform(
            raw_turns, lambda turn: F.split(turn, re.escape(self.role_end), 2)
        )
        return F.transform(turn_parts, parse_turn)
