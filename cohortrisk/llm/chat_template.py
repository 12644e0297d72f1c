"""A chat template as a grammar, with a renderer and a parser made of built-in functions.

    conversation := [begin] turn*
    turn         := opening [role "\\n"] content closing gap

The markers are *control strings*, and content never holds one. Where a text does, the string's
first character is written as a numeric reference, so that ``</s>`` becomes ``&#60;/s>``.
"""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from enum import IntEnum
from functools import cached_property
from itertools import permutations
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

_ROLE_END = "\n"


class EscapeLevel(IntEnum):
    """How much of a turn is escaped. Each level includes those before it; the last is safe."""

    NOTHING = 0
    CONTROL_STRINGS = 1
    LOOKALIKE_REFERENCES = 2
    ALL_FIRST_CHARACTERS = 3


class Markers(NamedTuple):
    opening: str
    closing: str


def bind_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out only once however often it is used."""
    return F.transform(F.array(value), lambda known: use(known))[0]


def _char_reference(character: str) -> str:
    return f"&#{ord(character)};"


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _null_if_incomplete(turns: Column) -> Column:
    return F.when(F.forall(turns, lambda turn: turn.isNotNull()), turns)


@dataclass(frozen=True)
class ChatTemplate:
    """The markers of the ``roles`` that have their own, and the ``named`` ones for any other role.

    ``reserved`` lists further strings that no text may show, such as a tokenizer's special tokens.
    """

    named: Markers
    roles: Mapping[str, Markers] = field(default_factory=dict)
    begin: str = ""
    gap: str = ""
    reserved: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        pairs = [self.named, *self.roles.values()]
        if len(set(pairs)) < len(pairs) or not all(map(all, pairs)):
            raise ValueError(
                "Every role needs a pair of markers of its own, neither of them empty"
            )
        if any(one in other for one, other in permutations(self.control_strings, 2)):
            raise ValueError("No control string may contain another")
        if set(self._first_characters) & set(f"&#0123456789;{_ROLE_END}{self.gap}"):
            raise ValueError(
                "No control string may start like a part of a reference or of the gap"
            )

    @cached_property
    def control_strings(self) -> list[str]:
        markers = (
            marker for pair in (self.named, *self.roles.values()) for marker in pair
        )
        return sorted({self.begin, *markers, *self.reserved} - {""})

    @cached_property
    def _first_characters(self) -> list[str]:
        return sorted({control[0] for control in self.control_strings})

    @cached_property
    def _escapable(self) -> list[str]:
        """The characters that references stand for. The ampersand has to be restored last."""
        return [*self._first_characters, _ROLE_END, "&"]

    @cached_property
    def _any_control(self) -> str:
        likely = f"(?=[{''.join(map(re.escape, self._first_characters))}])"
        return f"{likely}(?:{'|'.join(map(re.escape, self.control_strings))})"

    def escape(self, text: Column, level: Column) -> Column:
        """A text with what its level of ``Escaping`` covers turned into references."""

        def hidden(text: Column, where: str) -> Column:
            for character in self._first_characters:
                text = F.regexp_replace(
                    text, where + re.escape(character), _char_reference(character)
                )
            return text

        references = "|".join(map(_char_reference, self._escapable))
        unambiguous = F.regexp_replace(text, f"(?={references})&", _char_reference("&"))
        at_control = f"(?={self._any_control})"
        return (
            F.when(level == EscapeLevel.NOTHING, text)
            .when(level == EscapeLevel.CONTROL_STRINGS, hidden(text, at_control))
            .when(
                level == EscapeLevel.LOOKALIKE_REFERENCES,
                hidden(unambiguous, at_control),
            )
            .otherwise(hidden(unambiguous, ""))
        )

    def unescape(self, content: Column) -> Column:
        """The text that some content stands for."""
        for character in self._escapable:
            content = F.replace(
                content, F.lit(_char_reference(character)), F.lit(character)
            )
        return content

    def render(self, turn: Column, level: Column) -> Column:
        """A turn's ``role`` and ``text`` as ``content`` with markup ``before`` and ``after``."""
        name = self.escape(turn["role"], level)
        on_one_line = F.replace(
            name, F.lit(_ROLE_END), F.lit(_char_reference(_ROLE_END))
        )
        before = F.concat(F.lit(self.named.opening), on_one_line, F.lit(_ROLE_END))
        after = F.lit(self.named.closing + self.gap)
        for role, markers in self.roles.items():
            before = F.when(turn["role"] == role, markers.opening).otherwise(before)
            after = F.when(turn["role"] == role, markers.closing + self.gap).otherwise(
                after
            )
        content = self.escape(turn["text"], level)
        return F.struct(
            before.alias("before"), content.alias("content"), after.alias("after")
        )

    def parse(self, text: Column) -> Column:
        """The ``role`` and ``text`` of each turn of a rendered text; null if it is ungrammatical.

        One scan from the left cuts the text into control strings and the runs between them. Every
        two control strings are then a turn, so the parser never has a choice to make.
        """
        rest = F.substr(
            text, text.startswith(self.begin).cast("int") * len(self.begin) + 1
        )
        tokens = F.struct(
            F.regexp_extract_all(rest, F.lit(self._any_control), 0).alias("marks"),
            F.split(rest, self._any_control).alias("runs"),
        )
        return bind_once(bind_once(tokens, self._turns), _null_if_incomplete)

    def _turns(self, tokens: Column) -> Column:
        marks, runs = tokens["marks"], tokens["runs"]

        def turn(opening: Column, number: Column) -> Column:
            closing = F.get(marks, 2 * number + 1)
            body = F.get(runs, 2 * number + 1)

            def between(markers: Markers) -> Column:
                return (opening == markers.opening) & (closing == markers.closing)

            name = self.unescape(F.substring_index(body, _ROLE_END, 1))
            said = self.unescape(F.substr(body, F.instr(body, _ROLE_END) + 1))
            found = F.when(
                between(self.named) & body.contains(_ROLE_END), _turn_struct(name, said)
            )
            for role, markers in self.roles.items():
                found = found.when(
                    between(markers), _turn_struct(F.lit(role), self.unescape(body))
                )
            return F.when(F.get(runs, 2 * number + 2) == self.gap, found)

        openings = F.filter(marks, lambda _, at: at % 2 == 0)
        return F.when(runs[0] == "", F.transform(openings, turn))


INSTRUCT = ChatTemplate(
    named=Markers("[ROLE]", "[/ROLE]"),
    roles={
        "system": Markers("<<SYS>>", "<</SYS>>"),
        "user": Markers("[INST]", "[/INST]"),
        "assistant": Markers("[ANSWER]", "</s>"),
    },
    begin="<s>",
)
CHATML = ChatTemplate(
    Markers("<|im_start|>", "<|im_end|>"), gap="\n", reserved=("<|endoftext|>",)
)
