"""A SentencePiece normalization map, such as NFKC, implemented as a deterministic transducer over UTF-8 bytes.

A model file stores the map as the trie size, the trie, and the null-terminated replacement strings. The trie is a
double array (Aoe 1989): the transition from a state on a byte is the unit at index ``state ^ byte``, provided that
the unit's label equals that byte.
"""

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

# Bit fields of a trie unit. A unit with its top bit set stores a replacement offset instead of a transition.
_LABEL = 0x8000_00FF
_ACCEPTS = 0x100
_FAR = 0x200
_PLACE = 0x7FFF_FFFF
_OFFSET_SHIFT, _FAR_SHIFT = 10, 8
_NEVER_MATCH_PATTERN = "(?!)"


def longest_match_pattern(strings: Iterable[str]) -> str:
    """Build a regex that matches any of the strings, longest first. It never matches if there are no strings."""
    return (
        "|".join(map(re.escape, sorted(strings, key=len, reverse=True)))
        or _NEVER_MATCH_PATTERN
    )


class CharacterMap:
    """Normalizes text left to right using the longest matching rule. ``protected`` strings are left unchanged."""

    def __init__(self, serialized_map: bytes, protected: Iterable[str] = ()) -> None:
        trie_size = int.from_bytes(serialized_map[:4], "little")
        units = np.frombuffer(serialized_map, "<u4", trie_size // 4, offset=4).astype(
            np.int64
        )
        offsets = units >> _OFFSET_SHIFT << np.where(units & _FAR, _FAR_SHIFT, 0)
        self.units = units.tolist()
        self.targets = (np.arange(len(units)) ^ offsets).tolist()
        self.root = self.targets[0]
        self.replacements = serialized_map[4 + trie_size :]
        self.next_place = re.compile(
            f"({longest_match_pattern(protected)})|{self._rule_beginnings()}".encode()
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Normalize each text. The array must not contain nulls."""
        return pa.array(
            [self._rewritten(text.encode()) for text in texts.to_pylist()],
            pa.large_string(),
        )

    def _rewritten(self, text: bytes) -> bytearray:
        output, position = bytearray(), 0
        while match := self.next_place.search(text, position):
            replacement, end = (
                (match[1], match.end())
                if match[1]
                else self._longest_rule(text, match.start())
            )
            output += text[position : match.start()] + replacement
            position = end
        return output + text[position:]

    def _longest_rule(self, text: bytes, start: int) -> tuple[bytes, int]:
        """Return the replacement and end offset of the longest rule at ``start``. If none matches, copy one byte."""
        state = self.root
        replacement = text[start : start + 1]
        end = start + 1
        for position in range(start, len(text)):
            transition = state ^ text[position]
            if self.units[transition] & _LABEL != text[position]:
                break
            state = self.targets[transition]
            if self.units[transition] & _ACCEPTS:
                offset = self.units[state] & _PLACE
                replacement = self.replacements[
                    offset : self.replacements.index(0, offset)
                ]
                end = position + 1
        return replacement, end

    def _rule_beginnings(self) -> str:
        """Build a regex for the first two bytes of any rule, so that text between matches can be copied in bulk."""

        def get_transitions(state: int) -> dict[int, int]:
            return {
                byte: state ^ byte
                for byte in range(1, 256)
                if self.units[state ^ byte] & _LABEL == byte
            }

        def build_char_class(values: Iterable[int]) -> str:
            escaped = "".join(rf"\x{value:02x}" for value in values)
            return f"[{escaped}]" if escaped else _NEVER_MATCH_PATTERN

        root_transitions = get_transitions(self.root)
        single_byte_rules = [
            byte
            for byte, transition in root_transitions.items()
            if self.units[transition] & _ACCEPTS
        ]
        second_bytes = {
            byte
            for transition in root_transitions.values()
            for byte in get_transitions(self.targets[transition])
        }
        return f"{build_char_class(single_byte_rules)}|{build_char_class(root_transitions)}{build_char_class(second_bytes)}"
