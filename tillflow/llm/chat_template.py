"""Chat template control strings, escaping and parsing.

    <s>[SYS]system text[/SYS][INST]user text[IMAGE][/INST][ANSWER]assistant text</s>[ROLE]tool[TURN]text[/TURN]

A control string in message text is escaped by inserting a backslash after its first character, in addition to
any already there. This prevents turn injection, leaves all other text unchanged, and is reversible.
"""

import re

BOS_TOKEN = "<s>"
PLACEHOLDERS = {"image": "[IMAGE]", "audio": "[AUDIO]", "document": "[DOCUMENT]"}

_ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
_ROLE = "[ROLE]"
_TURN = "[TURN]"
_END_OF_TURN = "[/TURN]"

_STRUCTURAL_MARKERS = (
    *(marker for pair in _ROLE_MARKERS.values() for marker in pair),
    _ROLE,
    _TURN,
    _END_OF_TURN,
)
CONTROL_STRINGS = (BOS_TOKEN, *_STRUCTURAL_MARKERS, *PLACEHOLDERS.values())

_ESCAPE_PATTERN = re.compile(
    "|".join(
        rf"{re.escape(token[0])}\\*{re.escape(token[1:])}" for token in CONTROL_STRINGS
    )
)
_CONTROL_PATTERN = re.compile("|".join(map(re.escape, CONTROL_STRINGS)))
_MARKER_PATTERN = re.compile(f"({'|'.join(map(re.escape, _STRUCTURAL_MARKERS))})")
_ROLE_BY_MARKER = {
    start_marker: role for role, (start_marker, _) in _ROLE_MARKERS.items()
}


def escape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(lambda match: match[0].replace("\\", "", 1), text)


def get_role_markers(role: str) -> tuple[str, str]:
    """Return the start and end markers for a turn with the given role."""
    return _ROLE_MARKERS.get(role) or (f"{_ROLE}{escape(role)}{_TURN}", _END_OF_TURN)


def split_on_control_strings(formatted: str) -> list[str]:
    return _CONTROL_PATTERN.split(formatted)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Return a (role, text) pair for each turn. Attachments appear as placeholders."""
    pieces = _MARKER_PATTERN.split(formatted)
    turns = zip(pieces[::2], pieces[1::2], pieces[2::2])
    return [
        (_ROLE_BY_MARKER.get(marker) or unescape(before), unescape(after))
        for before, marker, after in turns
        if marker in _ROLE_BY_MARKER or marker == _TURN
    ]
