"""SQL expressions for rendering and parsing the chat template.

A turn is ``<|im_start|>role\\ntext<|im_end|>\\n``. Text is escaped by inserting a backslash
wherever ``<`` is followed by zero or more backslashes and ``|``. This escapes every special token,
leaves other text unchanged, and is reversed by removing the backslash. Roles are percent-encoded.
"""

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"


def escape(text: str) -> str:
    """Escape anything in ``text`` that could be parsed as a special token."""
    return rf"regexp_replace({text}, r'<(\\*+)\|', r'<\\$1|')"


def unescape(text: str) -> str:
    """Reverse ``escape`` to restore the original text."""
    return rf"regexp_replace({text}, r'<\\(\\*+)\|', r'<$1|')"


def turn_prefix(role: str) -> str:
    """Build the start token and role line that precede a turn's text."""
    return rf"concat('{TURN_START}', url_encode({role}), '\n')"


def turn_suffix() -> str:
    """Build the end token and newline that follow a turn's text."""
    return rf"'{TURN_END}\n'"


def parse_turns(conversation: str) -> str:
    """Parse a formatted conversation into an array of each turn's decoded ``role`` and ``text``."""
    raw_turns = rf"split({conversation}, r'\Q{TURN_END}\E\n')"
    role = rf"substr(substring_index(part, '\n', 1), {len(TURN_START) + 1})"
    text = unescape(r"substr(part, instr(part, '\n') + 1)")
    turn = f"named_struct('role', url_decode({role}), 'text', {text})"
    return f"transform(array_remove({raw_turns}, ''), part -> {turn})"


def extract_masked_texts(conversation: str, spans: str) -> str:
    """Extract the unescaped text of each loss mask span into an array."""
    text = unescape("string(substr(bytes, span.byte_start + 1, span.byte_length))")
    # The outer transform binds the bytes so the cast is evaluated once rather than once per span.
    return f"transform(array(binary({conversation})), bytes -> transform({spans}, span -> {text}))[0]"
