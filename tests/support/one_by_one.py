"""Reference implementation that processes requests sequentially to verify the bulk workflows."""

from itertools import count


def parse_integer(text: str | None) -> int | None:
    stripped = (text or "").strip()
    digits = stripped[1:] if stripped.startswith(("+", "-")) else stripped
    return (
        int(stripped)
        if digits.isascii() and digits.isdigit() and len(digits) <= 15
        else None
    )
