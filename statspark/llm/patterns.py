"""Personal data with a fixed written form: e-mail and IP addresses, card and phone numbers.

Matches of a kind are the leftmost ones that do not overlap.  Those that fail
their check (Luhn sum, number range) are dropped without a second try.  Each
search is linear in the text, also on endless runs of one character.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match that starts inside a number would also start at its front.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")


def luhn(digits: str) -> bool:
    """Whether the check sum of a card number holds."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """The local part is found backwards from each @, so long words without one cost nothing."""
    done = 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < m.start():
            yield start, m.end()
            done = m.end()


def only_digits(text: str) -> str:
    return "".join(DIGIT.findall(text))


def find(text: str) -> list[tuple[str, int, int]]:
    """All matches as ``(kind, start, end)`` in code points, by kind and start."""
    found = [("email", a, b) for a, b in emails(text)] if "@" in text else []
    if DIGIT.search(text):
        found += [("ip", *m.span()) for m in IP.finditer(text) if max(map(int_part, m[0].split("."))) <= 255]
        for m in CARD.finditer(text):
            digits = only_digits(m[0]) if m.end() - m.start() >= 16 else ""
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(only_digits(m[0])) <= 15]
    return found


def int_part(part: str) -> int:
    """Value of one part of an address; one with more than three digits after leading zeros is too large."""
    part = part.lstrip("0")
    return int(part or 0) if len(part) <= 3 else 1000
