"""Spans of the four plain kinds against their patterns, searched and checked one by one."""

from __future__ import annotations

import random
import re

from stocktrail.llm.personal_data import find_spans


def luhn(digits: str) -> bool:
    doubled = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def digits_of(found: str) -> str:
    return re.sub("[^0-9]", "", found)


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits_of(m)) <= 19 and luhn(digits_of(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits_of(m)) <= 15),
}


def test_plain_kinds_equal_their_patterns():
    # Made-up scraps, put together at random so that kinds touch, overlap and break off.
    scraps = ["a.b", "@", "x-y", ".", "..", "10", "255", "256", "0007", " ", "-", "+", "(", ")", "4111 1111 1111 1111",
              "5500-0000-0000-0004", "+44 20 7946 0958", "é", "٣", "\n", "me@site.org", "192.168.0.1", "%", "_", "1"]
    rng = random.Random(11)
    seen = set()
    for _ in range(20_000):
        text = "".join(rng.choices(scraps, k=rng.randint(0, 12)))
        want = [(kind, *m.span()) for kind, (pattern, valid) in PLAIN.items()
                for m in re.finditer(pattern, text) if valid(m[0])]
        assert [s for s in find_spans(text) if s[0] in PLAIN] == want, text
        seen.update(kind for kind, *_ in want)
    assert seen == set(PLAIN)
