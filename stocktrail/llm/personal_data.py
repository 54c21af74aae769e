"""Find personal data: patterns propose spans, checksums confirm them, context adjusts the score."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktrail.llm.common import map_texts, named

# Possessive runs keep every pattern linear in the text. The e-mail pattern also matches runs
# without an address (group 1 is then unset), which the search has to step over whole.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN_START = re.compile(r"(?<![A-Za-z0-9])([A-Z]{2})[0-9]{2}(?= ?[A-Z0-9]{4})")
LOCAL_PHONE = re.compile(r"(?<![\w+.,/-])\(?0[0-9][0-9() ./-]{5,14}[0-9](?![\w.,/-]?[0-9])")

# Characters of an account number without spaces, and the countries that have them so long.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_shape(length: int) -> re.Pattern:
    groups, rest = divmod(length - 4, 4)
    tail = f" ?[A-Z0-9]{{{rest}}}" if rest else ""
    return re.compile(rf"[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{groups}}}{tail}(?![A-Za-z0-9])")


IBAN_SHAPES = {code: _iban_shape(n) for n, codes in IBAN_COUNTRIES.items() for code in codes.split()}
# For codes without a known length.
ANY_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = BASE_KINDS + ("iban", "local_phone")

# Words near a number that make it more or less likely to be personal.
FOR = re.compile(r"(?i)\b(?:tel|phone|call|mobile|cell|fax|telefon|telefono|teléfono|téléphone|iban|account|konto|bank)\b")
AGAINST = re.compile(r"(?i)\b(?:isbn|order|invoice|version|serial|part|sku|ref|example)\b")
CONTEXT_CHARS = 40
# What a confirmed pattern is worth before its context, and the least score that is reported.
PRIOR = {"iban": 0.9, "local_phone": 0.4}
THRESHOLD = 0.6


def luhn_valid(digits: str) -> bool:
    """Whether the last digit of a card number fits the others."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def mod97_valid(iban: str) -> bool:
    """Whether an account number leaves 1 when its letters count as 10 to 35."""
    plain = iban.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def account_numbers(text: str) -> Iterator[re.Match]:
    """Valid account numbers, each as long as its country has them, whatever follows.

    The search goes on behind a valid number, and behind the first four characters of any other.
    """
    behind = 0
    for start in IBAN_START.finditer(text):
        if start.start() >= behind:
            found = IBAN_SHAPES.get(start[1], ANY_IBAN).match(text, start.start())
            if found and mod97_valid(found[0]):
                behind = found.end()
                yield found


def context_score(text: str, start: int, end: int, prior: float) -> float:
    """The prior, raised by words that name such data nearby and lowered by others."""
    near = text[max(0, start - CONTEXT_CHARS):start] + " " + text[end:end + CONTEXT_CHARS]
    return prior + 0.3 * bool(FOR.search(near)) - 0.4 * bool(AGAINST.search(near))


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in code points, by kind as in :data:`KINDS`, then by start.

    E-mail addresses, IPv4 addresses, cards (Luhn) and international phone numbers are always
    reported. Account numbers (mod 97) and local phone numbers are added when their score, which
    nearby words adjust, reaches the threshold.
    """
    if not text:
        return []
    spans = []
    if "@" in text:
        spans += [("email", *m.span()) for m in EMAIL.finditer(text) if m[1]]
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn_valid(digits):
                spans.append(("card", *m.span()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
                spans.append(("phone", *m.span()))
    taken = [(s, e) for _, s, e in spans]
    for kind, matches in (("iban", account_numbers(text)), ("local_phone", LOCAL_PHONE.finditer(text))):
        for m in matches:
            if any(s < m.end() and m.start() < e for s, e in taken):
                continue
            if context_score(text, *m.span(), PRIOR[kind]) >= THRESHOLD:
                spans.append((kind, *m.span()))
                taken.append(m.span())
    return spans


def redact(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    """The text with every span replaced by its kind in angle brackets; overlaps merge."""
    if not spans:
        return text
    parts, at = [], 0
    for start, end, kind in sorted((s, e, k) for k, s, e in spans):
        if start >= at:
            parts += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def _joined(spans) -> str:
    return ",".join(f"{k}:{s}:{e}" for k, s, e in spans)


def _start_report():
    def work(texts):
        for text in texts:
            spans = find_spans(text)
            base = [s for s in spans if s[0] in BASE_KINDS]
            counts = [sum(k == kind for k, _, _ in base) for kind in BASE_KINDS]
            yield (*counts, hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(spans))
    return work


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document the number of spans of each kind, a digest of them and the spans themselves.

    A null or empty text has none; repeated rows are judged alike.
    """
    return map_texts(
        docs, "text", ["doc_id"],
        "n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string",
        _start_report)


def redact_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced by its kind; other columns pass."""
    def start():
        return lambda texts: ((redact(t, find_spans(t)),) for t in texts)
    others = [c for c in docs.columns if c != "text"]
    return map_texts(docs, "text", others, "text string", start).select(*map(named, docs.columns))
