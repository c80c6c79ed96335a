"""Finds personal data: patterns propose spans, checksums confirm them, context scores them.

Every kind has a pattern. Card numbers must pass Luhn's check, IBANs the mod-97
check, IP addresses a range check. A span's score starts from how telling its
form is and rises with each related word nearby. Spans whose form alone is
conclusive are always reported; the weaker kinds (phone numbers without a
country code, long account numbers) only if context lifts them over the
threshold. Null texts hold no spans. Offsets count code points.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: In the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "local_phone", "account")
THRESHOLD = 0.5

#: Characters looked at on both sides of a span for related words.
CONTEXT = 40

_SPAN_TYPE = "array<struct<kind:string,start:int,end:int,score:double>>"
_ARROW_SPAN = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

# Score of the bare form, and words that raise it by 0.3 each.
_FORM_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "local_phone": 0.3, "account": 0.3}
_CONTEXT_WORDS = {
    "email": ("mail", "contact", "write"),
    "ip": ("ip", "address", "host", "server"),
    "card": ("card", "visa", "credit", "payment"),
    "phone": ("phone", "tel", "call", "mobile", "fax"),
    "iban": ("iban", "bank", "account", "transfer"),
    "local_phone": ("phone", "tel", "call", "mobile", "fax"),
    "account": ("account", "passport", "ssn", "iban"),
}
_CONTEXT = {kind: re.compile(r"\b(" + "|".join(words) + r")\b", re.I) for kind, words in _CONTEXT_WORDS.items()}

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Stretches that can hold a numeric span: no such span leaves its stretch.
_NUMERIC = re.compile(r"[0-9+][0-9+(). -]{5,}")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL_PHONE = re.compile(r"\(?[0-9]{3,5}\)?(?:[ -][0-9]{2,4}){2,4}(?![0-9])")
_ACCOUNT = re.compile(r"[0-9]{8,12}")
_IBAN_START = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?= ?[A-Z0-9])")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")


def luhn(digits: str) -> bool:
    """Whether a digit string passes the check of payment card numbers."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def mod97(iban: str) -> bool:
    """Whether an IBAN (without spaces) has valid check digits."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Looks back from each ``@domain`` for the longest local part, so long words cost one pass."""
    free = 0
    for found in _DOMAIN.finditer(text):
        start = found.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < found.start():
            yield start, found.end()
            free = found.end()


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Valid IBANs. A capitalised word that follows one is given back."""
    free = 0
    for start in _IBAN_START.finditer(text):
        if start.start() < free or not (found := _IBAN.match(text, start.start())):
            continue
        part = found.group()
        while len(code := part.replace(" ", "")) >= 15:
            if len(code) <= 34 and mod97(code):
                free = start.start() + len(part)
                yield start.start(), free
                break
            part = part.rpartition(" ")[0]


def _apart(matches: Iterator[re.Match], taken: list[tuple[str, int, int]]) -> list[re.Match]:
    """The matches, in order, that overlap no span in ``taken``."""
    spans = sorted((start, end) for _, start, end in taken)
    apart, i, reach = [], 0, 0  # the furthest end of all spans that start before the match ends
    for m in matches:
        while i < len(spans) and spans[i][0] < m.end():
            reach, i = max(reach, spans[i][1]), i + 1
        if reach <= m.start():
            apart.append(m)
    return apart


def _digits(part: str) -> str:
    return "".join(c for c in part if "0" <= c <= "9")


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    if "@" in text:
        for start, end in _emails(text):
            yield "email", start, end
    for stretch in _NUMERIC.finditer(text):
        part, base = stretch.group(), stretch.start()
        taken = []
        if part.count(".") > 2:
            for m in _IP.finditer(part):
                if all(len(n.lstrip("0")) <= 3 and int(n.lstrip("0") or 0) <= 255 for n in m.group().split(".")):
                    taken.append(("ip", m.start(), m.end()))
        for m in _CARD.finditer(part):
            if m.end() - m.start() >= 13 and 13 <= len(number := _digits(m.group())) <= 19 and luhn(number):
                taken.append(("card", m.start(), m.end()))
        if "+" in part:
            for m in _PHONE.finditer(part):
                if 9 <= len(_digits(m.group())) <= 15:
                    taken.append(("phone", m.start(), m.end()))
        for kind, pattern in (("local_phone", _LOCAL_PHONE), ("account", _ACCOUNT)):
            taken += [(kind, m.start(), m.end()) for m in _apart(pattern.finditer(part), taken)]
        for kind, start, end in taken:
            yield kind, base + start, base + end
    for start, end in _ibans(text):
        yield "iban", start, end


def _spans(text: str) -> list[dict]:
    found = []
    for kind, start, end in _proposed(text):
        near = text[max(0, start - CONTEXT) : start] + " " + text[end : end + CONTEXT]
        score = min(1.0, _FORM_SCORE[kind] + 0.3 * len({w.lower() for w in _CONTEXT[kind].findall(near)}))
        if score >= THRESHOLD:
            found.append({"kind": kind, "start": start, "end": end, "score": round(score, 2)})
    return sorted(found, key=lambda s: (KINDS.index(s["kind"]), s["start"]))


def personal_data(text: Column) -> Column:
    """The spans of personal data in each whole text: kind, start, end (exclusive) and score.

    Ordered by kind, then start. Spans of one kind do not overlap.
    """

    @F.arrow_udf(_SPAN_TYPE)
    def find(texts: pa.Array) -> pa.Array:
        # Without a digit or an @, no pattern can match.
        likely = pc.fill_null(pc.match_substring_regex(texts, "[0-9@]"), False)
        return pa.array([_spans(t.as_py()) if some.as_py() else [] for t, some in zip(texts, likely)], _ARROW_SPAN)

    return find(text)
