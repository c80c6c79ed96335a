import re
import time

from pyspark.sql import functions as F

from tarmac.llm.personal_data import _spans, luhn, mod97, personal_data
from tests.llm.texts import documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


# All addresses, numbers and accounts are made up or published test values.
TEXTS = [
    "Write to jo.e+x@mail.example.com, or a@b@c.org x@y.z.é and @no.one.",
    "@a.b@c.d then 1.2.3.4.5.6.7.8 and 999.1.1.1 1.02.003.255 v10.0.0.1.",
    "Card 4111 1111 1111 1111 or 4111-1111-1111-1112, long 41111111111111111111111.",
    "Call +44 (20) 7946-0958 now +1 2 +1 (555) 010.9999)) +49 30 1234567890123456 5",
    "é日 +34 600-000-000 é 5500 0000 0000 0004-5 192.168.0.1 tel 030 1234 5678",
    "9" * 3000 + "." + "1." * 500 + "@" * 50 + "a." * 800,
]


def test_base_spans_equal_the_plain_patterns():
    for text in TEXTS:
        expected = [
            (kind, m.start(), m.end())
            for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text) if valid(kind, m.group())
        ]
        assert [(s["kind"], s["start"], s["end"]) for s in _spans(text) if s["kind"] in PATTERNS] == expected


def test_checksums_confirm_and_context_decides():
    assert mod97("GB82WEST12345698765432") and not mod97("GB82WEST12345698765431")
    kinds = lambda text: [s["kind"] for s in _spans(text)]
    assert kinds("pay GB82 WEST 1234 5698 7654 32 today") == ["iban"]
    assert kinds("pay GB82 WEST 1234 5698 7654 31 today") == []
    assert kinds("my phone: 030 1234 5678") == ["local_phone"]
    assert kinds("the ratio 030 1234 5678") == []


def test_words_in_capitals_do_not_hide_an_iban():
    found = lambda text: [text[s["start"] : s["end"]] for s in _spans(text) if s["kind"] == "iban"]
    assert found("BE68 5390 0754 7034 EUR") == found("BE68 5390 0754 7034, EUR") == ["BE68 5390 0754 7034"]
    both = ["BE68 5390 0754 7034", "GB82 WEST 1234 5698 7654 32"]
    assert found(" ".join(both)) == both and found("BE68539007547034 NOW PAY IT") == ["BE68539007547034"]


def test_a_megabyte_of_numbers_takes_linear_time():
    for part in ("12345678 ", "4111 1111 1111 1111 account 12345678 ", "AB12 CD34 "):
        start = time.process_time()
        _spans(part * (1_000_000 // len(part)))
        assert time.process_time() - start < 20


def test_odd_rows_have_no_spans(spark):
    docs = documents(spark, [TEXTS[0]]).withColumn("spans", F.lit("clash"))
    assert docs.limit(0).select(personal_data(docs["text"])).count() == 0
    found = docs.select(F.size(personal_data(docs["text"])).alias("n"))
    assert sorted(r["n"] for r in found.collect()) == [0] * 9 + [3]
