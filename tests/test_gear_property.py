"""Gear decoding agrees with a direct Python reading of the rule on generated texts."""

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetlake.functions.gear import decode_gear

SPACES = "\u0020\u00a0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u202f\u205f\u3000"
ASCII_WS = " \t\n\x0b\x0c\r"
DIGITS = r"\d+(?:_\d+)*"
DEC = re.compile(rf"[+-]?(?:{DIGITS}(?:\.(?:{DIGITS})?)?|\.{DIGITS})(?:[eE][+-]?{DIGITS})?", re.ASCII)
PREFIXED = re.compile(r"0(?:[xX][0-9a-fA-F]+(?:_[0-9a-fA-F]+)*|[bB][01]+(?:_[01]+)*)", re.ASCII)


def expected(text):
    if text is None:
        return None
    word = text.strip(SPACES).lower()
    if word == "reverse":
        return -1
    if word == "neutral":
        return 0
    number = text.strip(ASCII_WS)
    if DEC.fullmatch(number):
        try:
            value = Decimal(number.replace("_", ""))
            if abs(value.adjusted()) > 60:
                return None if value.adjusted() > 0 else 0
            value = int(value.quantize(Decimal(1), rounding=ROUND_HALF_UP))
        except InvalidOperation:
            return None
        return value if -(2**31) <= value < 2**31 else None
    if PREFIXED.fullmatch(number):
        value = int(number, 0)
        return value if value < 2**31 else None
    return None


ALPHABET = "0123456789+-.eExXbB aAfF\t _\u00a0"
texts = st.one_of(
    st.text(alphabet=ALPHABET, max_size=12),
    st.sampled_from(["reverse", " NEUTRAL ", "Reverse\u3000", "PARK", "2147483647", "2147483648", "-2147483648",
                     "-2147483649", "0x7FFFFFFF", "0x80000000", "1e9", "3e9", "-0.5", "0.5", "1e-5", "00012.50",
                     "0b101", "0B1_1", "0b_1", "-0b1", "0b" + "1" * 31, "0b1" + "0" * 31, "1_000", "1__0", "_1", "1_",
                     "0x1_F", "0x_1F", "1_0.2_5e0_1", "1_.5", "1e_1"]),
)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(texts, min_size=300, max_size=300))
def test_decode_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "g string")
    got = [(r.g, r.d) for r in df.select("g", decode_gear("g").alias("d")).collect()]
    for text, value in got:
        assert value == expected(text), repr(text)
