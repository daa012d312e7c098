"""Format-preserving pseudonyms for personal numbers, dates and addresses.

Each value is validated and then permuted among the values of its own format
by a Feistel network under a secret key: a card number becomes another valid
card number of that length, a date another date. Equal values get equal
pseudonyms, so documents stay linked, and whoever has the key can go back.

A Feistel network over pairs (l, r) with l < a and r < b adds a keyed hash of
one half to the other, in turns; that permutes all a * b values, whatever a
and b are, so no value ever leaves its format.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

#: Dates are permuted within blocks of this many days, about 27 years.
DATE_BLOCK = (100, 100)

#: Card numbers as they are printed, unbroken, or grouped in any other way. The three digits that may follow
#: sixteen must not begin an address or another number.
CARD = (
    r"\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{3}(?!\w|\.\d|[ .-]\d{2,4}[ .-]\d{4}))?(?!\w)"
    r"|\d{4}[ -]\d{6}[ -]\d{4,5}(?!\w)|\d{13,19}(?!\w)|\d(?:[ -]?\d){12,18}(?![\w-])"
)

#: Whole IPv6 addresses, and shortened ones that begin like a public, private or local network; a::b is mostly code.
IPV6 = (
    r"(?<!:)(?i:[0-9a-f]{1,4}(?::[0-9a-f]{1,4}){7}"
    r"|(?:[23][0-9a-f]{3}|f[cd][0-9a-f]{2}|fe[89ab][0-9a-f])(?::[0-9a-f]{1,4}){0,6}::(?:[0-9a-f]{1,4}(?::[0-9a-f]{1,4}){0,5})?)(?![\w:])"
)

#: Telephone numbers written in pairs of digits, after a first digit or a zero and one.
PAIRS = r"(?:\+\d{1,3}[ .-]\d|0\d)(?:[ .-]\d{2}){4}(?!\w|[ .-]\d{2}(?!\d))"

NOT_IN_WORD = r"(?<![\w.+-])"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "ip": r"(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)",
    "ipv6": IPV6,
    "iso_date": r"\d{4}-\d{2}-\d{2}(?=[Tt]\d{2}|(?![\w-]))",
    "day_date": r"\d{2}/\d{2}/\d{4}(?![\w/])",
    "year_date": r"\d{4}/\d{2}/\d{2}(?![\w/])",
    "dotted_date": r"\d{2}\.\d{2}\.\d{4}(?!\w|\.\d)",
    "social": r"\d{3}-\d{2}-\d{4}(?![\w-])",
    "card": f"(?:{CARD})",
    "pairs": PAIRS,
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3,4}[ .-]?\d{4}(?![\w-])",
}
DATE_FORMATS = {"iso_date": "yyyy-MM-dd", "day_date": "dd/MM/yyyy", "year_date": "yyyy/MM/dd", "dotted_date": "dd.MM.yyyy"}

#: A date with the month first is permuted among those that can't be read with the day first. A step misses
#: them with a chance of 0.4, so this many always suffice.
MONTH_FIRST = "MM/dd/yyyy"
MOST_STEPS = 200
ANY_VALUE = NOT_IN_WORD + "(?:" + "|".join(PATTERNS.values()) + ")"


def _feistel(left: Column, right: Column, a: Column | int, b: Column | int, key: str, kind: str | Column) -> Column:
    """The pair (left, right), 0 <= left < a and 0 <= right < b, permuted under the key, as a struct (l, r)."""
    a, b = (F.lit(x).cast("long") if isinstance(x, int) else x for x in (a, b))

    def mix(turn: Column, half: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), kind if isinstance(kind, Column) else F.lit(kind), a, b, turn, half), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")

    def turn(pair: Column, number: Column) -> Column:
        even = number % 2 == 0
        return F.struct(
            F.when(even, (pair["l"] + mix(number, pair["r"]) % a) % a).otherwise(pair["l"]).alias("l"),
            F.when(even, pair["r"]).otherwise((pair["r"] + mix(number, pair["l"]) % b) % b).alias("r"),
        )

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def _power_of_ten(digits: Column) -> Column:
    return F.rpad(F.lit("1"), digits + 1, "0").cast("long")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits (2 to 18)."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    left, right = F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest)
    pair = _feistel(left, right, _power_of_ten(half), _power_of_ten(rest), key, kind)
    # An array of one, so that the pair is computed once for both halves.
    return F.transform(F.array(pair), lambda p: F.concat(F.lpad(p["l"], half, "0"), F.lpad(p["r"], rest, "0")))[0]


def _in_format(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order; punctuation stays."""
    chars = F.split(value, "")

    def place(char: Column, index: Column) -> Column:
        before = F.length(_digits(F.substring(value, F.lit(1), index + 1)))
        return F.when(char.rlike("[0-9]"), F.substring(digits, before, F.lit(1))).otherwise(char)

    return F.array_join(F.transform(chars, place), "")


def _card_length(value: Column) -> Column:
    """How many characters of ``value`` are a card number: the most whole groups with a valid check digit, NULL if none."""

    def valid(size: Column) -> Column:
        whole = F.substring(value, size, F.lit(2)).rlike("^[0-9](?:[ -]|$)")
        digits = _digits(F.substring(value, F.lit(1), size))
        return whole & (F.length(digits) >= 13) & F.call_function("luhn_check", digits)

    sizes = F.sequence(F.length(value), F.lit(1), F.lit(-1))
    return F.get(F.filter(sizes, valid), F.lit(0))


def _card(value: Column, key: str) -> Column:
    number = _digits(value)
    body = _permuted_digits(F.substring(number, F.lit(1), F.length(number) - 1), key, "card")
    checks = F.array(*(F.lit(str(digit)) for digit in range(10)))
    whole = F.transform(F.array(body), lambda b: F.concat(b, F.filter(checks, lambda c: F.call_function("luhn_check", F.concat(b, c)))[0]))
    return F.transform(whole, lambda digits: _in_format(value, digits))[0]


def _number(value: Column, key: str, kind: str) -> Column:
    """The number permuted after its country code, if it has one; a number in pairs keeps its zero."""
    code = F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])" + (r"|^0" if kind == "pairs" else ""), 0)
    rest = F.substring(value, F.length(code) + 1, F.length(value))
    permuted = F.transform(F.array(_permuted_digits(_digits(rest), key, kind)), lambda digits: _in_format(rest, digits))
    return F.concat(code, permuted[0])


def _ip(value: Column, key: str) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda octet: octet.cast("long"))
    pair = F.array(_feistel(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], 65536, 65536, key, "ip"))
    halves = F.transform(pair, lambda p: F.array(F.floor(p["l"] / 256), p["l"] % 256, F.floor(p["r"] / 256), p["r"] % 256))
    return F.array_join(F.transform(halves[0], lambda octet: octet.cast("string")), ".")


def _ipv6(value: Column, key: str) -> Column:
    """Another IPv6 address, written in full; NULL if the value has too many groups to be one."""
    parts = F.split(value, "::")
    head, tail = (F.filter(F.split(F.coalesce(F.get(parts, F.lit(i)), F.lit("")), ":"), lambda group: group != "") for i in (0, 1))
    missing = 8 - F.size(head) - F.size(tail)
    groups = F.transform(F.concat(head, F.array_repeat(F.lit("0"), missing), tail), lambda group: F.lpad(group, 4, "0"))
    words = F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: F.conv(F.concat(groups[2 * i], groups[2 * i + 1]), 16, 10).cast("long"))

    def half(left: Column, right: Column, other: Column) -> Column:
        """One half of the address permuted, in a way that depends on the other half."""
        return _feistel(left, right, 2**32, 2**32, key, F.concat_ws(":", F.lit("ipv6"), other["l"], other["r"]))

    def permuted(w: Column) -> Column:
        network = F.struct(w[0].alias("l"), w[1].alias("r"))
        return F.transform(F.array(half(w[2], w[3], network)), lambda host: F.array(half(w[0], w[1], host), host))[0]

    moved = F.transform(F.array(words), permuted)
    numbers = F.flatten(F.transform(moved[0], lambda pair: F.array(pair["l"], pair["r"])))
    split = F.flatten(F.transform(numbers, lambda n: F.array(F.shiftright(n, 16), n.bitwiseAND(F.lit(65535)))))
    written = F.array_join(F.transform(split, lambda group: F.lower(F.hex(group))), ":")
    return F.when((missing >= 1) | ((missing == 0) & ~value.contains("::")), written)


def _other_day(day: Column, key: str) -> Column:
    """The day, counted from 1970, permuted within its block."""
    a, b = DATE_BLOCK
    place = F.pmod(day, F.lit(a * b))
    pair = F.array(_feistel(F.floor(place / b), place % b, a, b, key, "date"))
    return F.transform(pair, lambda p: day - place + p["l"].cast("int") * b + p["r"].cast("int"))[0]


def _date(value: Column, form: str, key: str) -> Column:
    day = F.unix_date(F.try_to_timestamp(value, F.lit(form)).cast("date"))
    return F.date_format(F.date_from_unix_date(_other_day(day, key)), form)


def _month_first(value: Column, key: str) -> Column:
    """Permuted again until the day is above 12, so that the result is no date with the day first."""
    day = F.unix_date(F.try_to_timestamp(value, F.lit(MONTH_FIRST)).cast("date"))

    def step(at: Column, _: Column) -> Column:
        return F.when(F.dayofmonth(F.date_from_unix_date(at)) > 12, at).otherwise(_other_day(at, key))

    moved = F.transform(F.array(_other_day(day, key)), lambda first: F.aggregate(F.sequence(F.lit(1), F.lit(MOST_STEPS)), first, step))
    return F.date_format(F.date_from_unix_date(moved[0]), MONTH_FIRST)


def _email(value: Column, key: str) -> Column:
    """Another local part of the same length; the domain stays."""
    name = F.substring_index(value, "@", 1)
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit("email"), F.lower(value)), 256)
    letters = F.translate(digest, "0123456789", "ghijklmnop")
    domain = F.substring(value, F.length(name) + 1, F.length(value))
    return F.concat(F.substring(F.repeat(letters, 2), F.lit(1), F.length(name)), domain)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value found by ANY_VALUE; a value that is not valid stays as it is."""

    def has(kind: str) -> Column:
        return value.rlike("^(?:" + PATTERNS[kind] + ")$")

    dates = F.when(F.lit(False), value)
    for kind, form in DATE_FORMATS.items():
        other = [_month_first(value, key)] if kind == "day_date" else []
        dates = dates.when(has(kind), F.coalesce(_date(value, form, key), *other, value))
    size = _card_length(value)
    card = F.concat(_card(F.substring(value, F.lit(1), size), key), F.substring(value, size + 1, F.length(value)))
    valid_ip = ~F.exists(F.split(value, r"\."), lambda octet: octet.cast("int") > 255)
    return (
        dates.when(has("email"), _email(value, key))
        .when(has("ip"), F.when(valid_ip, _ip(value, key)).otherwise(value))
        .when(has("ipv6"), F.coalesce(_ipv6(value, key), value))
        .when(has("social"), _number(value, key, "social"))
        .when(has("card") & _card_length(value).isNotNull(), card)
        .when(has("pairs"), _number(value, key, "pairs"))
        .when(has("phone"), _number(value, key, "phone"))
        .otherwise(value)
    )


def pseudonymise(docs: DataFrame, key: str, *, text_col: str = "text") -> DataFrame:
    """``docs`` with personal values in the text replaced by pseudonyms; all rows and columns stay.

    Covers e-mail addresses, IPv4 and IPv6 addresses, dates, card numbers with
    a valid check digit, social security numbers and telephone numbers. A NULL
    text stays NULL, and a text without such values is unchanged.
    """
    text = F.col(text_col)
    between = F.split(text, ANY_VALUE, -1)
    values = F.transform(F.regexp_extract_all(text, F.lit(ANY_VALUE), F.lit(0)), lambda value: pseudonym(value, key))
    # One more piece of text than values: the last pair has a NULL, which array_join leaves out.
    joined = F.array_join(F.flatten(F.zip_with(between, values, lambda piece, value: F.array(piece, value))), "")
    return docs.withColumn(text_col, F.when(text.rlike(ANY_VALUE), joined).otherwise(text))
