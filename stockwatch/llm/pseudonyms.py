"""Format-preserving pseudonyms for personal data in texts.

Card and account numbers, phone numbers, social security numbers, dates, IP addresses, e-mail addresses
and long hexadecimal secrets are replaced by other values of the same format. The replacement is a keyed
permutation of all values of the format (a Feistel network), so equal values get equal pseudonyms in
every document without any table of them, different values stay different, and nobody can go back
without the key. Everything is a Column expression over one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwatch.llm.columns import bound

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_YEAR, _MONTH, _DAY = r"(?:19|20)\d\d", r"(?:0[1-9]|1[0-2])", r"(?:0[1-9]|[12]\d|3[01])"
#: What is looked for. All begin where no letter or digit stands before, the numbers with a digit, + or (.
NUMBERS = {
    "address": rf"(?<!\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
    "iso_date": rf"(?<!-){_YEAR}-{_MONTH}-{_DAY}(?![\d-])",
    "slash_date": rf"(?<!/){_DAY}/{_MONTH}/{_YEAR}(?![\d/])",
    "dot_date": rf"(?<!\.){_DAY}\.{_MONTH}\.{_YEAR}(?!\.?\d)",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[.-])\d{3,4}[ .-]\d{3,4}(?!\d)|\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\d)",
    "social": r"(?<!-)\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?:\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{13,19})(?!\d)",
}
FORMATS = NUMBERS | {
    "secret": r"(?=[a-fA-F]*\d)(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+)(?![0-9A-Za-z])",
    "email": r"[A-Za-z0-9][A-Za-z0-9._%+-]*+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
}
_DATES = {"iso_date": "yyyy-MM-dd", "slash_date": "dd/MM/yyyy", "dot_date": "dd.MM.yyyy"}
_ANY = rf"(?<![A-Za-z0-9])(?:{FORMATS['secret']}|{FORMATS['email']}|(?=[\d+(])(?:{'|'.join(NUMBERS.values())}))"
_ALNUM = "0123456789abcdefghijklmnopqrstuvwxyz"
_ROUNDS = 10
_NUMBERS_PER_DIGEST = 32
# The 73,049 days from 1900 to 2099 are 17 x 4,297, so a day is a pair of numbers.
_FIRST_DAY, _DAY_RADIXES = "1900-01-01", (17, 4297)


def _permuted(values: Column, radixes: tuple[int, int], kind: str, key: str) -> Column:
    """A keyed permutation of arrays of numbers below the radixes of their left and right half.

    In turn, each half is shifted by numbers drawn from a digest of the key and the other half.
    """
    def shifted(half: Column, other: Column, radix: int, turn: Column) -> Column:
        digest = F.sha2(F.concat_ws(",", F.lit(key), F.lit(kind), turn.cast("string"), F.size(half).cast("string"),
                                    other.cast("array<string>")), 512)
        drawn = lambda source, i: F.conv(F.substring(source, 4 * (i % _NUMBERS_PER_DIGEST) + 1, F.lit(4)), 16, 10).cast("int")
        return bound(digest, lambda source: F.transform(half, lambda x, i: (x + drawn(source, i)) % radix))

    def turned(state: Column, turn: Column) -> Column:
        left, right = state["left"], state["right"]
        even = turn % 2 == 0
        return F.struct(F.when(even, shifted(left, right, radixes[0], turn)).otherwise(left).alias("left"),
                        F.when(even, right).otherwise(shifted(right, left, radixes[1], turn)).alias("right"))

    middle = F.floor(F.size(values) / 2).cast("int")
    start = F.struct(F.slice(values, F.lit(1), middle).alias("left"),
                     F.slice(values, middle + 1, F.size(values)).alias("right"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(_ROUNDS - 1)), start, turned,
                       lambda state: F.concat(state["left"], state["right"]))


def _characters(value: Column) -> Column:
    return F.filter(F.split(value, ""), lambda c: c != "")


def _numbers(value: Column, alphabet: str) -> Column:
    """The places in the alphabet of those characters of a value that it has."""
    return F.filter(F.transform(_characters(value), lambda c: F.instr(F.lit(alphabet), c) - 1), lambda n: n >= 0)


def _refilled(value: Column, alphabet: str, numbers: Column) -> Column:
    """The value with the characters of the alphabet replaced in order; the others stay in place."""
    characters = _characters(value)
    known = lambda c: F.instr(F.lit(alphabet), c) > 0
    place = lambda i: F.size(F.filter(F.slice(characters, F.lit(1), i + 1), known)) - 1
    return bound(numbers, lambda fresh: F.array_join(F.transform(characters, lambda c, i: F.when(
        known(c), F.substring(F.lit(alphabet), F.get(fresh, place(i)) + 1, F.lit(1))).otherwise(c)), ""))


def _renumbered(value: Column, alphabet: str, kind: str, key: str) -> Column:
    return _refilled(value, alphabet, _permuted(_numbers(value, alphabet), (len(alphabet),) * 2, kind, key))


def _check_digit(digits: Column) -> Column:
    """The Luhn check digit of digits that lack it."""
    n = F.size(digits)
    doubled = F.transform(digits, lambda d, i: F.when((n - i) % 2 == 1, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d))
    return (10 - F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10) % 10


def _card(value: Column, key: str) -> Column:
    """Valid card numbers stay valid: the check digit keeps its distance from the right one."""
    digits = _numbers(value, _ALNUM[:10])
    body = F.slice(digits, F.lit(1), F.size(digits) - 1)
    distance = F.element_at(digits, -1) - _check_digit(body) + 10
    completed = lambda fresh: F.concat(fresh, F.array((distance + _check_digit(fresh)) % 10))
    return _refilled(value, _ALNUM[:10], bound(_permuted(body, (10, 10), "card", key), completed))


def _date(value: Column, pattern: str, key: str) -> Column:
    """Another day from 1900 to 2099; what is no day of the calendar, such as 30 February, stays."""
    day = F.datediff(F.to_date(F.try_to_timestamp(value, F.lit(pattern))), F.lit(_FIRST_DAY).cast("date"))
    small, large = _DAY_RADIXES
    pair = _permuted(F.array(F.floor(day / large).cast("int"), day % large), (small, large), "date", key)
    fresh = bound(pair, lambda x: F.date_add(F.lit(_FIRST_DAY).cast("date"), F.get(x, F.lit(0)) * large + F.get(x, F.lit(1))))
    return F.when(day.isNull(), value).otherwise(F.date_format(fresh, pattern))


def _pseudonym(value: Column, key: str) -> Column:
    is_a = lambda kind: value.rlike(f"^(?:{FORMATS[kind]})$")
    octets = _permuted(F.split(value, r"\.").cast("array<int>"), (256, 256), "address", key)
    # The country code of a phone number and the top-level domain of an address stay.
    country, top = F.regexp_extract(value, r"^\+\d{1,3}", 0), F.regexp_extract(value, r"\.[A-Za-z]+$", 0)
    number = F.substring(value, F.length(country) + 1, F.length(value))
    user, domain = F.lower(F.split_part(value, F.lit("@"), F.lit(1))), F.lower(F.split_part(value, F.lit("@"), F.lit(2)))
    domain = F.substring(domain, F.lit(1), F.length(domain) - F.length(top))
    secret = _renumbered(F.lower(value), _ALNUM[:16], "secret", key)
    found = (F.when(value.contains("@"), F.concat(_renumbered(user, _ALNUM, "user", key), F.lit("@"),
                                                  _renumbered(domain, _ALNUM, "domain", key), top))
             .when(is_a("secret"), F.when(value == F.upper(value), F.upper(secret)).otherwise(secret))
             .when(is_a("address"), F.array_join(octets.cast("array<string>"), ".")))
    for kind, pattern in _DATES.items():
        found = found.when(is_a(kind), _date(value, pattern, key))
    return (found.when(is_a("card"), _card(value, key)).when(is_a("social"), _renumbered(value, _ALNUM[:10], "social", key))
            .otherwise(F.concat(country, _renumbered(number, _ALNUM[:10], "phone", key))))


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """The same rows and columns, with the personal data in `text` replaced.

    `key` decides the replacements: keep it secret, and use the same one wherever values must stay
    linked. Null and empty texts stay as they are, as do texts without such data. Rows are independent,
    so repeated rows, null ids and further columns don't matter.
    """
    values = F.regexp_extract_all(text, F.lit(_ANY), 0)
    fresh = F.transform(values, lambda value: _pseudonym(value, key))
    joined = F.array_join(F.zip_with(F.split(text, _ANY, -1), fresh, lambda kept, new: F.concat(kept, F.coalesce(new, F.lit("")))), "")
    # Every format has a digit or an @, which is far quicker to look for.
    return docs.withColumn(text, F.when(F.col(text).rlike("[0-9@]"), joined).otherwise(F.col(text)))
