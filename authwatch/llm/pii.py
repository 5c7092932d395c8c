"""Replacing personal data by pseudonyms of the same format.

Values that can be checked (card numbers by their check digit, network
addresses by their range, dates by the calendar) are permuted within their
format by a keyed Feistel network: half of the value is shifted by a digest of
the other half, ten times over. That is a bijection, so equal values get equal
pseudonyms in every document, different ones stay different, and a card number
still passes its check. Mailboxes and access keys, which have no such
structure, get a keyed digest of fitting form.

Everything is computed inside the row, in the JVM: no shuffle, no Python. Only
texts that hold a candidate do more than one scan.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from authwatch.llm.common import bind, documents, with_text

KEY_SETTING = "authwatch.pseudonym.key"
ROUNDS = 10
FIRST_DAY = "1900-01-01"
# Days from 1900 to 2099: 17 * 4297.
DAYS = (17, 4297)

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++"
# `secret:` and the like also open plain prose, so what follows a colon there has
# to be in quotes or hold more than letters.
SECRET_NAME = (
    r"(?i:(?<![\p{L}\p{N}])(?:(?:password|passwd)[\"']?\s{0,3}[=:]|(?:secret|token|api[_-]?key|access[_-]?key)[\"']?\s{0,3}"
    r"(?:=|:(?=\s{0,3}(?:[\"']|[\p{L}.,;:)\]}>]*+[^\s\p{L}.,;:)\]}>]))))\s{0,3})"
)
# In quotes, all up to the closing one. Else all up to white space, without
# the quotes, brackets and stops that end it. At least 8 characters.
_STOPS = r".,;:)\]}>"
SECRET = SECRET_NAME + (
    r"(?:\"(?:[^\"\\\r\n]|\\.){8,}+(?=\")|'(?:[^'\\\r\n]|\\.){8,}+(?=')"
    rf"|[\"']?(?=\S{{7,}}?[^\s\"'{_STOPS}])[{_STOPS}]*+[^\s\"'{_STOPS}]++"
    rf"(?:[{_STOPS}]++[^\s\"'{_STOPS}]++|[\"'][\p{{L}}\p{{N}}][^\s\"'{_STOPS}]*+)*+)"
)
ACCESS_KEY = r"(?<![A-Za-z0-9])AKIA[0-9A-Z]{16}(?![A-Za-z0-9])"
ADDRESS = rf"(?<![\p{{L}}\p{{N}}.]){_OCTET}(?:\.{_OCTET}){{3}}(?![\p{{L}}\p{{N}}]|\.\d)"
DATE = (
    r"(?<![\p{L}\p{N}/.-])(?:(?:19|20)\d\d-\d\d-\d\d|\d\d/\d\d/(?:19|20)\d\d|\d\d\.\d\d\.(?:19|20)\d\d)"
    r"(?![\p{L}\p{N}]|[/.-]\d)"
)
PHONE = (
    r"(?<![\p{L}\p{N}])(?:\+\d{1,3}[ .-]?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}|\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}"
    r"|\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4})(?![\p{L}\p{N}]|-\d)"
)
CARD = (
    r"(?<![\p{L}\p{N}])(?:\d{4} \d{4} \d{4} \d{4}|\d{4}-\d{4}-\d{4}-\d{4}|\d{4} \d{6} \d{5}|\d{13,19})(?![\p{L}\p{N}])"
)
ANY = "|".join((SECRET, EMAIL, ACCESS_KEY, ADDRESS, DATE, PHONE, CARD))


def _digest(key: str, kind: str, value: Column) -> Column:
    return F.sha2(F.concat_ws("\x1f", F.lit(key), F.lit(kind), value), 512)


def feistel(left: Column, right: Column, lefts: Column, rights: Column, key: str, kind: Column) -> Column:
    """A keyed permutation of the pairs (left < lefts, right < rights).

    kind: separates formats, so that a date and a number share no pattern.
    Returns a struct of left and right.
    """

    def turn(pair: Column, i: Column) -> Column:
        seed = F.concat_ws("\x1f", F.lit(key), kind, i.cast("string"), pair["right"].cast("string"))
        shift = F.conv(F.substring(F.sha2(seed, 256), 1, 15), 16, 10).cast("long")
        size = F.when(i % 2 == 0, lefts).otherwise(rights)
        return F.struct(pair["right"].alias("left"), ((pair["left"] + shift) % size).alias("right"))

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def _power(n: Column) -> Column:
    return F.rpad(F.lit("1"), n + 1, F.lit("0")).cast("long")


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """A digit string of 2 to 36 digits, permuted among those of its length."""

    def halves(d: Column) -> Column:
        n = F.length(d)
        low = F.floor(n / 2).cast("int")
        high = n - low
        tweak = F.concat(F.lit(kind), n.cast("string"))
        pair = feistel(F.substr(d, F.lit(1), high), F.substr(d, high + 1), _power(high), _power(low), key, tweak)
        return bind(
            pair,
            lambda p: F.concat(
                F.lpad(p["left"].cast("string"), high, F.lit("0")), F.lpad(p["right"].cast("string"), low, F.lit("0"))
            ),
        )

    return bind(digits, halves)


def luhn_sum(digits: Column) -> Column:
    """Sum of the digits, every second one from the right doubled (9 taken off
    if above 9). A number with its check digit is valid when 10 divides it."""

    def value(d: Column, i: Column) -> Column:
        doubled = d.cast("int") * (1 + i % 2)
        return doubled - F.when(doubled > 9, 9).otherwise(0)

    return F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), lambda d, i: value(d, i)), F.lit(0), lambda total, x: total + x
    )


def _refilled(shape: Column, digits: Column) -> Column:
    """`shape` with its digits replaced in order by `digits`."""

    def at(i: Column) -> Column:
        one = F.substr(shape, i, F.lit(1))
        place = F.length(F.regexp_replace(F.substr(shape, F.lit(1), i), r"\D", ""))
        return F.when(one.rlike(r"\d"), F.substr(digits, place, F.lit(1))).otherwise(one)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(shape)), at), "")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _card(value: Column, key: str) -> Column:
    def checked(d: Column) -> Column:
        body = permuted_digits(F.substr(d, F.lit(1), F.length(d) - 1), key, "card")
        full = bind(body, lambda b: F.concat(b, ((10 - luhn_sum(F.concat(b, F.lit("0"))) % 10) % 10).cast("string")))
        return F.when(luhn_sum(d) % 10 == 0, bind(full, lambda f: _refilled(value, f))).otherwise(value)

    return bind(_digits(value), checked)


def _phone(value: Column, key: str) -> Column:
    country = F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])", 0)
    return bind(
        F.substr(value, F.length(country) + 1),
        lambda rest: F.concat(country, bind(permuted_digits(_digits(rest), key, "phone"), lambda d: _refilled(rest, d))),
    )


def _address(value: Column, key: str) -> Column:
    half = F.lit(65536)

    def moved(p: Column) -> Column:
        number = lambda i: p[i].cast("long") * 256 + p[i + 1].cast("long")
        pair = feistel(number(0), number(2), half, half, key, F.lit("address"))
        parts = lambda n: [F.floor(n / 256).cast("string"), (n % 256).cast("string")]
        return bind(pair, lambda x: F.concat_ws(".", *parts(x["left"]), *parts(x["right"])))

    return bind(F.split(value, r"\."), moved)


def _date(value: Column, key: str) -> Column:
    first = F.lit(FIRST_DAY).cast("date")

    def permuted(n: Column) -> Column:
        pair = feistel(F.floor(n / DAYS[1]), n % DAYS[1], F.lit(DAYS[0]), F.lit(DAYS[1]), key, F.lit("date"))
        return bind(pair, lambda p: (p["left"] * DAYS[1] + p["right"]).cast("int"))

    def late(n: Column) -> Column:
        # Permuted on until the day is above 12 again, so that the result
        # cannot be read day first and stays one-to-one.
        on = lambda m, _: F.when(F.dayofmonth(F.date_add(first, m)) > 12, m).otherwise(permuted(m))
        return F.aggregate(F.sequence(F.lit(1), F.lit(64)), permuted(n), on)

    def moved(pattern: str, new: Callable[[Column], Column] = permuted, other: Column = value) -> Column:
        day = F.datediff(F.try_to_timestamp(value, F.lit(pattern)).cast("date"), first)
        written = lambda n: F.date_format(F.date_add(first, new(n)), pattern)
        return bind(day, lambda n: F.when(n.isNull(), other).otherwise(written(n)))

    dotted = F.when(value.contains("."), moved("dd.MM.yyyy"))
    return dotted.when(value.contains("/"), moved("dd/MM/yyyy", other=moved("MM/dd/yyyy", late))).otherwise(moved("yyyy-MM-dd"))


def _secret(value: Column, key: str) -> Column:
    name = F.regexp_extract(value, r"^.*?[=:]\s*[\"']?", 0)
    return bind(
        F.substr(value, F.length(name) + 1),
        lambda held: F.concat(name, bind(_digest(key, "secret", held), lambda d: F.rpad(d, F.length(held), d))),
    )


def pseudonym(value: Column, key: str) -> Column:
    """What stands for one match of ANY; the value itself if it is not valid."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    mailbox = F.concat(F.lit("user-"), F.substring(_digest(key, "mailbox", F.lower(value)), 1, 16))
    return (
        F.when(value.rlike("^" + SECRET_NAME), _secret(value, key))
        .when(value.contains("@"), F.concat(mailbox, F.regexp_extract(value, "@.*$", 0)))
        .when(value.startswith("AKIA"), F.concat(F.lit("AKIA"), F.upper(F.substring(_digest(key, "key", value), 1, 16))))
        .when(whole(ADDRESS), _address(value, key))
        .when(whole(DATE), _date(value, key))
        .when(whole(CARD), _card(value, key))
        .otherwise(_phone(value, key))
    )


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data in `text`.

    docs: has `text`; all columns are kept. key: whoever has it can link
        pseudonyms to values, so keep it apart from the result.
    Covers mail addresses, phone numbers, valid card numbers, IPv4 addresses,
    real dates from 1900 to 2099, and passwords, tokens and access keys. Adds
    n_replaced (long), the number of values that changed. Null texts stay null,
    with 0; a text without personal data stays as it is, character by
    character.
    """
    found = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(ANY), F.lit(0))
    gaps = F.split("text", ANY, -1)

    def rewritten(values: Column) -> Column:
        new = F.transform(values, lambda v: pseudonym(v, key))
        return F.when(F.size(values) > 0, bind(new, lambda n: merged(values, n)))

    def merged(values: Column, new: Column) -> Column:
        pairs = F.zip_with(gaps, new, lambda gap, value: F.concat(gap, F.coalesce(value, F.lit(""))))
        changed = F.filter(F.zip_with(values, new, lambda a, b: a != b), lambda x: x)
        return F.struct(F.array_join(pairs, "").alias("text"), F.size(changed).cast("long").alias("n"))

    out = docs.withColumn("_new", bind(found, rewritten)).withColumn("n_replaced", F.coalesce("_new.n", F.lit(0)).cast("long"))
    return with_text(out, F.coalesce("_new.text", "text")).drop("_new")


def session_key(spark: SparkSession) -> str:
    """The session setting `authwatch.pseudonym.key`.

    Without one, a key is drawn and kept for the session: who knows the key can
    reverse pseudonyms, so none is built in. Set your own to link later runs.
    """
    if spark.conf.get(KEY_SETTING, None) is None:
        spark.conf.set(KEY_SETTING, secrets.token_hex(32))
    return spark.conf.get(KEY_SETTING)


def pii_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced, and how many values changed."""
    return pseudonymize(documents(spark, data_dir), session_key(spark)).select("doc_id", "text", "n_replaced")
