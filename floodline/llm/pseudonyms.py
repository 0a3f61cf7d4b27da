"""Format-preserving pseudonyms for personal numbers, dates and addresses in text.

A keyed Feistel network permutes each value within its own format: digits stay
digits, letters stay letters, a valid card number gets a valid check digit, a
date becomes another date.  The permutation depends on the key and the kind of
value only, so equal values get equal pseudonyms in every document, and
different values never share one.  Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 6
#: Dates that have a pseudonym: this many days squared from the first one on, to August 2099.
FIRST_DATE = "1900-01-01"
DATE_SIDE = 270
#: Three dates in five have a day after the 12th, so this many moves find one for certain enough.
MONTH_FIRST_TRIES = 24

EMAIL = r"[\p{L}\p{N}][\p{L}\p{M}\p{N}._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
DATE = r"\d{4}-\d\d-\d\d|\d\d?[/.]\d\d?[/.]\d{4}"
#: Social security numbers: no part is all zeros, and 666 and 900 on are never given out.
SOCIAL = r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"
ADDRESS = r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}"
PHONE = (r"(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}|\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}"
         # Without + or brackets; four groups of four digits that the last group begins are a card.
         r"|(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}(?!(?:[ -]\d{4}){3}(?![ -]?\d{4}))"
         r"|0\d{1,4}[ -]\d{3,4}[ -]?\d{3,4}"
         r"|[2-9]\d\d[2-9]\d{6}(?![ -]?\d)")
#: A value stands alone: no letter, digit or joining sign touches it, but a time of day may follow.
BEFORE, AFTER = r"(?<![\p{L}\p{N}_@.+-])", r"(?!(?!T\d\d:\d\d)[\p{L}\p{N}_@])"
#: Groups of digits, 13 or more in all, up to the next value of another kind.  Cards are looked for among them.
DIGITS = (rf"(?=\d(?:[ -]?\d){{12}})\d++{AFTER}"
          rf"(?:[ -](?!(?:{DATE}|{SOCIAL}|{ADDRESS}|{PHONE}){AFTER})\d++{AFTER})*+")
VALUE = rf"{BEFORE}(?:{EMAIL}|{DATE}|{SOCIAL}|{ADDRESS}|{PHONE}|{DIGITS}){AFTER}"
CARD_DIGITS = (13, 19)


def _noise(key: str | Column, kind: str, step: Column, half: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), step.cast("string"), half.cast("string")), 256)


def _number(digest: Column) -> Column:
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def _feistel(left: Column, right: Column, change) -> Column:
    """Change the halves in turn, each by an amount that the other half sets."""
    steps = F.array(*[F.lit(k) for k in range(ROUNDS)])
    return F.aggregate(steps, F.struct(left.alias("l"), right.alias("r")), lambda both, step: F.struct(
        F.when(step % 2 == 0, change(both["l"], both["r"], step)).otherwise(both["l"]).alias("l"),
        F.when(step % 2 == 1, change(both["r"], both["l"], step)).otherwise(both["r"]).alias("r")))


def permute_text(value: Column, key: str | Column, kind: str) -> Column:
    """Replace ASCII digits by digits and letters by letters of the same case; leave the rest."""
    def moved(char: Column, by: Column, first: str, count: int) -> Column:
        return F.chr(F.pmod(F.ascii(char) - ord(first) + by, F.lit(count)) + ord(first))

    def change(half: Column, other: Column, step: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), step.cast("string"), other), 256)

        def one(char: Column, at: Column) -> Column:
            by = F.conv(F.substr(digest, at % 32 * 2 + 1, F.lit(2)), 16, 10).cast("int")
            return (F.when(char.between("0", "9"), moved(char, by, "0", 10))
                    .when(char.between("a", "z"), moved(char, by, "a", 26))
                    .when(char.between("A", "Z"), moved(char, by, "A", 26)).otherwise(char))
        return F.array_join(F.transform(F.split(half, ""), one), "")

    middle = F.floor(F.length(value) / 2).cast("int")
    halves = _feistel(F.substr(value, F.lit(1), middle), F.substr(value, middle + 1), change)
    return F.concat(halves["l"], halves["r"])


def permute_pair(left: Column, right: Column, side: int, key: str | Column, kind: str) -> Column:
    """Permute pairs of numbers from 0 to ``side`` - 1: a struct of ``l`` and ``r``."""
    return _feistel(left.cast("long"), right.cast("long"), lambda half, other, step: F.pmod(
        half + _number(_noise(key, kind, step, other)), F.lit(side).cast("long")))


def check_digit(payload: Column) -> Column:
    """The digit that completes ``payload`` to a valid card number."""
    digits = F.filter(F.split(F.reverse(payload), ""), lambda c: c.between("0", "9"))

    def weight(char: Column, at: Column) -> Column:
        digit = char.cast("int")
        return F.when(at % 2 == 1, digit).when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
    total = F.aggregate(F.transform(digits, weight), F.lit(0), lambda a, b: a + b)
    return F.pmod(-total, F.lit(10)).cast("string")


def _let(value: Column, then) -> Column:
    """``then(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), then)[0]


def _cards(value: Column, key: str | Column) -> Column:
    """Replace the valid card numbers among groups of digits: from the left, the longest that starts at a group."""
    def card_from(groups: Column, at: Column) -> Column:
        """How many groups from ``at`` on are a card number; 0 if none are."""
        def valid(count: Column) -> Column:
            return _let(F.regexp_replace(F.array_join(F.slice(groups, at + 1, count), ""), "[ -]", ""), lambda digits: (
                F.length(digits).between(*CARD_DIGITS)
                & (check_digit(F.substr(digits, F.lit(1), F.length(digits) - 1)) == F.right(digits, F.lit(1)))))
        counts = F.sequence(F.lit(1), F.least(F.lit(CARD_DIGITS[1]), F.size(groups) - at))
        return F.coalesce(F.array_max(F.filter(counts, valid)), F.lit(0))

    def changed(card: Column) -> Column:
        payload = permute_text(F.substr(card, F.lit(1), F.length(card) - 1), key, "card")
        return _let(payload, lambda x: F.concat(x, check_digit(x)))

    def step(groups: Column, done: Column, at: Column) -> Column:
        def added(count: Column) -> Column:
            part = F.array_join(F.slice(groups, at + 1, F.greatest(count, F.lit(1))), "")
            sign = F.regexp_extract(part, "^[ -]?", 0)
            return F.struct(
                F.concat(done["text"], F.when(count > 0, F.concat(sign, changed(F.substr(part, F.length(sign) + 1))))
                         .otherwise(part)).alias("text"),
                (at + F.greatest(count, F.lit(1))).alias("next"))
        return F.when(at < done["next"], done).otherwise(_let(card_from(groups, at), added))

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("next"))
    return _let(F.regexp_extract_all(value, F.lit(r"[ -]?\d+"), F.lit(0)), lambda groups: F.aggregate(
        F.sequence(F.lit(0), F.size(groups) - 1), start, lambda done, at: step(groups, done, at))["text"])


def _address(value: Column, key: str | Column) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda part: part.cast("int"))
    both = permute_pair(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], 65536, key, "address")
    shown = F.concat_ws(".", *[F.floor(both[half] / 256 ** (1 - k) % 256).cast("string")
                               for half in ("l", "r") for k in (0, 1)])
    return F.when(F.forall(octets, lambda part: part < 256), shown).otherwise(value)


def _date(value: Column, key: str | Column) -> Column:
    def moved(day: Column) -> Column:
        both = permute_pair(F.floor(day / DATE_SIDE), day % DATE_SIDE, DATE_SIDE, key, "date")
        return (both["l"] * DATE_SIDE + both["r"]).cast("int")

    def shown(day: Column, pattern: str) -> Column:
        return F.date_format(F.date_add(F.lit(FIRST_DATE).cast("date"), day), pattern)

    def days(pattern: str) -> Column:
        day = F.datediff(F.try_to_timestamp(value, F.lit(pattern)).cast("date"), F.lit(FIRST_DATE).cast("date"))
        return F.when(day.between(0, DATE_SIDE**2 - 1), day)

    def as_format(pattern: str) -> Column:
        return shown(moved(days(pattern)), pattern)

    def month_first(pattern: str) -> Column:
        """Dates that can only have the month first get others of that sort, by moving on until one comes."""
        def late(day: Column) -> Column:
            return F.dayofmonth(F.date_add(F.lit(FIRST_DATE).cast("date"), day)) > 12
        tries = F.array(*[F.lit(k) for k in range(MONTH_FIRST_TRIES)])
        other = F.aggregate(tries, moved(days(pattern)), lambda day, _: F.when(late(day), day).otherwise(moved(day)))
        return shown(other, pattern)

    def either(sign: str) -> Column:
        padded = value.rlike(r"^\d\d\D\d\d\D")
        day, month = (F.when(padded, two).otherwise(one) for two, one in (
            (as_format(f"dd{sign}MM{sign}yyyy"), as_format(f"d{sign}M{sign}yyyy")),
            (month_first(f"MM{sign}dd{sign}yyyy"), month_first(f"M{sign}d{sign}yyyy"))))
        return F.coalesce(day, month)
    return F.coalesce(F.when(value.contains("-"), as_format("yyyy-MM-dd"))
                      .when(value.contains("/"), either("/")).otherwise(either(".")), value)


def _phone(value: Column, key: str | Column) -> Column:
    country = F.regexp_extract(value, r"^\+\d{1,3}(?=\D)", 0)
    return F.concat(country, permute_text(F.substr(value, F.length(country) + 1), key, "phone"))


def _email(value: Column, key: str | Column) -> Column:
    name = F.substring_index(value, "@", 1)
    return F.concat(permute_text(name, key, "email"), F.substr(value, F.length(name) + 1))


def pseudonym(value: Column, key: str | Column) -> Column:
    """The pseudonym of one value; a value that is not valid in its format stays as it is."""
    def all_of(pattern: str) -> Column:
        return value.rlike(f"^(?:{pattern})$")
    return (F.when(value.contains("@"), _email(value, key))
            .when(all_of(DATE), _date(value, key))
            .when(all_of(SOCIAL), permute_text(value, key, "social")).when(all_of(ADDRESS), _address(value, key))
            .when(all_of(PHONE), _phone(value, key)).otherwise(_cards(value, key)))


def pseudonymize_text(text: Column, key: str | Column) -> Column:
    """Replace every valid card, telephone and social security number, date, IPv4 address and email name in a text.

    NULL stays NULL; a text without such values stays as it is.
    """
    values = F.transform(F.regexp_extract_all(text, F.lit(VALUE), F.lit(0)), lambda v: pseudonym(v, key))
    between = F.split(text, VALUE, -1)
    merged = F.zip_with(between, values, lambda part, value: F.concat(part, F.coalesce(value, F.lit(""))))
    return F.when(text.rlike(VALUE), F.array_join(merged, "")).otherwise(text)


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """The same rows and columns, with pseudonyms in ``text_col``.

    The key is read from a table of one row, so that no query plan shows it.
    """
    secret = docs.sparkSession.createDataFrame([(key,)], "secret string").scalar()
    keyed = docs.withColumn("key of the pseudonyms", secret)
    return keyed.withColumn(text_col, pseudonymize_text(F.col(text_col), F.col("key of the pseudonyms"))).drop("key of the pseudonyms")
