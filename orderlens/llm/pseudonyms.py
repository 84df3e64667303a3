"""Pseudonyms for personal data that keep the data's format.

Card numbers with a right check digit, IPv4 addresses, calendar dates, phone
numbers, e-mail addresses and quoted credentials are found in whole texts. Each
value goes through a keyed Feistel network over its own digits and letters, so a
value gets the same pseudonym in every document, different values get different
ones, and only who holds the key can tell which belong together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
IPV4 = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
DATE = r"(?<!\d)(?:\d{4}-\d\d-\d\d|\d\d[/.]\d\d[/.]\d{4})(?!\d)"
PHONE = r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)"
#: Groups of digits that may hold cards; an address or a date is no part of them.
CARD = rf"(?<!\d)\d(?:(?:[ -](?!{EMAIL}|{IPV4}|{DATE}))?\d){{12,}}+"
SECRET = r"(?i:token|password|passwd|secret|api[_-]?key)\s*[=:]\s*[\"'][^\"'\s]{6,}[\"']"
ANY = "|".join((SECRET, EMAIL, IPV4, DATE, PHONE, CARD))
FIRST_DAY, DAYS = "1900-01-01", 270  # dates are permuted among 270 * 270 days from the first


def _random(key: str, *of: Column) -> Column:
    """A number below 2**48 that nobody can tell from chance without the key."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *[c.cast("string") for c in of]), 256)
    return F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")


def _network(left: Column, right: Column, mix) -> Column:
    """Feistel rounds: the halves change places, and one is shifted by a keyed
    function of the other. An even number of rounds restores their places."""
    start = F.struct(left.alias("l"), right.alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, lambda s, i: F.struct(
        s["r"].alias("l"), mix(s["l"], s["r"], i).alias("r")))


def scrambled(value: Column, key: str, letters: Column | None = None) -> Column:
    """``value`` with digits, small and capital letters permuted within their
    kind; other characters stay. ``letters`` limits the alphabet, as for hex."""
    letters = F.lit(26) if letters is None else letters

    def shifted(c, by):
        code = F.ascii(c)
        move = lambda first, n: F.char(first + (code - first + by) % n)
        return (F.when(c.between("0", "9"), move(48, 10)).when(c.between("a", "z"), move(97, letters))
                .when(c.between("A", "Z"), move(65, letters)).otherwise(c))

    def mix(mine, other, i):
        return F.array_join(F.transform(F.split(mine, ""), lambda c, k: shifted(c, _random(key, i, k, other))), "")

    half = F.floor(F.length(value) / 2).cast("int")
    out = _network(F.substr(value, F.lit(1), half), F.substr(value, half + 1), mix)
    return F.concat(out["l"], out["r"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _refilled(pattern: Column, digits: Column) -> Column:
    """``pattern`` with its digits replaced in order."""
    at = lambda i: F.length(_digits(F.substr(pattern, F.lit(1), i + 1)))
    return F.array_join(F.transform(F.split(pattern, ""), lambda c, i: F.when(
        c.between("0", "9"), F.substr(digits, at(i), F.lit(1))).otherwise(c)), "")


def _luhn_sum(digits: Column) -> Column:
    """The check sum of a card number, counted from its last digit."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(
        c.cast("int") * 2 - F.when(c > "4", 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda a, x: a + x)


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _card(value: Column, key: str) -> Column:
    def renew(payload):
        check = (10 - _luhn_sum(F.concat(payload, F.lit("0"))) % 10) % 10
        return _bound(F.concat(payload, check.cast("string")), lambda d: _refilled(value, d))
    digits = _digits(value)
    payload = F.substr(digits, F.lit(1), F.length(digits) - 1)
    return _bound(scrambled(payload, key), renew)


def _cards(value: Column, key: str) -> Column:
    """``value`` with its cards replaced, and their number. A card is a run of
    whole groups with 13 to 19 digits and a right check digit. Other numbers may
    stand beside it, so of all choices the one that covers most digits counts,
    where the usual 16 digits go before up to 19 that have a right one by chance."""
    def renew(groups):
        size = F.size(groups)

        def before(after, i):
            """The best for the groups from i on, ahead of those for later ones."""
            run = lambda k: F.array_join(F.slice(groups, i + 1, k), "")
            is_card = lambda k: _bound(_digits(run(k)), lambda d: F.length(d).between(13, 19) & (_luhn_sum(d) % 10 == 0))

            def taken(k):
                digits, rest = F.length(_digits(run(k))), F.get(after, k - 1)
                weight = F.when(digits == 16, 20).otherwise(digits)
                return F.struct((rest["covered"] + weight).alias("covered"), digits.alias("first"),
                                (rest["n"] + 1).alias("n"), F.concat(_card(run(k), key), rest["text"]).alias("text"))
            left = F.struct(after[0]["covered"].alias("covered"), F.lit(0).alias("first"), after[0]["n"].alias("n"),
                            F.concat(F.get(groups, i), after[0]["text"]).alias("text"))
            cards = F.transform(F.filter(F.sequence(F.lit(1), F.least(size - i, F.lit(19))), is_card), taken)
            return F.slice(F.concat(F.array(F.array_max(F.concat(F.array(left), cards))), after), 1, 19)
        end = F.array(F.struct(F.lit(0).alias("covered"), F.lit(0).alias("first"), F.lit(0).alias("n"), F.lit("").alias("text")))
        return F.aggregate(F.sequence(size - 1, F.lit(0), F.lit(-1)), end, before)[0]
    return _bound(F.regexp_extract_all(value, F.lit(r"(\d+[ -]?)"), F.lit(1)), lambda groups: _bound(
        renew(groups), lambda best: F.struct(best["text"].alias("text"), best["n"].alias("n"))))


def _ipv4(value: Column, key: str) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda x: x.cast("int"))

    def renew(o):
        out = _network((o[0] * 256 + o[1]).cast("long"), (o[2] * 256 + o[3]).cast("long"),
                       lambda mine, other, i: (mine + _random(key, i, other)) % 65536)
        parts = lambda n: [F.floor(n / 256).cast("string"), (n % 256).cast("string")]
        return F.when(F.array_max(o) < 256, _bound(out, lambda n: F.concat_ws(".", *parts(n["l"]), *parts(n["r"])))).otherwise(value)
    return _bound(octets, renew)


def _date(value: Column, key: str) -> Column:
    def renew(form):
        def out(day):
            n = F.datediff(day, F.lit(FIRST_DAY).cast("date")).cast("long")
            moved = _network(F.floor(n / DAYS), n % DAYS, lambda mine, other, i: (mine + _random(key, i, other)) % DAYS)
            new = _bound(moved, lambda m: F.date_add(F.lit(FIRST_DAY).cast("date"), (m["l"] * DAYS + m["r"]).cast("int")))
            return F.when((n >= 0) & (n < DAYS * DAYS), F.date_format(new, form))
        return _bound(F.try_to_timestamp(value, F.lit(form)).cast("date"), out)
    forms = ("yyyy-MM-dd", "dd/MM/yyyy", "dd.MM.yyyy", "MM/dd/yyyy")
    return F.coalesce(*[renew(f) for f in forms], value)


def _phone(value: Column, key: str) -> Column:
    """The country code stays."""
    code = F.regexp_extract(value, r"^\+\d{1,3}(?=\D)", 0)
    rest = F.substr(value, F.length(code) + 1)
    return F.concat(code, _bound(scrambled(_digits(rest), key), lambda d: _refilled(rest, d)))


def _email(value: Column, key: str) -> Column:
    """The host stays, so that the address keeps its provider."""
    return F.concat(scrambled(F.lower(F.substring_index(value, "@", 1)), key), F.lit("@"), F.substring_index(value, "@", -1))


def _secret(value: Column, key: str) -> Column:
    name = F.regexp_extract(value, r"^[^\"']*[\"']", 0)
    word = F.regexp_extract(value, r"[\"']([^\"']*)[\"']$", 1)
    letters = F.when(word.rlike("^[0-9a-fA-F]+$"), 6).otherwise(26)
    return F.concat(name, scrambled(word, key, letters), F.right(value, F.lit(1)))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that ANY has found, or the value itself if it
    isn't valid: a wrong check digit, an octet over 255, no such day. Beside it
    stands how many values changed, as digits may hold several cards."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    single = (F.when(whole(SECRET), _secret(value, key)).when(whole(EMAIL), _email(value, key))
              .when(whole(IPV4), _ipv4(value, key)).when(whole(DATE), _date(value, key))
              .when(whole(PHONE), _phone(value, key)))
    return _bound(single, lambda new: F.when(new.isNull(), _cards(value, key)).otherwise(
        F.struct(new.alias("text"), (new != value).cast("int").alias("n"))))


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text", out_count: str = "n_pseudonyms") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced, and the number of
    values that changed in ``out_count``.

    The text around the values stays as it is; a null text stays null with 0
    changes. Other columns are kept; one named ``out_count`` is replaced.
    """
    text = F.col(text_col)
    found = F.regexp_extract_all(text, F.lit(f"({ANY})"), F.lit(1))

    def rebuilt(old):
        new = F.transform(old, lambda v: pseudonym(v, key))
        join = lambda n: F.struct(
            F.array_join(F.zip_with(F.split(text, ANY, -1), n, lambda a, b: F.concat(a, F.coalesce(b["text"], F.lit("")))), "").alias("text"),
            F.aggregate(n, F.lit(0), lambda a, x: a + x["n"]).alias("n"))
        return F.when(F.size(old) > 0, _bound(new, join))

    # Most texts hold neither a digit nor an address and need no closer look.
    result = F.when(text.rlike(r"[0-9@]|[=:]\s*[\"']"), _bound(found, rebuilt))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (text_col, out_count)]
    order = [c for c in docs.columns if c != out_count]
    return (docs.select(*kept, text, result.alias("_new"))
            .withColumn(text_col, F.coalesce("_new.text", text))
            .withColumn(out_count, F.coalesce("_new.n", F.lit(0)).cast("long"))
            .select(*[F.col(f"`{c}`") for c in order], out_count))
