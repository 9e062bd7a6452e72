"""Replace personal numbers, dates and addresses by keyed pseudonyms of the same format.

Every value is permuted within its own format by a Feistel network keyed with
a secret: a card number becomes another valid card number, a date another
date, an e-mail address another address.  The mapping is one-to-one, so equal
values stay equal across documents while the originals cannot be read back
without the key.  Everything runs as built-in column functions.

Recognised and validated: card numbers (known beginning, printed grouping, Luhn), US social security numbers
(issued ranges), telephone numbers (8 to 15 digits), IPv4 addresses (octets up
to 255), calendar dates from 1900-01-01 to 2079-06-06, e-mail addresses, and
quoted hexadecimal credentials.  Values that fail validation stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}"
CREDENTIAL = r"(?<=[\"'])(?:[0-9a-f]{32,128}+|[0-9A-F]{32,128}+)(?=[\"'])"
PHONE = (r"(?<![\p{L}\p{N}+])\+[0-9]{1,3}[ .-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[ .-]?[0-9]{2,4}){2,4}(?![0-9])"
         r"|(?<![\p{L}\p{N}])\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}(?![0-9])"
         r"|(?<![\p{L}\p{N}.-])[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}(?![0-9]|[.-][0-9])")
SSN = r"(?<![\p{L}\p{N}-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9]|-[0-9])"
DATE = (r"(?<![\p{L}\p{N}./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}"
        r"|[0-9]{2}\.[0-9]{2}\.[0-9]{4}|[0-9]{2}/[0-9]{2}/[0-9]{4})(?![0-9]|[./-][0-9])")
IPV4 = r"(?<![\p{L}\p{N}.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])"
#: Country codes of telephone numbers by their first digits: one digit, two, or else three.
COUNTRY = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
#: How card numbers begin: 2221 to 2720, 30, 34 to 39, 4, 50 to 59 and 6.
ISSUER = r"(?:22(?:2[1-9]|[3-9])|2[3-6]|27[01]|2720|30|3[4-9]|[456])"
#: How they are printed: unbroken, or in groups of 4-4-4-4 (-3), 4-6-5 or 4-6-4 with one kind of separator.
CARD_SHAPES = [r"^[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}\1[0-9]{3}(?![0-9])", r"^[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}",
               r"^[0-9]{4}([ -])[0-9]{6}\1[0-9]{4,5}", r"^[0-9]{13,19}$"]
#: An unbroken number, or groups from the first that may begin a card up to the next value of another kind.
_NEXT = "[ -](?!" + "|".join([EMAIL, SSN, DATE, IPV4, r"[0-9]{3}[.-][0-9]{3}[.-][0-9]{4}(?![0-9])"]) + ")"
CARD = (rf"(?<![\p{{L}}\p{{N}}])(?={ISSUER})(?:[0-9]{{13,19}}|[0-9]{{4}}(?:{_NEXT}[0-9]{{4,6}}(?![0-9])){{2,200}}+"
        rf"(?:{_NEXT}[0-9]{{3}}(?![0-9]))?+)(?![0-9])")
CANDIDATE = "|".join([EMAIL, CREDENTIAL, PHONE, SSN, DATE, IPV4, CARD])

#: Date layouts by the shape they are written in; slashed dates with the year last are read month first.
DATE_LAYOUTS = {
    r"^[0-9]{4}-": "yyyy-MM-dd",
    r"^[0-9]{4}/": "yyyy/MM/dd",
    r"^[0-9]{2}\.": "dd.MM.yyyy",
    r"^[0-9]{2}/": "MM/dd/yyyy",
}
FIRST_DAY = "1900-01-01"
DAYS = 65_536


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it as often as needed in ``body``."""
    return F.element_at(F.transform(F.array(value), body), 1)


def keyed_number(key: str, purpose: str, step: Column, value: Column) -> Column:
    """A pseudo-random number below 2**48 for the round ``step`` and ``value``."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(purpose), step, value), 256)
    return F.conv(F.substring(digest, 1, 12), 16, 10).cast("bigint")


def permute_number(value: Column, half: int, key: str, purpose: str) -> Column:
    """Permute a whole number in ``[0, half * half)`` with a balanced Feistel network."""
    start = F.struct(F.floor(value / half).cast("bigint").alias("l"), (value % half).cast("bigint").alias("r"))
    rounds = F.sequence(F.lit(1), F.lit(ROUNDS))
    return F.aggregate(
        rounds, start,
        lambda acc, i: F.struct(acc["r"].alias("l"),
                                ((acc["l"] + keyed_number(key, purpose, i, acc["r"])) % half).alias("r")),
        lambda acc: acc["l"] * half + acc["r"])


def shift_text(text: Column, stream: Column, hex_only: Column) -> Column:
    """Move every letter and digit within its own class by the key stream; keep the rest.

    Classes are 0-9, a-z, A-Z and the accented lower- and upper-case letters
    from a-grave to o-diaeresis; credentials keep to hexadecimal letters.
    """
    letters = F.when(hex_only, 6).otherwise(26)

    def one(place: Column) -> Column:
        char = F.substr(text, place, F.lit(1))
        by = F.conv(F.substr(stream, place * 4 % 124 + 1, F.lit(4)), 16, 10).cast("int")
        code = F.ascii(char)

        def moved(first: int, size) -> Column:
            return F.char(F.lit(first) + (code - first + by) % size)

        return (F.when(code.between(48, 57), moved(48, 10))
                .when(code.between(97, 122), moved(97, letters))
                .when(code.between(65, 90), moved(65, letters))
                .when(code.between(0xE0, 0xF6), moved(0xE0, 23))
                .when(code.between(0xC0, 0xD6), moved(0xC0, 23))
                .otherwise(char))

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(text)), one), "")


def permute_text(text: Column, hex_only: Column, key: str) -> Column:
    """Permute a text of two or more characters among the texts of the same shape."""
    middle = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.substr(text, F.lit(1), middle).alias("l"), F.substr(text, middle + 1).alias("r"))

    def step(acc: Column, i: Column) -> Column:
        odd = i % 2 == 1
        fixed, moving = F.when(odd, acc["r"]).otherwise(acc["l"]), F.when(odd, acc["l"]).otherwise(acc["r"])
        stream = F.sha2(F.concat_ws("|", F.lit(key), F.lit("text"), i, F.length(moving), fixed), 512)
        moved = let(F.struct(moving.alias("m"), stream.alias("s")), lambda b: shift_text(b["m"], b["s"], hex_only))
        return let(moved, lambda m: F.struct(F.when(odd, m).otherwise(acc["l"]).alias("l"),
                                             F.when(odd, acc["r"]).otherwise(m).alias("r")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda acc: F.concat(acc["l"], acc["r"]))


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def refill(template: Column, digits: Column) -> Column:
    """Put ``digits`` in order into the digit places of ``template``."""
    def one(place: Column) -> Column:
        char = F.substr(template, place, F.lit(1))
        nth = F.length(digits_of(F.substr(template, F.lit(1), place)))
        return F.when(char.rlike("[0-9]"), F.substr(digits, nth, F.lit(1))).otherwise(char)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(template)), one), "")


def luhn_valid(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def check_digit(payload: Column) -> Column:
    """The digit that makes ``payload`` a valid Luhn number."""
    fits = F.filter(F.sequence(F.lit(0), F.lit(9)), lambda d: luhn_valid(F.concat(payload, d.cast("string"))))
    return F.element_at(fits, 1).cast("string")


def card_pieces(run: Column) -> Column:
    """``run`` cut into card numbers (``hide``) and the groups of digits around them; of several at one place, the longest."""
    def card_at(groups: Column, place: Column) -> Column:
        """The card number that begins with the group at ``place``, or null."""
        ahead = F.concat(*[F.coalesce(F.get(groups, place + k), F.lit("")) for k in range(5)])
        ahead = F.regexp_replace(ahead, "^[ -]", "")

        def longest(text: Column) -> Column:
            found = [F.regexp_extract(text, shape, 0) for shape in CARD_SHAPES]
            return F.coalesce(*[F.when((card != "") & luhn_valid(digits_of(card)), card) for card in found])

        return let(ahead, lambda text: F.when(text.rlike("^" + ISSUER), longest(text)))

    def piece(text: Column, hide: bool) -> Column:
        return F.array(F.struct(text.alias("text"), F.lit(hide).alias("hide")))

    def step(acc: Column, at: Column) -> Column:
        """Skip the groups of the last card, and take the next card or group."""
        gap = F.regexp_extract(at["group"], "^[ -]?", 0)
        return (F.when(acc["skip"] > 0, F.struct((acc["skip"] - 1).alias("skip"), acc["out"].alias("out")))
                .when(at["card"].isNull(), F.struct(F.lit(0).alias("skip"), F.concat(acc["out"], piece(at["group"], False)).alias("out")))
                .otherwise(F.struct((F.size(F.split(at["card"], "[ -]")) - 1).alias("skip"),
                                    F.concat(acc["out"], piece(gap, False), piece(at["card"], True)).alias("out"))))

    groups = F.split(run, "(?=[ -])")
    begin = F.struct(F.lit(0).alias("skip"), F.filter(piece(run, False), lambda _: F.lit(False)).alias("out"))
    return let(groups, lambda g: F.aggregate(
        F.transform(g, lambda group, place: F.struct(group.alias("group"), card_at(g, place).alias("card"))),
        begin, step, lambda acc: acc["out"]))


def pieces(value: Column) -> Column:
    """One candidate as pieces of text and whether each may be a personal value."""
    is_run = value.rlike("^[0-9][0-9 -]{12,}$") & ~value.rlike("^[0-9]{32,}$")
    return F.when(is_run, card_pieces(value)).otherwise(
        F.array(F.struct(value.alias("text"), F.lit(True).alias("hide"))))


def valid_ssn(digits: Column) -> Column:
    return ~digits.rlike("^(?:000|666|9)|^...00|0000$")


def permute_ssn(digits: Column, key: str) -> Column:
    """Permute until the number is a valid one again, which keeps the mapping one-to-one among valid numbers."""
    return F.aggregate(F.sequence(F.lit(1), F.lit(24)), permute_text(digits, F.lit(False), key),
                       lambda acc, _: F.when(valid_ssn(acc), acc).otherwise(permute_text(acc, F.lit(False), key)))


def pseudonym_of_date(value: Column, key: str) -> Column:
    """Another date in the same layout, or null where the value is no date of the range."""
    out = F.lit(None).cast("string")
    for shape, layout in DATE_LAYOUTS.items():
        day = F.datediff(F.try_to_timestamp(value, F.lit(layout)).cast("date"), F.lit(FIRST_DAY).cast("date"))
        moved = let(day, lambda d: F.when(
            d.between(0, DAYS - 1),
            F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"),
                                     permute_number(d, 256, key, "date").cast("int")), layout)))
        out = F.when(value.rlike(shape), moved).otherwise(out)
    return out


def pseudonym_of_ip(value: Column, key: str) -> Column:
    """Another IPv4 address, or null where an octet is above 255."""
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("bigint"))
    number = F.aggregate(parts, F.lit(0).cast("bigint"), lambda acc, p: acc * 256 + p)
    moved = let(permute_number(number, 65_536, key, "ip"), lambda n: F.concat_ws(
        ".", *[F.shiftright(n, shift).bitwiseAND(F.lit(255)).cast("string") for shift in (24, 16, 8, 0)]))
    return F.when(F.forall(parts, lambda p: p <= 255), moved)


def pseudonym_of_text(value: Column, key: str) -> Column:
    """Pseudonym of an address, credential, telephone, social security or card number, else null."""
    digits = digits_of(value)
    size = F.length(digits)
    is_email = value.contains("@")
    is_credential = value.rlike(r"^[0-9A-Fa-f]{32,}$")
    is_phone = value.rlike(r"^[+(]|^[0-9]{3}[.-][0-9]{3}[.-]") & size.between(8, 15)
    is_ssn = value.rlike("^[0-9]{3}-[0-9]{2}-[0-9]{4}$")
    is_card = value.rlike("^[0-9][0-9 -]{12,}$") & luhn_valid(digits)
    country = F.length(F.regexp_extract(F.when(value.startswith("+"), digits).otherwise(""), COUNTRY, 0))

    def plan(kind: str, body: Column, head: Column | None = None, tail: Column | None = None) -> Column:
        """What to permute (``body``) and what to keep around it."""
        return F.struct(F.lit(kind).alias("kind"), (F.lit("") if head is None else head).alias("head"),
                        body.alias("body"), (F.lit("") if tail is None else tail).alias("tail"))

    chosen = (F.when(is_email, plan("email", F.regexp_extract(F.lower(value), r"^(.*)\.", 1),
                                    tail=F.regexp_extract(F.lower(value), r"(\.[^.]*)$", 1)))
              .when(is_credential, plan("hex", value))
              .when(is_ssn, F.when(valid_ssn(digits), plan("ssn", digits)))
              .when(is_card, plan("card", F.substr(digits, F.lit(1), size - 1)))
              .when(is_phone, plan("number", F.substr(digits, country + 1),
                                   head=F.substr(digits, F.lit(1), country))))

    def write(p: Column) -> Column:
        moved = F.when(p["kind"] == "ssn", permute_ssn(p["body"], key)).otherwise(
            permute_text(p["body"], p["kind"] == "hex", key))
        return let(moved, lambda m: F.when(p["kind"].isin("email", "hex"), F.concat(p["head"], m, p["tail"]))
                   .when(p["kind"] == "card", refill(value, F.concat(m, check_digit(m))))
                   .when(p["kind"].isin("number", "ssn"), refill(value, F.concat(p["head"], m))))

    return let(chosen, write)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one candidate, or the candidate itself where it fails validation."""
    return F.coalesce(
        F.when(value.rlike(f"^(?:{IPV4})$"), pseudonym_of_ip(value, key))
        .when(value.rlike(f"^(?:{DATE})$"), pseudonym_of_date(value, key))
        .otherwise(pseudonym_of_text(value, key)), value)


def pseudonymise(docs: DataFrame, key: str, text: str = "text", count: str | None = None) -> DataFrame:
    """``docs`` with every personal value in column ``text`` replaced by its pseudonym.

    All other columns and all rows stay; ``count`` names an added column with
    the number of replaced values.  A null or empty text stays as it is and
    counts no value.  Repeated rows give equal results, and the work is
    row by row, without a shuffle, also for very long texts.  Addresses that differ
    in letter case only, and telephone numbers that differ in spacing only, get one
    pseudonym; addresses are written in lower case.
    """
    found = F.regexp_extract_all(F.col(text), F.lit(CANDIDATE), 0)
    parts = F.struct(found.alias("found"), F.split(F.col(text), CANDIDATE, -1).alias("between"))
    cut = let(parts, lambda p: F.flatten(F.transform(p["between"], lambda part, i: F.concat(
        F.array(F.struct(part.alias("text"), F.lit(False).alias("hide"))),
        F.when(i < F.size(p["found"]), let(F.get(p["found"], i), pieces)).otherwise(F.array())))))
    changed = let(cut, lambda old: let(
        F.transform(old, lambda o: F.when(o["hide"], pseudonym(o["text"], key)).otherwise(o["text"])),
        lambda new: F.struct(
            F.array_join(new, "").alias("text"),
            F.size(F.filter(F.arrays_zip(old.alias("old"), new.alias("new")),
                            lambda z: z["old"]["text"] != z["new"])).alias("n"))))
    has_candidate = F.col(text).rlike("[0-9@]")
    free = "changed"
    while free in {c.lower() for c in docs.columns}:
        free += "_"
    staged = docs.select("*", F.when(has_candidate, changed).alias(free))
    columns = [F.coalesce(F.col(f"{free}.text"), F.col(text)).alias(c) if c == text else F.col(f"`{c}`")
               for c in docs.columns]
    if count:
        columns.append(F.coalesce(F.col(f"{free}.n"), F.lit(0)).alias(count))
    return staged.select(*columns)
