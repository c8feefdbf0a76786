"""Format-preserving pseudonyms for personal data in texts.

Values are found by their form and checked where a form has a rule: card numbers
by their check digit, network addresses and dates by their ranges.  Each is then
replaced by a keyed permutation of itself in the same form: a card number stays
a valid card number, a date a date.  Equal values get equal pseudonyms in every
document, so records stay linked, and who has the key can turn them back.

The permutation is a Feistel network: the value is cut in two, and in each round
one half is shifted by a keyed hash of the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.sources.tables import read_table

ROUNDS = 8
FIRST_DAY, DAY_HALVES = "1900-01-01", (250, 292)  # 73,000 days, to 2099-11-12

# The forms, in the order in which they are tried at each place of a text.
FORMS = {
    "mail": r"(?<![\w.%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++(?<=\.[A-Za-z]{2,63})",
    "secret": r"(?i:password|passwd|token|secret|api_key)\s?[=:]\s?\"?[^\s\",;]{7,}[A-Za-z0-9]|\bAKIA[0-9A-Z]{16}\b",
    "phone": r"(?:\+\d{1,3} ?)?\(\d{2,4}\) ?\d{2,4}[ -]?\d{3,4}(?!\d)|\+\d{1,3}(?:[ -]?\d{2,4}){3,4}(?!\d)",
    "date": r"(?<![\d.-])(?:\d{4}-\d{2}-\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4})(?![\d-])",
    "address": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "person": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)",
}
ANY_FORM = "|".join(f"(?:{p})" for p in FORMS.values())
# Country codes of phone numbers with one, two and three digits.
COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})"
ANY_SIGN = "[0-9@=:]|AKIA"  # every value of every form has one of these; most texts have none


def _digest(key: str, turn: Column, half: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), half.cast("string")), 512)


def _shifted(half: Column, digest: Column, sign: int) -> Column:
    """Each letter and digit moved on within its own kind, by the digest's bytes in turn."""
    def one(c: Column, i: Column, digest: Column) -> Column:
        step = F.conv(F.substr(digest, F.pmod(2 * i, F.lit(128)) + 1, F.lit(2)), 16, 10).cast("int") * sign
        moved = lambda first, n: F.chr(F.pmod(F.ascii(c) - ord(first) + step, F.lit(n)) + ord(first))
        return (F.when(c.between("0", "9"), moved("0", 10)).when(c.between("a", "z"), moved("a", 26))
                .when(c.between("A", "Z"), moved("A", 26)).otherwise(c))
    # The digest is worked out once for the whole half, not for each letter.
    return F.transform(F.array(digest), lambda digest: F.array_join(F.transform(F.split(half, ""), lambda c, i: one(c, i, digest)), ""))[0]


def permute_text(text: Column, key: str, back: bool = False) -> Column:
    """A permutation of the texts with the same kind of character in each place."""
    middle = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.substr(text, F.lit(1), middle).alias("a"), F.substr(text, middle + 1).alias("b"))
    turn = (lambda s, r: F.struct(_shifted(s["b"], _digest(key, r, s["a"]), -1).alias("a"), s["a"].alias("b"))) if back else (
        lambda s, r: F.struct(s["b"].alias("a"), _shifted(s["a"], _digest(key, r, s["b"]), 1).alias("b")))
    return F.aggregate(_turns(back), start, turn, lambda s: F.concat(s["a"], s["b"]))


def permute_number(number: Column, halves: tuple[int, int], key: str, back: bool = False) -> Column:
    """A permutation of the whole numbers below the product of ``halves``."""
    left, right = halves
    step = lambda r, half: F.conv(F.substring(_digest(key, r, half), 1, 15), 16, 10).cast("long")
    start = F.struct(F.floor(number / right).cast("long").alias("a"), F.pmod(number, F.lit(right)).cast("long").alias("b"))

    def turn(s: Column, r: Column) -> Column:
        if back:
            b = F.pmod(s["b"] - step(-r - 1, s["a"]), F.lit(right))
            return F.struct(F.pmod(s["a"] - step(r, b), F.lit(left)).alias("a"), b.alias("b"))
        a = F.pmod(s["a"] + step(r, s["b"]), F.lit(left))
        return F.struct(a.alias("a"), F.pmod(s["b"] + step(-r - 1, a), F.lit(right)).alias("b"))
    return F.aggregate(_turns(back), start, turn, lambda s: s["a"] * right + s["b"])


def _turns(back: bool) -> Column:
    return F.array(*[F.lit(i) for i in (reversed(range(ROUNDS)) if back else range(ROUNDS))])


def _luhn(digits: Column, doubled_first: bool) -> Column:
    """Sum of digits from the right, every second one doubled."""
    def weigh(c: Column, i: Column) -> Column:
        d = c.cast("int")
        twice = F.when(d > 4, 2 * d - 9).otherwise(2 * d)
        return F.when(F.pmod(i, F.lit(2)) == (0 if doubled_first else 1), twice).otherwise(d)
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), weigh), F.lit(0), lambda a, x: a + x)


def _filled(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced by ``digits`` in turn; everything between them stays."""
    gaps = F.split(form, "[0-9]", -1)
    return F.array_join(F.zip_with(gaps, F.split(digits, ""), lambda gap, d: F.concat(gap, F.coalesce(d, F.lit("")))), "")


def _card(value: Column, key: str, back: bool) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    body = F.concat(F.substring(digits, 1, 1), permute_text(F.substr(digits, F.lit(2), F.length(digits) - 2), key, back))
    whole = F.transform(F.array(body), lambda b: F.concat(b, F.pmod(-_luhn(b, True), F.lit(10)).cast("string")))[0]
    return F.when(F.pmod(_luhn(digits, False), F.lit(10)) == 0, _filled(value, whole)).otherwise(value)


def _date(value: Column, key: str, back: bool) -> Column:
    """A date in the same form.

    With slashes, a date that can be read day first is read so.  The others,
    with the month first and a day after the 12th, must become each other: they
    are moved on until they are such a date again, which three in five are.
    """
    result, first = value, F.lit(FIRST_DAY).cast("date")
    move = lambda n: permute_number(n, DAY_HALVES, key, back)
    again = lambda n: F.aggregate(F.sequence(F.lit(1), F.lit(200)), move(n), lambda n, _: F.when(
        F.dayofmonth(F.date_add(first, n.cast("int"))) > 12, n).otherwise(move(n)))
    for pattern, form in (("MM/dd/yyyy", r"^\d\d/"), ("dd/MM/yyyy", r"^\d\d/"), ("dd.MM.yyyy", r"^\d\d\."), ("yyyy-MM-dd", r"^\d{4}-")):
        day = F.datediff(F.try_to_timestamp(value, F.lit(pattern)), first)
        moved = F.date_format(F.date_add(first, (again if pattern.startswith("MM") else move)(day).cast("int")), pattern)
        known = value.rlike(form) & day.between(0, DAY_HALVES[0] * DAY_HALVES[1] - 1)
        result = F.when(known, moved).otherwise(result)
    return result


def _address(value: Column, key: str, back: bool) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda a, p: a * 256 + p)
    moved = F.transform(F.array(permute_number(number, (65536, 65536), key, back)), lambda n: F.concat_ws(
        ".", *[F.pmod(F.shiftright(n, s), F.lit(256)).cast("string") for s in (24, 16, 8, 0)]))[0]
    return F.when(F.forall(parts, lambda p: p < 256), moved).otherwise(value)


def pseudonym(value: Column, key: str, back: bool = False) -> Column:
    """The pseudonym of one found value; with ``back`` the value of a pseudonym."""
    after = lambda head: F.concat(F.regexp_extract(value, head, 0), permute_text(F.regexp_replace(value, head, ""), key, back))
    number = F.regexp_replace(value, COUNTRY, "")
    phone = F.concat(F.regexp_extract(value, COUNTRY, 0), _filled(number, permute_text(F.regexp_replace(number, "[^0-9]", ""), key, back)))
    is_form = lambda name: value.rlike(f"^(?:{FORMS[name]})$")
    return (F.when(is_form("mail"), F.concat(permute_text(F.split_part(value, F.lit("@"), F.lit(1)), key, back), F.lit("@"),
                                             F.split_part(value, F.lit("@"), F.lit(2))))
            .when(is_form("secret"), after(r"^(?:\w+\s?[=:]\s?\"?|AKIA)"))
            .when(is_form("phone"), phone).when(is_form("date"), _date(value, key, back))
            .when(is_form("address"), _address(value, key, back)).when(is_form("person"), permute_text(value, key, back))
            .otherwise(_card(value, key, back)))


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text", back: bool = False) -> DataFrame:
    """``docs`` with pseudonyms in the text, and ``found_values``, the number of values of a known form.

    Values that fail their check, such as card numbers with a wrong check
    digit and dates before 1900 or after 2099-11-12, stay as they are.  A null
    text stays null.  ``back`` restores texts that were treated with ``key``.
    """
    text = F.col(text_col)
    found = F.when(text.rlike(ANY_SIGN), F.regexp_extract_all(text, F.lit(ANY_FORM), 0)).otherwise(F.array().cast("array<string>"))
    values = docs.withColumn("_values", found)
    between = F.split(text, ANY_FORM, -1)
    changed = F.array_join(F.zip_with(between, F.transform("_values", lambda v: pseudonym(v, key, back)),
                                      lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "")
    return values.withColumn(text_col, F.when(F.size("_values") > 0, changed).otherwise(text)).withColumn(
        "found_values", F.size("_values")).drop("_values")


def document_pseudonyms(spark: SparkSession, tables_dir: str, key: str = "replace this key") -> DataFrame:
    """Every document with pseudonyms for the personal data in its text.  Keep the key of real data secret."""
    return pseudonymise(read_table(spark, tables_dir, "documents"), key).select("doc_id", "text", "found_values")
