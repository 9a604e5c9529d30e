"""Replacing personal data by stand-ins of the same kind.

E-mail addresses, telephone and card numbers, network addresses, access keys, passwords
and other labelled secrets, and names after a title are found by pattern. Each distinct value gets one stand-in
derived from a secret key, so mentions of one person or account still match each other,
however they are written. Stand-ins keep the length, punctuation, letter case and script
of what they replace; names also keep the gender that their title tells. Stand-ins that
coincide, or that occur in the corpus as real values, are drawn again; after a few draws
they grow, so that there is always a free one.

Everything runs in Spark's own functions. Values meet their stand-ins in a join, never in
a list on the driver, and only documents that hold personal data are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalake.llm.tables import stored, whole_text

def titles(words: str, lower: str = "") -> str:
    """A title as given or in capitals, those in ``lower`` also in lower case, with what
    separates it from the name."""
    forms = [f for w in words.split() for f in dict.fromkeys((w, w.upper()))] + lower.split()
    return rf"(?:{'|'.join(sorted(forms, key=len, reverse=True))})(?:\.\s?|\s)"


ACADEMIC = titles("Dr Prof Doctor Professor Doktor Docteur Professeur Doctora Profesor Profesora Dott Dottore Dottoressa Доктор Профессор", "dr prof доктор профессор")
FEMALE = titles("Mrs Ms Miss Madam Lady Dame Frau Madame Mme Mademoiselle Mlle Señora Sra Señorita Srta Doña Signora Signorina Госпожа Г-жа", "mrs госпожа г-жа") + f"(?:{ACADEMIC})*+"
MALE = titles("Mr Mister Sir Lord Herr Herrn Monsieur Señor Sr Don Signor Signore Господин Г-н", "mr господин г-н") + f"(?:{ACADEMIC})*+"
PERSON = f"(?:{ACADEMIC})++"
LABEL = (
    r"(?:pass(?:word|wd|phrase|code)|pwd|passwort|kennwort|contraseña|mot de passe|пароль|token|secret|"
    r"(?:api|access|secret|private|auth|account|encryption)[ _-]?key)"
)
SECRET = rf"(?iu:{LABEL})[\"']?\s{{0,9}}(?::=|=>|[=:])\s{{0,9}}"
# a quoted value may hold spaces; a value without letters and digits is a mask, not a secret
HIDDEN = r"(?:\"(?=[^\"\n]*[\p{L}\p{N}])[^\"\n]+\"|'(?=[^'\n]*[\p{L}\p{N}])[^'\n]+'|[\"']?(?=[^\s\"']*[\p{L}\p{N}])[^\s\"]+)"
NATIONAL = "|".join([
    r"(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",  # (212) 555-0123
    r"0\d(?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4})",  # 01 23 45 67 89
    r"(?:\(0\d{1,4}\) ?|0\d{2,4}[ /-])(?=(?:[ -]?\d){5})\d{2,8}(?:[ -]\d{2,8}){0,3}+",  # 030/1234567
    r"8[ -]?(?:\(\d{3}\)|\d{3})[ -]?\d{3}[ -]\d\d[ -]\d\d",  # 8 (495) 123-45-67
    r"00[1-9]\d{0,2}[ -]?(?:\(\d{1,4}\)[ -]?)?\d{2,4}(?:[ -]?\d{2,4}){1,4}",  # 0049 30 1234567
])
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "phone": rf"(?:(?<![\w+])\+\d{{1,3}}[ -]?(?:\(\d{{1,4}}\)[ -]?)?\d{{2,4}}(?:[ -]?\d{{2,4}}){{1,4}}(?!\w)|(?<![\w+./-])(?=[(\d])(?:{NATIONAL})(?![\w/]|[.-]\d))",
    "address": r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d)",
    "card": r"(?<![\w-])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{3,4}(?![\w-])",
    "key": r"(?<!\w)AKIA[0-9A-Z]{16}(?!\w)",
    "secret": rf"{SECRET}{HIDDEN}",
    "female": rf"(?<![\p{{L}}]){FEMALE}\p{{Lu}}[\p{{L}}-]+",
    "male": rf"(?<![\p{{L}}]){MALE}\p{{Lu}}[\p{{L}}-]+",
    "person": rf"(?<![\p{{L}}]){PERSON}\p{{Lu}}[\p{{L}}-]+",
}
ANY = "|".join(PATTERNS.values())
LEAD = rf"^(?:{SECRET}|{FEMALE}|{MALE}|{PERSON})"
MARKS = r"[^\p{L}\p{N}]"
HEX = "0123456789abcdef"
DIGITS, CONSONANTS, VOWELS = "0123456789012345", "bcdfghklmnprstvz", "aeiouaeiouaeioua"
CYRILLIC_CONSONANTS, CYRILLIC_VOWELS = "бвгдзклмнпрстфхц", "аеиоуаеиоуаеиоуа"
LONGER_FROM = 4  # draws after which a stand-in grows to be distinct


def kind_of(match: Column) -> Column:
    kind = F.lit(None)
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(match.rlike(rf"^(?:{pattern})$"), name).otherwise(kind)
    return kind


def bare(value: Column) -> Column:
    """Letters and digits only, in lower case: one form for all spellings of a value."""
    return F.lower(F.regexp_replace(value, MARKS, ""))


def stand_in(kind: Column, value: Column, draw: Column, secret: str) -> Column:
    """The stand-in of a value: letters for letters, digits for digits."""
    seed = F.concat_ws("\x1f", F.lit(secret), bare(value), draw.cast("string"))
    stream = F.concat(F.sha2(seed, 256), F.sha2(F.concat(seed, F.lit("+")), 256))
    name = kind.isin("female", "male", "person")

    def pick(i: Column, alphabet: str) -> Column:
        return F.translate(F.substring(stream, i % 128 + 1, F.lit(1)), HEX, alphabet)

    def replaced(c: Column, place: Column) -> Column:
        i = F.char_length(F.regexp_replace(F.substring(value, F.lit(1), place), MARKS, ""))  # marks do not count
        lower, odd = F.lower(c), i % 2 == 1
        latin = F.when(name & odd, pick(i, VOWELS)).when((kind == "secret") & lower.rlike("[a-f]"), pick(i, "abcdefabcdefabcd")).otherwise(pick(i, CONSONANTS))
        cyrillic = F.when(odd, pick(i, CYRILLIC_VOWELS)).otherwise(pick(i, CYRILLIC_CONSONANTS))
        letter = F.when(lower.rlike(r"\p{IsCyrillic}"), cyrillic).otherwise(latin)
        cased = F.when(c == lower, letter).otherwise(F.upper(letter))
        return F.when(c.rlike(r"\p{N}"), pick(i, DIGITS)).when(c.rlike(r"\p{L}"), cased).otherwise(c)

    def octet(i: int) -> Column:
        return F.conv(F.substring(stream, 2 * i + 1, 2), 16, 10)

    def keep(start: Column, end: Column) -> Column:
        """The replaced value with its own first and last characters."""
        middle = F.substring(free, F.char_length(start) + 1, F.char_length(value) - F.char_length(start) - F.char_length(end))
        return F.concat(start, middle, more, end)

    free = F.array_join(F.transform(F.split(value, ""), replaced), "")
    russian = value.rlike(r"\p{IsCyrillic}")
    ending = F.when(kind == "female", F.when(russian, "а").otherwise("a")).when(kind == "male", F.when(russian, "н").otherwise("o")).otherwise(F.when(russian, "и").otherwise("i"))
    grown = F.when(kind.isin("phone", "card"), F.translate(stream, HEX, DIGITS)).when(russian, F.translate(stream, HEX, CYRILLIC_CONSONANTS)).otherwise(F.translate(stream, HEX, CONSONANTS))
    more = F.substring(grown, F.lit(78), F.greatest(F.lit(0), draw - LONGER_FROM + 1))
    more = F.when(kind == "key", F.upper(more)).otherwise(more)
    nothing = F.lit("")
    return (
        F.when((kind == "address") & (draw >= LONGER_FROM), F.concat(F.lit("fd00::"), F.regexp_replace(F.substring(stream, 1, 16), "(.{4})(?=.)", "$1:")))
        .when(kind == "address", F.concat_ws(".", F.lit("10"), octet(0), octet(1), octet(2)))
        .when(kind == "email", keep(nothing, F.regexp_extract(value, r"\.\p{L}+$", 0)))
        .when(kind == "phone", keep(F.regexp_extract(value, r"^[+(]*\d", 0), nothing))
        .when(kind == "key", keep(F.lit("AKIA"), nothing))
        .when(name, F.concat(F.substring(free, F.lit(1), F.char_length(value) - 1), more, ending))
        .otherwise(keep(nothing, F.regexp_extract(value, rf"{MARKS}*$", 0)))
    )


def draw_stand_ins(found: DataFrame, secret: str) -> DataFrame:
    """``match, replacement`` for the distinct matches in ``found``."""
    lead = F.regexp_extract("match", LEAD, 0)
    value = F.substring(F.col("match"), F.char_length("lead") + 1, F.char_length("match"))
    values = stored(
        found.select("match").distinct().withColumn("kind", kind_of(F.col("match"))).withColumn("lead", lead).withColumn("value", value)
        .withColumn("same", bare(F.col("value"))),
        "personal-values",
    )
    draws = values.select("same").distinct().withColumn("draw", F.lit(0))
    while True:
        drawn = stored(
            values.join(draws, "same").withColumn("new", stand_in(F.col("kind"), F.col("value"), F.col("draw"), secret)).withColumn("new_same", bare(F.col("new"))),
            "stand-ins",
        )
        # several values with one stand-in: the first keeps it
        rank = F.dense_rank().over(Window.partitionBy("new_same").orderBy("same"))
        doubled = drawn.select("same", "new_same").distinct().withColumn("rank", rank).where("rank > 1").select("same")
        real = drawn.join(values.select(F.col("same").alias("new_same")), "new_same", "left_semi").select("same")
        again = stored(doubled.union(real).distinct(), "stand-ins-to-redraw")
        if again.isEmpty():
            return drawn.select("match", F.concat("lead", "new").alias("replacement"))
        redrawn = again.withColumn("more", F.lit(1))
        draws = drawn.select("same", "draw").distinct().join(redrawn, "same", "left").select("same", (F.col("draw") + F.coalesce("more", F.lit(0))).alias("draw"))


def replace_personal_data(docs: DataFrame, secret: str) -> DataFrame:
    """The documents with replaced ``text`` and the number of replacements, ``replaced``.

    All other columns stay; one named ``replaced`` is overwritten. Null texts stay null.
    The same ``secret`` gives the same stand-ins unless new values clash with them.
    """
    columns = [c for c in docs.columns if c != "replaced"]
    text, pattern = whole_text(), F.lit(ANY)
    clean = docs.where(~text.rlike(ANY)).select(*columns, F.lit(0).alias("replaced"))
    touched = stored(
        docs.where(text.rlike(ANY)).select(F.struct(*columns).alias("doc"), F.regexp_extract_all("text", pattern, F.lit(0)).alias("matches"))
        .withColumn("row", F.monotonically_increasing_id()),
        "texts-with-personal-data",
    )
    found = touched.select("row", F.posexplode("matches").alias("place", "match"))
    by_row = (
        found.join(draw_stand_ins(found, secret), "match")
        .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("place", "replacement"))).alias("new"))
    )
    between = F.split("doc.text", ANY, -1)
    joined = F.concat(F.array_join(F.zip_with(F.slice(between, 1, F.size("new")), "new", lambda t, n: F.concat(t, n["replacement"])), ""), F.element_at(between, -1))
    replaced = touched.join(by_row, "row").withColumn("joined", joined)
    return clean.unionByName(
        replaced.select(*[F.col("joined").alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in columns], F.size("new").alias("replaced"))
    )
