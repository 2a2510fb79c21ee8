"""Personal data replaced by surrogates of the same kind.

E-mail addresses, phone numbers, IP addresses, card numbers, secret tokens and names after a form of
address are found by one pattern. Each distinct entity gets one surrogate from a keyed hash, so it
reads the same wherever the entity occurs, while nobody without the key can tell which entity it was.
Surrogates keep the form: separators, letter case, length, script, a card's check sum, the gender that
the form of address shows. Surrogates that two entities share, or that are themselves entities of the
corpus, are drawn again until all are distinct.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripsense.session import checkpoint_dir

#: Kinds of entities and their patterns, the most specific first.
PATTERNS = {
    "email": r"[\p{L}\p{M}\p{N}._%+-]+@[\p{L}\p{M}\p{N}-]+(?:\.[\p{L}\p{M}\p{N}-]+)+",
    "token": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])[A-Za-z0-9_-]{32,}(?![A-Za-z0-9_-])",
    "ip": r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?![0-9]|\.[0-9])",
    "card": r"(?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}(?![0-9])",
    "phone": r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])|\+[0-9]{8,15}(?![0-9])",
    "name": r"(?<!\p{L})(?:Mrs?|Ms|Mme|Herr|Frau|Señora?|г-н|г-жа)\.? \p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)?",
}
PATTERN = "|".join(f"(?:{p})" for p in PATTERNS.values())

#: Given names by script and gender, for entities whose form of address shows the gender.
GIVEN_NAMES = {
    ("latin", "female"): ["Alma", "Clara", "Elena", "Emma", "Greta", "Ines", "Julia", "Laura", "Maria", "Nora"],
    ("latin", "male"): ["Anton", "Bruno", "David", "Emil", "Felix", "Hugo", "Leon", "Martin", "Oscar", "Victor"],
    ("cyrillic", "female"): ["Алина", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Нина", "Ольга"],
    ("cyrillic", "male"): ["Антон", "Борис", "Виктор", "Денис", "Иван", "Максим", "Олег", "Павел"],
}
FAMILY_SYLLABLES = {
    "latin": ["ba", "den", "far", "gol", "hem", "kin", "lor", "mar", "nes", "pol", "ris", "san", "tor", "ul", "ver", "win"],
    "cyrillic": ["ба", "вер", "гол", "дан", "жар", "зим", "кор", "лес", "мар", "нов", "пет", "рос", "сан", "тих", "фед", "чер"],
}

#: Letters that replace those of a script; a letter of any other script becomes a Latin one.
LETTERS = {
    "Cyrillic": "абвгдежзиклмнопрстуфхцчшэюя",
    "Greek": "αβγδεζηθικλμνξοπρτυφχψω",
    "Arabic": "ابتثجحخدذرزسشصضطظعغفقكلمنهوي",
    "Hebrew": "אבגדהוזחטיכלמנסעפצקרשת",
    "Han": "安白成大东方高光海和华江金开林明南平青山水天文西新阳永中",
}


def _is(kind: str) -> Column:
    return F.col("entity").rlike(f"^(?:{PATTERNS[kind]})$")


def _canonical(entity: Column, kind: Column) -> Column:
    """What equal entities have in common whatever their form: digits of numbers, lower case of the rest."""
    digits = F.regexp_replace(entity, "[^0-9]", "")
    return F.concat(kind, F.lit(":"), F.when(kind.isin("card", "phone"), digits)
                    .when(kind == "token", entity).otherwise(F.lower(entity)))


def _draw(key: str, *parts: Column) -> Column:
    """Hexadecimal digits that depend on the key and the parts alone."""
    return F.sha2(F.concat_ws("\x1f", F.lit(key), *parts), 256)


def _number(digits: Column, at: int, below: int) -> Column:
    return F.conv(F.substring(digits, at, 7), 16, 10).cast("long") % below


def _in_form(text: Column, digits: Column) -> Column:
    """Replace letters, their marks and digits one by one, keeping script and case where known, and all else."""
    def new(c: Column, i: Column) -> Column:
        drawn = _at(digits, i)
        latin = F.char(drawn % 26 + 97)
        out = F.when(c.rlike("^[0-9]$"), (drawn % 10).cast("string")).when(c.rlike("^[a-z]$"), latin)
        out = out.when(c.rlike("^[A-Z]$"), F.upper(latin)).when(~c.rlike("^[\\p{L}\\p{M}\\p{N}]$"), c)
        for script, letters in LETTERS.items():
            letter = F.substring(F.lit(letters), (drawn % len(letters) + 1).cast("int"), 1)
            out = out.when(c.rlike(f"^[\\p{{Is{script}}}&&\\p{{L}}]$"), F.when(c.rlike("^\\p{Lu}$"), F.upper(letter)).otherwise(letter))
        return out.when(c.rlike("^\\p{N}$"), (drawn % 10).cast("string")).when(c.rlike("^\\p{Lu}$"), F.upper(latin)).otherwise(latin)

    return F.array_join(F.transform(F.split(text, ""), new), "")


def _longer(text: Column, digits: Column, attempt: Column) -> Column:
    """Lengthen what is still taken after three new draws, and at once what has nothing to replace."""
    more = F.when(text.rlike("[\\p{L}\\p{N}]"), F.greatest(attempt - 3, F.lit(0))).otherwise(attempt)
    return F.concat(text, F.substr(F.translate(digits, "0123456789", "ghijklmnop"), F.lit(1), more))


def _at(digits: Column, i: Column) -> Column:
    """A number below 65536 for each place; the draw is hashed again for every 16 places."""
    block = F.sha2(F.concat(digits, (i / 16).cast("int").cast("string")), 256)
    return F.conv(F.substr(block, (i % 16) * 4 + 1, F.lit(4)), 16, 10).cast("long")


def _check_sum(digits: Column) -> Column:
    """Luhn sum modulo 10 of a string of digits."""
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), lambda c, i: (
        F.when(i % 2 == 0, c.cast("int")).otherwise((c.cast("int") * 2 / 10).cast("int") + c.cast("int") * 2 % 10))),
        F.lit(0), lambda a, b: a + b) % 10


def _bare(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _with_check_sum(number: Column, surrogate: Column) -> Column:
    """Set the last digit so that the check sum is that of the number."""
    last = F.right(surrogate, F.lit(1)).cast("int")
    fixed = F.pmod(last + _check_sum(number) - _check_sum(surrogate), F.lit(10))
    return F.concat(F.substr(surrogate, F.lit(1), F.length(surrogate) - 1), fixed.cast("string"))


def _laid_out(text: Column, digits: Column) -> Column:
    """Put new digits in the places of the old ones."""
    return F.array_join(F.transform(F.split(text, ""), lambda c, i: F.when(
        c.rlike("^[0-9]$"), F.substr(digits, F.length(_bare(F.substr(text, F.lit(1), i))) + 1, F.lit(1))).otherwise(c)), "")


def _name(entity: Column, digits: Column, attempt: Column) -> Column:
    """A name in the entity's script, with a given name of the gender that the form of address shows."""
    address = F.regexp_extract(entity, r"^(\S+ )", 1)
    female = address.rlike("^(?:Mrs|Ms|Mme|Frau|Señora|г-жа)")
    cyrillic = entity.rlike("\\p{IsCyrillic}")

    def pick(words: list[str], at: int) -> Column:
        return F.element_at(F.array(*map(F.lit, words)), (_number(digits, at, len(words)) + 1).cast("int"))

    def full(script: str) -> Column:
        given = F.when(female, pick(GIVEN_NAMES[script, "female"], 1)).otherwise(pick(GIVEN_NAMES[script, "male"], 1))
        family = F.initcap(F.concat(*(pick(FAMILY_SYLLABLES[script], 8 + 7 * k) for k in range(4)),
                                    F.when(attempt > 3, pick(FAMILY_SYLLABLES[script], 40)).otherwise("")))
        return F.when(entity.rlike(r"^\S+ \S+ \S+$"), F.concat(given, F.lit(" "), family)).otherwise(family)

    return F.concat(address, F.when(cyrillic, full("cyrillic")).otherwise(full("latin")))


def _surrogate(key: str) -> Column:
    entity, kind = F.col("entity"), F.col("kind")
    digits = _draw(key, F.col("canonical"), F.col("attempt").cast("string"))
    host = F.substring_index(entity, "@", -1)
    top = F.substring_index(host, ".", -1)
    site = F.substr(host, F.lit(1), F.length(host) - F.length(top) - 1)
    attempt = F.col("attempt")
    email = F.concat(_longer(_in_form(F.substring_index(entity, "@", 1), digits), digits, attempt), F.lit("@"),
                     _in_form(site, _draw(key, F.lower(host))), F.lit("."), top)
    octets = F.array_join(F.array(*((_number(digits, 1 + 7 * k, 254) + 1).cast("string") for k in range(4))), ".")
    abroad = F.regexp_extract(entity, r"^(\+[0-9]{1,3}[ .-])?", 1)
    local = F.substr(entity, F.length(abroad) + 1)
    phone = F.concat(abroad, _laid_out(local, _in_form(_bare(local), digits)))
    card = _laid_out(entity, _with_check_sum(_bare(entity), _in_form(_bare(entity), digits)))
    token = F.when(entity.rlike("^[0-9a-f]+$"), F.substr(F.concat(digits, F.sha2(digits, 256)), F.lit(1), F.length(entity))) \
        .when(entity.rlike("^[0-9A-F]+$"), F.upper(F.substr(F.concat(digits, F.sha2(digits, 256)), F.lit(1), F.length(entity)))) \
        .otherwise(_longer(_in_form(entity, digits), digits, attempt))
    return (
        F.when(kind == "email", email).when(kind == "ip", octets).when(kind == "phone", phone)
        .when(kind == "card", card)
        .when(kind == "name", _name(entity, digits, attempt)).otherwise(token)
    )


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """One distinct surrogate per entity: ``entity``, ``surrogate``.

    Forms of one entity (letter case of an address, separators of a number) get one surrogate in their own
    forms. Where different entities draw the same surrogate, or one that occurs as an entity, all but the
    first of them draw again.
    """
    checkpoint_dir(entities.sparkSession)
    kind = reduce(lambda rest, k: F.when(_is(k), k).otherwise(rest), reversed(list(PATTERNS)[:-1]), F.lit("name"))
    known = entities.select("entity").distinct().withColumn("kind", kind).withColumn(
        "canonical", _canonical(F.col("entity"), F.col("kind"))).checkpoint()
    taken = known.select(F.col("canonical").alias("drawn")).distinct()
    open_rows = known.withColumn("attempt", F.lit(0)).withColumn("surrogate", _surrogate(key)).checkpoint()
    while True:
        drawn = open_rows.withColumn("drawn", _canonical(F.col("surrogate"), F.col("kind")))
        first = drawn.groupBy("drawn").agg(F.min("canonical").alias("holder"))
        real = taken.withColumn("real", F.lit(True))
        judged = drawn.join(first, "drawn").join(real, "drawn", "left")
        clash = F.col("real").isNotNull() | (F.col("holder") != F.col("canonical"))
        if judged.where(clash).isEmpty():
            return open_rows.select("entity", "surrogate")
        again = judged.withColumn("attempt", F.col("attempt") + clash.cast("int")).withColumn(
            "surrogate", F.when(clash, _surrogate(key)).otherwise(F.col("surrogate")))
        open_rows = again.select("entity", "kind", "canonical", "attempt", "surrogate").checkpoint()


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace every entity of every whole text by its surrogate.

    Takes ``doc_id`` and ``text`` (other columns are ignored) and returns one row per input row: ``doc_id``,
    ``text`` and ``n_replaced``. ``key`` is the secret that decides the surrogates; the same key gives the same
    ones for the same table. Null texts stay null; texts without entities stay as they are.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    found = rows.select("text_key", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(PATTERN), F.lit(0))))
                        .alias("entity")).distinct().checkpoint()
    table = surrogate_table(found, key)
    maps = found.join(table, "entity").groupBy(F.col("text_key").alias("map_key")).agg(
        F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias("surrogates"))
    entities = F.regexp_extract_all("text", F.lit(PATTERN), F.lit(0))
    new = F.transform("entities", lambda e: F.element_at("surrogates", e))
    return (
        rows.join(maps, F.col("text_key") == F.col("map_key"), "left")
        .withColumn("entities", F.when(F.col("surrogates").isNotNull(), entities))
        .select("doc_id", F.when(F.col("entities").isNull(), F.col("text")).otherwise(F.array_join(F.flatten(F.zip_with(
            F.split("text", PATTERN), new, lambda between, e: F.array(between, F.coalesce(e, F.lit(""))))), "")).alias("text"),
            F.coalesce(F.size("entities"), F.lit(0)).cast("long").alias("n_replaced"))
    )
