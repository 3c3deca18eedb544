"""Personal data replaced by keyed surrogates of the same type, in DataFrame expressions alone.

The same person, number or address gets the same surrogate everywhere, and different ones get
different surrogates.  E-mail addresses, phone, card and identity numbers keep their format;
names found after a title are replaced word by word, at their untitled mentions in the same text
too, and keep the name's script and the title's gender: after a title for anyone, that of a known
given name or a name's ending, or else a name that anyone may have.
"""

from __future__ import annotations

import random
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.llm.texts import saved

_MALE = "Mr|Herr|Monsieur|Señor|Sr|Sir|Lord|г-н|господин|κύριος|Κύριος|κος"
_FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Mlle|Lady|Dame|г-жа|госпожа|κυρία|Κυρία|κα"
_TITLES = rf"{_FEMALE}|{_MALE}|Dr|Doctor|Prof|Professor|Rev|д-р|проф|Δρ"
_INITIALS = r"(?:\p{Lu}\. ?)*"
_WORD = r"\p{Lu}\p{L}+(?:['’-]\p{L}{2,})*|\p{Lu}['’]\p{L}{2,}(?:-\p{L}{2,})*"
_PARTICLES = "(?:(?:von|van|der|den|de|del|della|la|le|da|di|du|dos|y|zu|bin|al) )*"
# Java patterns by type; earlier ones win where two start at one place.
PATTERNS = {
    "email": r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ipv6": r"(?<![\w:.])(?=[\w:]*\d)[0-9A-Fa-f]{4}:(?:(?:[0-9A-Fa-f]{1,4}:){6}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){0,5}(?:(?::[0-9A-Fa-f]{1,4}){1,6}|:))(?![\w:])",
    "iban": r"(?<!\w)[A-Z]{2}\d{2} ?[A-Z0-9]{4}(?: ?\d{4}){2,6}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "phone": r"(?<!\w)\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,3}(?!\d)|(?<!\w)\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\d)",
    "card": r"(?<!\d)\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?!\d)",
    "id": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "name": rf"(?<!\p{{L}})(?:(?:{_TITLES})\.? )+{_PARTICLES}{_INITIALS}(?:{_WORD})(?: {_PARTICLES}{_INITIALS}(?:{_WORD}))*",
}
# Given names by gender and script, and syllables that family names are built from.
NAMES = {
    "male latin": "Adam Bruno Carl David Emil Felix Georg Hugo Ivan Jonas Karl Leo Martin Noel Oscar Paul",
    "female latin": "Anna Berta Clara Diana Elena Flora Greta Helen Irene Julia Karin Laura Maria Nora Olga Paula",
    "neutral latin": "Alex Ariel Ashley Casey Charlie Dominique Jamie Jordan Kim Morgan Quinn Robin Sam Sascha Taylor Toni",
    "male cyrillic": "Антон Борис Вадим Глеб Денис Егор Захар Игорь Кирилл Лев Максим Никита Олег Павел Роман Семён",
    "female cyrillic": "Анна Белла Вера Галина Дарья Елена Жанна Зоя Ирина Клара Лидия Мария Нина Ольга Полина Раиса",
    "male greek": "Αντώνης Βασίλης Γιάννης Γιώργος Δημήτρης Ηλίας Θανάσης Κώστας Λευτέρης Μιχάλης Νίκος Πέτρος Σπύρος Στέλιος Τάσος Χρήστος",
    "female greek": "Αγγελική Άννα Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Ζωή Ιωάννα Κατερίνα Μαρία Νίκη Ουρανία Παναγιώτα Σοφία Χριστίνα",
}
# More common given names, by which the gender is known where the title leaves it open.
KNOWN = {
    "male": "Ahmed Alexander Andrew Anthony Antonio Carlos Charles Christopher Daniel Edward François George Giovanni Hans Henry Jack Jacques James "
            "Jean John Jorge José Joseph Juan Klaus Luis Marco Mark Michael Mohammed Peter Pierre Richard Robert Stephen Steven Thomas Tom Wolfgang William",
    "female": "Alice Amanda Barbara Carmen Catherine Charlotte Chiara Christine Claire Elizabeth Emily Emma Eva Fatima Francesca Giulia Hannah Ingrid "
              "Isabel Jane Jennifer Jessica Kate Linda Lisa Lucia Margaret Marie Mary Monika Nancy Patricia Rosa Ruth Sarah Sofia Susan Teresa Ursula Victoria",
}
SYLLABLES = {
    "latin": "bar den fal gor hal kel lin mar nor pel ros san tor val wen zim",
    "cyrillic": "бар ден фал гор хал кел лин мар нор пел рос сан тор вал вен зим",
    "greek": "βαρ δεν φαλ γορ χαλ κελ λιν μαρ νορ πελ ροσ σαν τορ βαλ βεν ζιμ",
}


def _may_hold_data(text: Column) -> Column:
    """Whether ``text`` has a digit, an at sign or a title, as every entity does; a cheap test before the patterns."""
    return reduce(or_, [text.contains(title) for title in _TITLES.split("|")], text.rlike("[0-9@]"))


def _kind(entity: Column) -> Column:
    kind = F.lit("name")
    for name in reversed([n for n in PATTERNS if n != "name"]):
        kind = F.when(entity.rlike(f"^(?:{PATTERNS[name]})$"), name).otherwise(kind)
    return kind


def _identity(kind: Column, entity: Column) -> Column:
    """What two spellings of one entity share: digits of numbers, lower-case letters of the rest."""
    return (F.when(kind.isin("phone", "card", "id"), F.regexp_replace(entity, r"\D", ""))
            .when(kind == "iban", F.lower(F.replace(entity, F.lit(" "), F.lit("")))).otherwise(F.lower(entity)))


def _picks(digest: Column, at: int, words: str) -> Column:
    """One of sixteen words, by a hex digit of the digest."""
    return F.element_at(F.lit(words.split()), F.conv(F.substring(digest, at, 1), 16, 10).cast("int") + 1)


def _candidate(kind: Column, identity: Column, role: Column, digest: Column, attempt: int) -> Column:
    """The surrogate's identity: digits, an address, or a word of a name, all lower case."""
    letters, digits = F.translate(digest, "0123456789", "ghijkmnpqr"), F.translate(digest, "abcdef", "246813")
    spelled = F.array_join(F.transform(F.split(identity, ""), lambda c, i: (
        F.when(c.rlike("[a-z]"), F.substring(letters, i % 64 + 1, F.lit(1)))
        .when(c.rlike("[0-9]"), F.substring(digits, i % 64 + 1, F.lit(1))).otherwise(c))), "")
    octets = F.concat_ws(".", *(F.conv(F.substring(digest, 2 * i + 1, 2), 16, 10) for i in range(4)))
    names = F.lit(None).cast("string")
    hexed = F.array_join(F.transform(F.split(identity, ""), lambda c, i: F.when(c == ":", c).otherwise(F.substring(digest, i % 64 + 1, F.lit(1)))), "")
    for script, letters_of in (("latin", None), ("cyrillic", r"\p{IsCyrillic}"), ("greek", r"\p{IsGreek}")):
        family = F.concat(*(_picks(digest, 10 + i, SYLLABLES[script]) for i in range(3 + attempt // 2)))
        given = F.when(role == "given female", _picks(digest, 1, NAMES[f"female {script}"])).otherwise(_picks(digest, 1, NAMES[f"male {script}"]))
        if script == "latin":
            given = F.when(role == "given neutral", _picks(digest, 1, NAMES["neutral latin"])).otherwise(given)
        longer = [_picks(digest, 30 + i, SYLLABLES[script]) for i in range(attempt)]
        name = F.lower(F.when(role == "only", family).otherwise(F.concat(given, *longer)))
        names = name if letters_of is None else F.when(identity.rlike(letters_of), name).otherwise(names)
    account = F.concat(F.substring(identity, 1, 2), F.substring(spelled, 3, 40))  # the country stays
    return F.when(kind == "ip", octets).when(kind == "ipv6", hexed).when(kind == "iban", account).when(kind == "name", names).otherwise(spelled)


def _rendered(kind: Column, entity: Column, surrogate: Column) -> Column:
    """The surrogate in the entity's own format: digits in their places, letters in their case."""
    def digit(c: Column, i: Column) -> Column:
        before = F.length(F.regexp_replace(F.substring(entity, F.lit(1), i + 1), r"\D", ""))
        return F.when(c.rlike(r"\d"), F.substring(surrogate, before, F.lit(1))).otherwise(c)

    def letter(c: Column, i: Column) -> Column:
        own = F.substring(surrogate, i + 1, F.lit(1))
        return F.when(c != F.lower(c), F.upper(own)).otherwise(own)

    def spaced(c: Column, i: Column) -> Column:
        before = F.length(F.replace(F.substring(entity, F.lit(1), i + 1), F.lit(" "), F.lit("")))
        return F.when(c == " ", c).otherwise(F.upper(F.substring(surrogate, before, F.lit(1))))

    chars = F.split(entity, "")
    return (F.when(kind.isin("phone", "card", "id"), F.array_join(F.transform(chars, digit), ""))
            .when(kind == "iban", F.array_join(F.transform(chars, spaced), ""))
            .when(kind.isin("email", "ipv6"), F.array_join(F.transform(chars, letter), "")).otherwise(surrogate))


def _gender(name: Column) -> Column:
    """The gender of a given name in lower case, by common names or by the endings that Greek and Slavic names have."""
    known = {g: [n.lower() for n in f"{NAMES[f'{g} latin']} {KNOWN[g]}".split()] for g in ("female", "male")}
    return (F.when(name.isin(known["female"]) | name.rlike(r"^\p{IsGreek}.*[^ςs]$|^\p{IsCyrillic}.*[ая]$"), "female")
            .when(name.isin(known["male"]) | name.rlike(r"^[\p{IsGreek}\p{IsCyrillic}]"), "male").otherwise("neutral"))


def _name_words(name: Column) -> Column:
    """The words of a name after its titles, in lower case, each with its role: given, with a gender, or only a family name."""
    titles = rf"^(?:(?:{_TITLES})\.? )+"
    words = F.regexp_extract_all(F.regexp_replace(name, titles, ""), F.lit(_WORD), F.lit(0))
    female, male = (name.rlike(rf"^(?:(?:{_TITLES})\.? )*(?:{titled})\.? ") for titled in (_FEMALE, _MALE))
    gender = F.when(female, "female").when(male, "male").otherwise(_gender(F.lower(F.get(words, F.lit(0)))))
    return F.transform(words, lambda w, i: F.struct(
        F.lower(w).alias("entity"), F.when(i < F.size(words) - 1, F.concat(F.lit("given "), gender)).otherwise("only").alias("role")))


def _renamed(text: Column, surrogates: Column, key: str) -> Column:
    """``text`` with the words that have surrogates replaced, and other letters for the initials before them."""
    own, other = "", ""
    for first, last in ("AZ", "ÀÖ", "ØÞ", "АЯ", "ΑΡ", "ΣΩ"):
        letters = [chr(c) for c in range(ord(first), ord(last) + 1)]
        random.Random(f"{key} {first}").shuffle(letters)
        own, other = own + "".join(letters), other + "".join(letters[1:] + letters[:1])
    pattern = rf"(?<!\p{{L}}){_INITIALS}(?:{_WORD})"

    def word(token: Column) -> Column:
        initials = F.regexp_extract(token, rf"^{_INITIALS}", 0)
        plain = F.substring(token, F.length(initials) + 1, F.length(token))
        new = F.element_at(surrogates, F.lower(plain))
        return F.when(new.isNull(), token).otherwise(F.concat(F.translate(initials, own, other), F.when(plain == F.upper(plain), F.upper(new)).otherwise(F.initcap(new))))

    tokens = F.concat(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.array(F.lit("")))
    return F.array_join(F.zip_with(F.split(text, pattern, -1), tokens, lambda a, t: F.concat(a, word(t))), "")


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """``entity, surrogate`` for each distinct value of the column ``entity``; ``role`` says how a word of a name is used.

    A surrogate that another entity has, or that is itself an entity of the corpus, is drawn
    again with the next attempt until all differ.
    """
    known = saved(entities.where("entity is not null").groupBy("entity").agg(F.min("role").alias("role")).withColumn("kind", _kind(F.col("entity")))
                  .withColumn("identity", _identity(F.col("kind"), F.col("entity"))), "entities")
    waiting = known.groupBy("kind", "identity").agg(F.min("role").alias("role"))
    originals = waiting.select("kind", F.col("identity").alias("candidate"))
    settled, attempt = None, 0
    while settled is None or not waiting.isEmpty():
        digest = F.sha2(F.concat_ws("\n", F.lit(key), "kind", "identity", F.lit(str(attempt))), 256)
        drawn = saved(waiting.withColumn("candidate", _candidate(F.col("kind"), F.col("identity"), F.col("role"), digest, attempt)), "drawn")
        taken = originals if settled is None else originals.union(settled.select("kind", "candidate"))
        winners = drawn.groupBy("kind", "candidate").agg(F.min("identity").alias("identity")).join(taken, ["kind", "candidate"], "left_anti")
        settled = saved(winners if settled is None else settled.unionByName(winners), "settled")
        waiting = saved(waiting.join(settled, ["kind", "identity"], "left_anti"), "waiting")
        attempt += 1
    return known.join(settled, ["kind", "identity"]).select(
        "entity", _rendered(F.col("kind"), F.col("entity"), F.col("candidate")).alias("surrogate"))


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text_col`` replaced; all other columns and rows stay.

    ``key`` decides the surrogates: one key gives one mapping on every run over the same corpus.
    Null texts stay null.  Only rows with personal data are shuffled.  Other columns may have any
    names, and repeated rows stay repeated.
    """
    pattern = "|".join(f"(?:{p})" for p in PATTERNS.values()).replace(r"([ -]?)\d{4}\1\d{4}\1", r"(?:\d{8}|[ -]\d{4}[ -]\d{4}[ -])")
    text = F.col(text_col)
    has_data = F.coalesce(_may_hold_data(text) & text.rlike(pattern), F.lit(False))
    numbers = pattern[:pattern.index(f"|(?:{PATTERNS['name']})")]
    found, names = (F.regexp_extract_all(text, F.lit(p), F.lit(0)) for p in (numbers, PATTERNS["name"]))
    own = "_" * (1 + max(map(len, docs.columns)))  # longer than any name that ``docs`` has
    row, table, named = f"{own}row", f"{own}surrogates", f"{own}named"
    holding = docs.where(has_data).withColumn(row, F.xxhash64(text))
    each = F.concat(F.transform(found, lambda e: F.struct(e.alias("entity"), F.lit("").alias("role"))), F.flatten(F.transform(names, _name_words)))
    entities = saved(holding.select(row, F.explode(F.array_distinct(each)).alias("e")).select(row, "e.*").distinct(), "found")
    surrogates = surrogate_table(entities.select("entity", "role"), key)
    of_row = (entities.join(surrogates, "entity").groupBy(row)
              .agg(F.map_from_entries(F.collect_set(F.struct("entity", "surrogate"))).alias(table), F.max(F.col("role") != "").alias(named)))
    between = F.split(text, numbers, -1)
    between = F.when(F.col(named), F.transform(between, lambda a: _renamed(a, F.col(table), key))).otherwise(between)
    replaced = F.array_join(F.zip_with(between, found, lambda a, e: F.concat(a, F.coalesce(F.element_at(table, e), F.lit("")))), "")
    return (holding.join(of_row, row).withColumn(text_col, replaced).select(*docs.columns)
            .union(docs.where(~has_data)))
