"""Surrogates for personal data: replace what identifies people by invented values.

E-mail and network addresses, telephone, card, account and other long numbers, and names
after a title are found by patterns; other mentions of a found name in its text are replaced
too. Each person's name part, number and address gets one surrogate in the whole corpus,
however it is spelled, drawn from a keyed hash, so texts that mention the same value still agree and nobody
without the key can rebuild the values. A surrogate keeps type and format: digits stay
digits, letters stay letters of the same script and case, separators stay, card numbers
that pass the Luhn check still do, and a name gets another name of the gender that its
title tells. No two values share a surrogate and no surrogate is a value of the corpus:
colliding ones are drawn again until all differ.

All steps are DataFrame functions. Only documents with a finding are shuffled. Null texts
stay null; texts without findings stay as they are, as do all other columns. Repeated rows
are replaced alike. ``n_replaced`` is added, in place of any column of that name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.storage import stored

MALE_TITLES = ["Mr", "Herr", "Monsieur", "Señor", "Sr", "Г-н", "господин", "κύριος"]
FEMALE_TITLES = ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Г-жа", "госпожа", "κυρία"]
OTHER_TITLES = ["Dr", "Prof", "Professor", "Doctor", "Doktor", "Docteur", "Dra", "Доктор", "Профессор", "Δρ"]
TITLES = MALE_TITLES + FEMALE_TITLES + OTHER_TITLES
TITLE = rf"(?:(?:{'|'.join(TITLES)})\.? )+"

#: Invented people's names by script and gender, and surnames by script.
GIVEN_NAMES = {
    ("latin", "male"): "Adam Bruno Carl David Emil Felix Georg Hugo Ivan Jonas Karl Leo Martin Nils Oscar Paul".split(),
    ("latin", "female"): "Alma Berta Clara Diana Emma Flora Greta Helena Ida Julia Klara Laura Maria Nora Olga Petra".split(),
    ("cyrillic", "male"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл".split(),
    ("cyrillic", "female"): "Алла Белла Вера Галина Дарья Елена Ирина Клара".split(),
    ("greek", "male"): "Άρης Γιώργος Δήμος Ηλίας Κώστας Λουκάς Νίκος Πέτρος".split(),
    ("greek", "female"): "Άννα Γεωργία Δάφνη Ελένη Κατερίνα Λυδία Μαρία Νίκη".split(),
}
SURNAMES = {
    "latin": "Adler Becker Conti Duval Ekman Ferrer Garner Hansen Iversen Jansen Keller Lindt Moreau Novak Olsen Perez".split(),
    "cyrillic": "Беленко Гриненко Дорош Зеленко Коваль Марченко Полищук Шевчук".split(),
    "greek": "Βλάχου Δούκα Ζέρβα Κόκκαλη Λάμπρου Μάντζαρη Νικολάου Παππά".split(),
}

#: Patterns by type, tried in this order at each place.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d)",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b(?<=\d[A-Z0-9 ]{6,40})",
    "number": r"(?<![\p{L}\p{N}])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,5}\)[ .-]?)?\d(?:[ .-]?\d){8,18}(?![\p{L}\p{N}])"
              r"|(?<![\p{L}\p{N}])\+?\d{0,3} ?\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<!\d)\d{3}-\d{2}-\d{4}(?!\d)",
    "name": rf"(?<!\p{{L}}){TITLE}\p{{Lu}}\p{{Ll}}[\p{{L}}'-]*(?: \p{{Lu}}\p{{Ll}}[\p{{L}}'-]*)?",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
#: A text without any of these holds no finding; it is much faster to look for.
HINT = (rf"\d[ .)(-]?\d|@|(?=[{''.join(sorted({t[0] for t in TITLES}))}])"
        rf"(?:{'|'.join(TITLES)})")


def _kind(value: Column) -> Column:
    """The type of a found value: the first pattern that it matches as a whole."""
    kind = F.lit("number")
    for name in reversed([n for n in PATTERNS if n != "number"]):
        shape = {"email": "@", "ip": r"^(?:\d{1,3}\.){3}\d{1,3}$", "iban": r"^[A-Z]{2}\d{2}",
                 "name": r"^\p{L}[^@]*\.? \p{Lu}"}[name]
        kind = F.when(value.rlike(shape), name).otherwise(kind)
    return kind


def _same_format(value: Column, digest: Column) -> Column:
    """Other digits and letters in the same places, of the same script and case.

    Separators do not count as places, so all spellings of a number get the same digits.

    Letters of scripts without an alphabet here become Latin ones.
    """
    latin, digits = "bcdfghkmnprstvwz", "0123456789012345"
    alphabets = [(r"\p{N}", digits), (r"\p{L}", latin), (r"\p{IsThai}", "กขคงจชซดตถทนบปผม"),
                 (r"\p{IsDevanagari}", "कखगघचछजझटठडढतथदध"), (r"\p{IsHebrew}", "אבגדהוזחטיכלמנסע"),
                 (r"\p{IsHangul}", "가나다라마바사아자차카타파하고노"), (r"\p{IsKatakana}", "アイウエオカキクケコサシスセソタ"),
                 (r"\p{IsHiragana}", "あいうえおかきくけこさしすせそた"), (r"\p{IsArabic}", "ابتجحدرزسشصطعفكل"),
                 (r"\p{IsHan}", "安北春东方海和江林明南平山天新云"), ("[0-9]", digits), (r"\p{IsLatin}", latin),
                 (r"\p{IsCyrillic}", "абвгдежзиклмнопр"), (r"\p{IsGreek}", "αβγδεζηθικλμνοπρ")]

    def other(char: Column, at: Column) -> Column:
        place = F.length(F.regexp_replace(F.substring(value, F.lit(1), at), r"[^\p{L}\p{N}]", ""))
        drawn = F.substring(digest, place % 64 + 1, F.lit(1))
        result = char
        for shape, letters in alphabets:
            letter = F.translate(drawn, "0123456789abcdef", letters)
            result = F.when(char.rlike(f"^{shape}$"),
                            F.when(char.rlike(r"^\p{Lu}$"), F.upper(letter)).otherwise(letter)).otherwise(result)
        return result

    return F.array_join(F.transform(F.split(value, ""), other), "")


def _pick(names: list[str], digest: Column, at: int) -> Column:
    """One of the names, by a part of the digest."""
    number = F.conv(F.substring(digest, at, 6), 16, 10).cast("long")
    return F.element_at(F.array(*map(F.lit, names)), (number % len(names) + 1).cast("int"))


def _entity(value: Column, kind: Column) -> Column:
    """What all spellings of a value share: digits of numbers, letters and digits of accounts."""
    return F.concat_ws("|", F.when(kind.isin("given", "surname"), "name").otherwise(kind), F.lower(
        F.when(kind == "number", F.regexp_replace(value, r"\D", ""))
        .when(kind == "iban", F.regexp_replace(value, " ", "")).otherwise(value)))


def _other_name(value: Column, kind: Column, female: Column, digest: Column, attempt: Column) -> Column:
    """Another given name or surname; later attempts join a second, invented one."""
    script = F.when(value.rlike(r"\p{IsCyrillic}"), "cyrillic").when(value.rlike(r"\p{IsGreek}"), "greek").otherwise("latin")
    result = F.lit(None).cast("string")
    for (alphabet, gender), given in GIVEN_NAMES.items():
        name = F.when(kind == "given", _pick(given, digest, 1)).otherwise(_pick(SURNAMES[alphabet], digest, 9))
        letters = F.lit({"latin": "abcdef", "cyrillic": "абвгде", "greek": "αβγδεζ"}[alphabet])
        more = F.concat(name, F.lit("-"), F.initcap(_same_format(letters, digest)))
        result = F.when((script == alphabet) & (female == (gender == "female")),
                        F.when(attempt > 0, more).otherwise(name)).otherwise(result)
    return result


def surrogate(value: Column, kind: Column, female: Column, key: str, attempt: Column) -> Column:
    """The invented value for a real one; it depends on the key, the entity and the attempt.

    Short addresses have few others of their form, so later attempts put letters before them.
    """
    digest = F.sha2(F.concat_ws("|", F.lit(key), kind, _entity(value, kind), attempt.cast("string")), 256)
    changed = _same_format(value, digest)
    octet = lambda k: (F.conv(F.substring(digest, 2 * k + 1, 2), 16, 10).cast("int") % 254 + 1).cast("string")
    last_label = F.regexp_extract(value, r"(\.[^.]+)$", 1)
    more = F.when(attempt > 0, F.translate(F.substring(digest, 49, 12), "0123456789abcdef", "bcdfghkmnprstvwz")).otherwise("")
    mail = F.concat(more, _same_format(F.regexp_replace(value, r"\.[^.]+$", ""), digest), last_label)
    digits = lambda text: F.regexp_replace(text, r"\D", "")
    once = lambda make: F.get(F.transform(F.array(changed), make), F.lit(0))
    check = once(lambda text: F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(
        F.substring(text, F.lit(1), F.length(text) - 1), d.cast("string"))),
        lambda number: F.call_function("luhn_check", digits(number))))
    country = F.regexp_extract(value, r"^(\+\d{1,3}(?=[ .(-])|[A-Z]{2})", 1)
    number = once(lambda text: F.concat(country, F.substring(text, F.length(country) + 1, F.length(text))))
    card = (kind == "number") & value.rlike(r"^\d") & F.length(digits(value)).between(13, 19)
    return (F.when(kind == "email", mail).when(kind == "ip", F.concat_ws(".", *map(octet, range(4))))
            .when(kind.isin("given", "surname"), _other_name(value, kind, female, digest, attempt))
            .when(card & F.call_function("luhn_check", digits(value)), F.get(check, F.lit(0))).otherwise(number))


def name_parts(value: Column) -> Column:
    """The given name, if any, and the surname of a found name, without a possessive ending."""
    words = F.split(F.regexp_replace(value, rf"^{TITLE}", ""), " ")
    return F.transform(words, lambda word: F.regexp_replace(word, "(?:'s?|-)$", ""))


def surrogate_table(values: DataFrame, key: str) -> DataFrame:
    """One surrogate for each distinct ``value``, different from all others and all values.

    Spellings of one number agree in their digits, and names in the parts that they share.
    ``parts`` maps the parts of a name to their surrogates; it is null for other values.
    """
    found = stored(values.select("value").distinct().withColumn("kind", _kind(F.col("value"))), "identifiers")
    names = found.where("kind = 'name'").select("value", name_parts(F.col("value")).alias("words"))
    title = F.regexp_replace(F.regexp_extract("value", rf"^{TITLE}", 0), r"\.", "")
    female = F.when(title.rlike(rf"(^| )({'|'.join(FEMALE_TITLES)}) "), True).when(
        title.rlike(rf"(^| )({'|'.join(MALE_TITLES)}) "), False)
    parts = names.select(female.alias("female"), F.size("words").alias("n"), F.posexplode("words").alias("at", "value")).select(
        "value", F.when(F.col("at") == F.col("n") - 1, "surname").otherwise("given").alias("kind"), "female")
    table = (found.where("kind <> 'name'").withColumn("female", F.lit(None).cast("boolean")).unionByName(parts)
             .groupBy("value", "kind").agg(F.coalesce(F.mode("female", True), F.lit(False)).alias("female"))
             .withColumn("entity", _entity(F.col("value"), F.col("kind"))).withColumn("attempt", F.lit(0)))
    table = stored(table, "entities")
    real = table.select(F.col("entity").alias("other"), F.lit(True).alias("taken")).distinct()
    same = ["entity", "kind"]
    while True:
        drawn = table.withColumn("surrogate", surrogate(*map(F.col, ("value", "kind", "female")), key, F.col("attempt")))
        drawn = drawn.withColumn("other", _entity(F.col("surrogate"), F.col("kind")))
        first = F.min(F.struct("attempt", *same)).over(Window.partitionBy("other"))
        checked = drawn.join(real, "other", "left").withColumn(
            "again", F.col("taken").isNotNull() | (first != F.struct("attempt", *same)))
        checked = stored(checked.withColumn("again", F.max("again").over(Window.partitionBy(*same))), "surrogates")
        if checked.where("again").isEmpty():
            break
        table = checked.select("value", "kind", "female", "entity", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"))
    done = checked.select(F.col("value").alias("word"), "kind", "surrogate")
    words = (names.select("value", F.size("words").alias("n"), F.posexplode("words").alias("at", "word"))
             .withColumn("kind", F.when(F.col("at") == F.col("n") - 1, "surname").otherwise("given"))
             .join(done, ["word", "kind"]).groupBy("value")
             .agg(F.array_sort(F.collect_list(F.struct("at", "word", "surrogate"))).alias("parts")))
    named = words.select("value", F.concat(F.regexp_extract("value", rf"^{TITLE}", 0), F.array_join("parts.surrogate", " "),
                                           F.regexp_extract("value", "('s?|-)$", 1)).alias("surrogate"), "parts")
    return done.where("kind not in ('given', 'surname')").select(
        F.col("word").alias("value"), "surrogate").unionByName(named, allowMissingColumns=True)


def replace_identifiers(docs: DataFrame, key: str) -> DataFrame:
    """All documents with surrogates for personal data, and the number of replacements."""
    columns = [c for c in docs.columns if c != "n_replaced"]
    docs = docs.select("doc_id", "text", F.struct(*(docs[f"`{c}`"] for c in columns)).alias("row"))
    found = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    hit = F.coalesce(F.col("text").rlike(HINT) & F.col("text").rlike(ANY), F.lit(False))
    places = stored(docs.where(hit).select("doc_id", F.explode(F.array_distinct(found)).alias("value")), "findings")
    table = surrogate_table(places, key)
    maps = (places.distinct().join(table, "value").groupBy("doc_id")
            .agg(F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias("other"),
                 F.array_distinct(F.flatten(F.collect_list(F.transform(
                     "parts", lambda p: F.struct(p["word"].alias("word"), p["surrogate"].alias("surrogate")))))).alias("names"))
            .withColumnRenamed("doc_id", "found_in"))
    changed = (docs.where(hit).join(maps, F.col("doc_id").eqNullSafe(F.col("found_in")))
               .withColumn("found", found))
    mention = lambda word: F.concat(F.lit(r"(?<![\p{L}'-])(?:"), word, F.lit(r")(?![\p{L}-])"))
    gaps = F.split("text", ANY, -1)
    again = F.when(F.size("names") > 0, F.aggregate(gaps, F.lit(0), lambda n, gap: n + F.regexp_count(
        gap, mention(F.array_join("names.word", "|"))))).otherwise(0)
    pieces = F.transform(gaps, lambda gap, i: F.concat(
        F.aggregate("names", gap, lambda text, name: F.regexp_replace(text, mention(name["word"]), name["surrogate"])), F.coalesce(F.element_at("other", F.coalesce(F.get("found", i), F.lit(""))), F.lit(""))))
    changed = changed.select(F.col("row").withField("text", F.array_join(pieces, "")).alias("row"),
                             (F.size("found") + again).alias("n_replaced"))
    return docs.where(~hit).select("row", F.lit(0).alias("n_replaced")).unionByName(changed).select("row.*", "n_replaced")
