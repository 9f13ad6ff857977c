"""Personal data replaced by surrogates that keep their type, script and format.

Found are e-mail addresses, telephone and card numbers, social security numbers,
IPv4 and IPv6 addresses, hexadecimal secrets, passport and identity card numbers after
such a word, and names after a title or with a common given name. A keyed hash of the
entity chooses the new characters, so one entity has one surrogate everywhere,
whatever its case and separators. Each part of a name is an entity, so a surname
has one surrogate with and without given names. Entities whose surrogates coincide, with each
other or with an entity of the corpus, get another attempt; later attempts lengthen them, so that
short names do not run out of surrogates.
"""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import scratch_path

MALE = ("Mr", "Herr", "Monsieur", "Señor", "Sr", "Don")
FEMALE = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Doña")
_TITLE = "(?:" + "|".join(sorted(MALE + FEMALE, key=len, reverse=True)) + r")\.? (?:(?:Dr|Prof)\.? )*"
# What follows a title without being a person's name: offices and characters of fiction.
OFFICES = ("President", "Speaker", "Chairman", "Chairwoman", "Minister", "Präsident", "Präsidentin", "Ministerin", "Presidente", "Presidenta", "Ministro", "Ministra", "Président", "Présidente", "Ministre")
CHARACTERS = ("Quixote", "Quijote", "Juan", "Giovanni")
_NOBODY = "(?!(?:" + "|".join(OFFICES + CHARACTERS) + r")(?!\p{L}| \p{Lu}))"
# Common given names in English, German, French and Spanish that aren't words of these languages.
WOMEN = (
    "Alice", "Amelie", "Ana", "Andrea", "Anna", "Anne", "Barbara", "Brigitte", "Carmen", "Caroline", "Catherine", "Charlotte", "Christine", "Claudia", "Elena", "Elizabeth",
    "Emily", "Emma", "Eva", "Hannah", "Heike", "Helen", "Isabel", "Isabelle", "Jennifer", "Jessica", "Julia", "Julie", "Karen", "Katharina", "Laura", "Linda", "Lisa", "Lucía",
    "Margaret", "María", "Maria", "Marie", "Mary", "Monika", "Nathalie", "Nicole", "Olivia", "Patricia", "Petra", "Rachel", "Rebecca", "Sabine", "Sandra", "Sarah", "Stefanie",
    "Susan", "Teresa", "Ursula",
)
MEN = (
    "Alejandro", "Alexander", "Andreas", "Andrew", "Anthony", "Antoine", "Antonio", "Benjamin", "Carlos", "Charles", "Daniel", "David", "Diego", "Edward", "Fernando", "Francisco",
    "François", "George", "Guillaume", "Hans", "Henry", "Jacques", "James", "Javier", "Jean", "John", "Jonathan", "Jorge", "José", "Joseph", "Juan", "Jürgen", "Kevin", "Klaus",
    "Louis", "Luis", "Manuel", "Markus", "Martin", "Matthias", "Michael", "Michel", "Miguel", "Nicolas", "Pablo", "Paul", "Pedro", "Peter", "Philippe", "Pierre", "Richard",
    "Robert", "Sebastian", "Stefan", "Stephen", "Thomas", "Uwe", "William", "Wolfgang",
)
_WORD = r"\p{L}\p{N}"
EMAIL = rf"(?<![{_WORD}._%+-])[{_WORD}._%+-]++@[{_WORD}-]+(?:\.[{_WORD}-]+)+"
SECRET = r"(?<![0-9A-Za-z])[0-9A-Fa-f]{32,64}(?![0-9A-Za-z])"
_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
ADDRESS = rf"(?<![0-9.v])(?=[0-9])(?<!(?i:version|release|build) )(?:{_OCTET}\.){{3}}{_OCTET}(?![0-9]|\.[0-9])"
_GROUP = "[0-9A-Fa-f]{1,4}"
# Eight groups, or fewer around a double colon with at least one digit.
LONG_ADDRESS = rf"(?<![{_WORD}:])(?={_GROUP}:)(?:(?:{_GROUP}:){{7}}{_GROUP}|(?=[A-Fa-f:]*[0-9])(?:{_GROUP}:){{1,6}}(?::{_GROUP}){{1,6}})(?![{_WORD}:])"
CARD = r"(?<![0-9])(?:[0-9]{4}[ -]?){3}[0-9]{4}(?![0-9])"
PHONE = r"\+[0-9]{1,3}(?: [0-9]{1,2}){5}(?![0-9])|\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-]?[0-9]{2,4}){2}(?![0-9])|(?<![0-9+(-])(?:\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-[0-9]{4}(?![0-9-])"
SECURITY = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
_PAPERS = r"(?:[Pp]assport|[Pp]ass|[Aa]usweis|[Pp]asseport|[Pp]asaporte|DNI|ID card|[Ii]dentity card)(?:nummer| [Nn]umber| [Nn]o\.?| [Nn]r\.?| n°| núm\.?)?:? "
DOCUMENT = rf"(?<![{_WORD}])(?=[A-Z0-9]{{7}})(?<={_PAPERS})(?=[A-Z]*[0-9])[A-Z0-9]{{7,10}}(?![{_WORD}])"
# A name's parts: capitalized words with apostrophes and hyphens, or initials, after any particles.
_PARTICLES = "(?:(?:von|vom|van|zu|zur|zum|den|der|de|da|das|do|dos|del|della|di|du|la|las|le|los|ten|ter|bin|ibn|al|el|y) )*"
_PART = rf"{_PARTICLES}(?!{_TITLE})(?:[dl]['’]|[ae]l-)?\p{{Lu}}[\p{{L}}\p{{M}}]*(?:['’](?:\p{{Lu}}\p{{L}}*|\p{{L}}{{3,}})|-[\p{{L}}\p{{M}}]+|(?<=[ .-]\p{{Lu}})\.)*"
NAME = rf"(?<!\p{{L}}){_TITLE}{_NOBODY}{_PART}(?:(?: |(?<=\.)-?){_PART})*"
_GIVEN = "(?:" + "|".join(WOMEN + MEN) + r")(?:-\p{Lu}\p{L}+)?(?= )"
FULL_NAME = rf"(?<![\p{{L}}\p{{M}}-])(?=\p{{Lu}}){_GIVEN}(?: {_PART})+"
ENTITY = "|".join((EMAIL, SECRET, ADDRESS, LONG_ADDRESS, DOCUMENT, CARD, PHONE, SECURITY, NAME, FULL_NAME))
HINT = rf"[0-9@]|{_TITLE}|(?=\p{{Lu}}){_GIVEN}"
# Marks before the parts of a name: given name of a woman or man, any other part, and what stays as it is.
WOMAN, MAN, OTHER, KEPT = "♀♂~="
# Letters by script: small ones, vowels first where names need them.
LATIN_VOWELS, LATIN_REST = "aeiou", "bcdfghjklmnpqrstvwxyz"
CYRILLIC, GREEK = "абвгдежзиклмнопрстуфхцчшэюя", "αβγδεζηθικλμνξοπρστυφχψω"
ATTEMPTS_BY_LENGTH = 3  # before surrogates get one more letter or digit


def _kind(value: Column) -> Column:
    kinds = F.when(value.contains("@"), "email").when(value.rlike(f"^[{WOMAN}{MAN}{OTHER}]"), "name").when(value.rlike(r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$"), "address")
    return kinds.when(value.rlike("^(?:[0-9A-Fa-f]{32,64}|[0-9A-Fa-f]+:[0-9A-Fa-f:]+)$"), "secret").otherwise("number")


def _parts(value: Column) -> Column:
    """The entities in a mention: the marked parts of a name, else the mention itself."""
    words = F.split(F.regexp_replace(value, rf"^{_TITLE}", ""), " ")
    titled = value.rlike(rf"^{_TITLE}")
    woman = F.when(titled, value.rlike("^(?:" + "|".join(FEMALE) + r")\.? ")).otherwise(value.rlike("^(?:" + "|".join(WOMEN) + ")[ -]"))
    given = F.when(woman, WOMAN).otherwise(MAN)

    def marked(word: Column, place: Column) -> Column:
        mark = F.when(word.rlike(r"^\p{Ll}+$"), KEPT).when((place == 0) & (F.size(words) > 1), given).otherwise(OTHER)
        return F.concat(mark, word)

    return F.when(titled | value.rlike(rf"^{_GIVEN}"), F.transform(words, marked)).otherwise(F.array(value))


def _entities(mentions: Column) -> Column:
    """The entities of ``mentions`` that need surrogates of their own; initials, which many persons share, do not."""
    return F.filter(F.flatten(F.transform(mentions, _parts)), lambda part: ~part.rlike(rf"^(?:{KEPT}.*|[{WOMAN}{MAN}{OTHER}](?:\p{{L}}\.?-?|(?:\p{{L}}\.-?)+))$"))


def identity(value: Column) -> Column:
    """What makes two mentions the same entity: its kind, and its text without case and separators."""
    plain = F.translate(F.lower(value), "’", "'")
    loose = F.regexp_replace(plain, r"[^0-9a-z]", "")
    return F.concat_ws(":", _kind(value), F.when(_kind(value) == "number", loose).otherwise(plain))


def surrogate(value: Column, attempt: Column, key: str) -> Column:
    """The replacement of ``value``; equal for all mentions of an entity but for their format."""
    kind, digest = _kind(value), F.sha2(F.concat_ws("|", F.lit(key), identity(value), attempt.cast("string")), 512)
    fixed = F.regexp_extract(value, rf"^(?:[{WOMAN}{MAN}{OTHER}]|\+[0-9]{{1,2}}(?=[^0-9]))", 0)
    ending = F.when(kind == "email", F.regexp_extract(value, r"\.[^.]+$", 0)).otherwise("")
    core = F.substring(value, F.length(fixed) + 1, F.length(value) - F.length(fixed) - F.length(ending))
    core = F.concat(core, F.repeat(F.substring(core, -1, 1), F.floor(attempt / ATTEMPTS_BY_LENGTH).cast("int")))

    def letter(place: Column) -> Column:
        old = F.substring(core, place, F.lit(1))
        order = F.length(F.regexp_replace(F.substring(core, F.lit(1), place), rf"[^{_WORD}]", ""))
        number = F.conv(F.substring(digest, (order * 2) % 126 + 1, F.lit(2)), 16, 10).cast("int")

        def among(letters: str) -> Column:
            return F.substring(F.lit(letters), number % len(letters) + 1, F.lit(1))

        small = F.lower(old)
        last = F.when(place == F.length(core), F.when(fixed == WOMAN, "a").when(fixed == MAN, "o"))
        new = F.when(kind == "secret", among("abcdef")).when(small.rlike("[а-яё]"), among(CYRILLIC)).when(small.rlike("[α-ώ]"), among(GREEK))
        new = F.coalesce(new, last, F.when(small.rlike("[aeiouáéíóúäöüàèùâêîôû]"), among(LATIN_VOWELS)).otherwise(among(LATIN_REST)))
        return F.when(old.rlike("[0-9]"), (number % 10).cast("string")).when(~old.rlike(r"\p{L}"), old).when(old.rlike(r"\p{Lu}"), F.upper(new)).otherwise(new)

    letters = F.array_join(F.transform(F.sequence(F.lit(1), F.greatest(F.length(core), F.lit(1))), letter), "")
    octets = F.array_join(F.transform(F.array(*(F.substring(digest, i, 2) for i in (1, 3, 5, 7))), lambda b: F.conv(b, 16, 10)), ".")
    return F.when(kind == "address", octets).otherwise(F.concat(fixed, letters, ending))


def _attempts(entities: DataFrame, key: str) -> DataFrame:
    """Entities that need more than the first attempt: ``entity``, ``attempt``.

    ``entities (entity, value)`` has a row for each. Of those that share a
    surrogate the first keeps it; the others, and those whose surrogate is
    another entity, try again until all differ.
    """
    originals = entities.select(F.col("entity").alias("taken"))
    now = entities.withColumn("attempt", F.lit(0))
    while True:
        tried = now.withColumn("new", identity(surrogate(F.col("value"), F.col("attempt"), key)))
        turn = F.row_number().over(Window.partitionBy("new").orderBy("attempt", "entity"))
        judged = tried.withColumn("turn", turn).join(originals, F.col("new") == F.col("taken"), "left")
        clash = (F.col("turn") > 1) | F.col("taken").isNotNull()
        now = judged.select("entity", "value", F.col("attempt") + clash.cast("int"), clash.alias("clash")).toDF("entity", "value", "attempt", "clash").checkpoint()
        if now.where("clash").isEmpty():
            return now.where("attempt > 0").select("entity", "attempt")
        now = now.drop("clash")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text`` and their number in ``n_entities``; other columns stay.

    Whoever knows ``key`` can repeat the replacement, so keep it secret. Texts
    without personal data, empty and null ones stay as they are, with 0 entities.
    """
    spark = docs.sparkSession
    text = F.col("text")
    found = F.when(text.rlike(HINT), F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))).otherwise(F.array().cast("array<string>"))
    path = scratch_path(spark, "entities")
    docs.select(F.explode(_entities(found)).alias("value")).groupBy(identity(F.col("value")).alias("entity")).agg(F.min("value").alias("value")).write.parquet(path)
    again = _attempts(spark.read.parquet(path), key)
    rows = docs.drop("n_entities").withColumn("_found", F.coalesce(found, F.array().cast("array<string>")))
    attempts = F.create_map().cast("map<string,int>")
    if not again.isEmpty():
        # Only documents that mention such an entity take part in the joins that look it up.
        rows = rows.withColumn("_row", F.xxhash64("text"))
        mentions = rows.select("_row", F.explode(_entities(F.col("_found"))).alias("value")).select("_row", identity(F.col("value")).alias("entity")).distinct()
        lists = mentions.join(again, "entity").groupBy("_row").agg(F.map_from_entries(F.collect_list(F.struct("entity", "attempt"))).alias("_again"))
        rows = rows.join(lists, "_row", "left")
        attempts = F.col("_again")

    def replaced(part: Column) -> Column:
        new = surrogate(part, F.coalesce(F.try_element_at(attempts, identity(part)), F.lit(0)), key)
        return F.when(part.startswith(KEPT), F.substring(part, 2, 1 << 30)).otherwise(F.regexp_replace(new, f"^[{WOMAN}{MAN}{OTHER}]", ""))

    new = F.transform("_found", lambda v: F.concat(F.regexp_extract(v, rf"^(?:{_TITLE})?", 0), F.array_join(F.transform(_parts(v), replaced), " ")))
    joined = F.array_join(F.zip_with(F.split("text", ENTITY, -1), new, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    columns = [c for c in docs.columns if c != "n_entities"]
    return rows.withColumn("text", F.when(F.size("_found") > 0, joined).otherwise(text)).select(*columns, F.size("_found").alias("n_entities"))


def documents_without_personal_data(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    """The ``documents`` table under ``root`` with surrogates: doc_id, text, n_entities.

    Without a ``key`` a new one is drawn and forgotten, so nobody can repeat the replacement.
    """
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet").select("doc_id", "text")
    return replace_personal_data(docs, token_hex(32) if key is None else key)
