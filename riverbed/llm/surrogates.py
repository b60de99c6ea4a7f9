r"""Personal data replaced by surrogates of the same type and format.

Found are e-mail addresses, phone numbers, payment card numbers, IPv4 addresses, access tokens in
hexadecimal, and names that follow a form of address.  A surrogate is a keyed hash of the entity in the form
of the original: separators, country codes and lengths stay, a valid card number stays valid,
and a name keeps its gender and script.  An entity has the same surrogate wherever and however it is written.
Given names are entities of their own beside family names, so two people of one family stay two.

Distinct entities must have distinct surrogates, and no surrogate may equal another entity.  All
entities of the corpus are checked for this, and those that clash are hashed again until none does.
Short addresses and names have few surrogates of their form, so after ``SAME_SPACE`` attempts each further one
draws from more: other domains, longer names, and IPs whose first number is beyond 255.
Usually none or few are; only texts that mention one of those are joined to the outcome, and all others are
rewritten where they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.session import configure, shared_dir
from riverbed.tables import read_table

WOMEN = r"Mrs|Ms|Miss|Frau|Mme|Madame|Sra|Señora|г-жа|госпожа"
MEN = r"Mr|Herr|Monsieur|Sr|Señor|г-н|господин"
TITLE = rf"\b(?:{WOMEN}|{MEN})\.? (?=\p{{Lu}})"

KINDS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "token": r"(?<![\p{L}\p{N}])[0-9A-Fa-f]{32,64}(?![\p{L}\p{N}])",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|(?<!\d)\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
    "card": r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)",
    "name": TITLE + r"\p{L}+(?: \p{Lu}\p{L}+)?",
}
PATTERN = "|".join(KINDS.values())
# A text without any of these holds no entity; the test is much cheaper than the search.
HINT = rf"[@0-9]|{TITLE}"

# Parts of made-up names, each by script: syllables, and by gender the given names that follow some of them.
GIVEN = {
    ("woman", "latin"): "Alma Berta Clara Dora Edith Flora Greta Hilda Ida Julia Karla Lina Mara Nora Olga Petra",
    ("man", "latin"): "Adam Bruno Carl David Emil Felix Georg Hugo Ivan Jonas Karl Leo Max Noah Oscar Paul",
    ("woman", "cyrillic"): "Алла Вера Галина Дарья Елена Жанна Зоя Инна Кира Лидия Майя Нина Ольга Раиса Софья Юлия",
    ("man", "cyrillic"): "Антон Борис Вадим Глеб Денис Егор Захар Иван Кирилл Лев Максим Никита Олег Павел Роман Юрий",
}
SYLLABLES = {
    "latin": "ba de fi go ha je ki lo ma ne pi ro sa te vi zo",
    "cyrillic": "ба де фи го ха же ки ло ма не пи ро са те ви зо",
}

# The last attempt that draws from the same surrogates as the first.
SAME_SPACE = 3


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _kind(mention: Column) -> Column:
    """The first kind whose pattern is the whole mention."""
    return F.coalesce(*[F.when(F.regexp_like(mention, F.lit(rf"^(?:{pattern})$")), F.lit(kind))
                        for kind, pattern in KINDS.items()], F.lit("card"))


def _canonical(kind: Column, mention: Column) -> Column:
    """One form for all ways to write an entity; of a name, the family name."""
    return (F.when(kind == "phone", F.right(_digits(mention), F.lit(10))).when(kind == "card", _digits(mention))
            .when(kind == "name", F.lower(F.regexp_extract(mention, r"(\p{L}+)$", 1))).otherwise(F.lower(mention)))


def _pick(choices: str, hexadecimal: Column) -> Column:
    return F.get(F.split(F.lit(choices), " "), F.conv(hexadecimal, 16, 10).cast("int"))


def _spell(script: str, hexadecimal: Column) -> Column:
    """One syllable for each digit."""
    return F.array_join(F.transform(F.split(hexadecimal, ""), lambda digit: _pick(SYLLABLES[script], digit)), "")


def _is_cyrillic(value: Column) -> Column:
    return F.regexp_like(value, F.lit(r"\p{IsCyrillic}"))


def surrogate(kind: Column, value: Column, attempt: Column, key: str) -> Column:
    """The canonical form of an entity's surrogate."""
    hashed = F.sha2(F.concat_ws("\n", F.lit(key), kind, value, attempt.cast("string")), 512)
    more = F.greatest(attempt - SAME_SPACE, F.lit(0))
    numbers = F.translate(hashed, "abcdef", "012345")
    letters = F.translate(hashed, "0123456789abcdef", "abcdefghiklmnopr")
    local = F.array_join(F.transform(F.split(F.regexp_extract(value, "^([^@]*)", 1), ""), lambda c, n: F.when(
        F.regexp_like(c, F.lit("[0-9]")), F.substr(numbers, n + 1, F.lit(1))).when(
        F.regexp_like(c, F.lit(r"\p{L}")), F.substr(letters, n + 1, F.lit(1))).otherwise(c)), "")
    domain = F.translate(F.left(F.sha2(F.concat(F.lit(key), F.regexp_extract(value, "@(.*)$", 1), F.right(hashed, more)), 256),
                                F.lit(10)), "0123456789", "ghiklmnopr")
    first = F.when(more > 0, 256 + F.conv(F.right(hashed, F.lit(3)), 16, 10).cast("int") % 744).otherwise(
        240 + F.conv(F.left(hashed, F.lit(1)), 16, 10).cast("int"))
    octets = [F.conv(F.substr(hashed, F.lit(n), F.lit(2)), 16, 10) for n in (2, 4, 6)]
    card = F.left(numbers, F.length(value) - 1)
    check = F.filter(F.array(*[F.lit(str(n)) for n in range(10)]), lambda digit: F.call_function(
        "luhn_check", F.concat(card, digit)) == F.call_function("luhn_check", value))

    def name(syllables: int, who: str = "") -> Column:
        spelled = {script: _spell(script, F.left(hashed, syllables + more)) for script in SYLLABLES}
        if who:
            spelled = {script: F.concat(start, F.lower(_pick(GIVEN[who, script], F.right(hashed, F.lit(1)))))
                       for script, start in spelled.items()}
        return F.when(_is_cyrillic(value), spelled["cyrillic"]).otherwise(spelled["latin"])

    return (F.when(kind == "email", F.concat(local, F.lit("@"), domain, F.lit(".example")))
            .when(kind == "token", F.left(hashed, F.length(value)))
            .when(kind == "ip", F.concat_ws(".", first, *octets))
            .when(kind == "phone", F.left(numbers, F.lit(10)))
            .when(kind == "name", name(5)).when(kind == "woman", name(3, "woman")).when(kind == "man", name(3, "man"))
            .otherwise(F.concat(card, F.get(check, F.lit(0)))))


def _written(kind: Column, mention: Column, replaced: Column, given: Column) -> Column:
    """The surrogate in the format of the mention that it replaces; ``given`` is the one of a given name, or null."""
    size = F.length(replaced)
    numbered = F.array_join(F.transform(F.split(mention, ""), lambda c, n: F.when(
        F.regexp_like(c, F.lit("[0-9]")) & (F.length(_digits(F.substr(mention, n + 1))) <= size),
        F.substr(replaced, size - F.length(_digits(F.substr(mention, n + 1))) + 1, F.lit(1))).otherwise(c)), "")
    title = F.regexp_extract(mention, f"^({TITLE})", 1)
    name = F.concat(title, F.initcap(F.concat_ws(" ", given, replaced)))
    upper = (kind == "token") & (mention == F.upper(mention)) & (mention != F.lower(mention))
    return (F.when(kind.isin("phone", "card"), numbered).when(kind == "name", name)
            .when(upper, F.upper(replaced)).otherwise(replaced))


def _parts(kind: Column, mention: Column) -> Column:
    """The entities of a mention, each with its kind and canonical value: one, and after a family name the given name."""
    entity = F.struct(kind.alias("kind"), _canonical(kind, mention).alias("value"))
    who = F.when(F.regexp_like(mention, F.lit(rf"^(?:{WOMEN})\.? ")), F.lit("woman")).otherwise(F.lit("man"))
    given = F.struct(who.alias("kind"), F.lower(F.regexp_extract(mention, r" (\p{L}+) ", 1)).alias("value"))
    return F.when((kind == "name") & (given["value"] != ""), F.array(entity, given)).otherwise(F.array(entity))


def _entities(text: Column) -> Column:
    """All mentions in a text, each with its kind and its entities."""
    found = F.when(F.regexp_like(text, F.lit(HINT)), F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0)))
    kinds = F.transform(found, lambda m: F.struct(m.alias("mention"), _kind(m).alias("kind")))
    return F.transform(kinds, lambda m: F.struct(
        m["mention"].alias("mention"), m["kind"].alias("kind"), _parts(m["kind"], m["mention"]).alias("parts")))


def settle_clashes(entities: DataFrame, key: str) -> DataFrame | None:
    """Entities (kind, value) that need another ``attempt`` than 0 for a surrogate of their own; None if none does."""
    taken = entities.select("kind", F.col("value").alias("surrogate"))
    waiting, attempt, moved = entities, 0, None
    while True:
        tried = waiting.withColumn("surrogate", surrogate(F.col("kind"), F.col("value"), F.lit(attempt), key))
        first = tried.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        given = first.join(taken, ["kind", "surrogate"], "left_anti").checkpoint()
        waiting = waiting.join(given, ["kind", "value"], "left_anti").checkpoint()
        if attempt:
            settled = given.select("kind", "value", F.lit(attempt).alias("attempt"))
            moved = moved.unionByName(settled) if moved else settled
        if waiting.isEmpty():
            return moved
        taken, attempt = taken.unionByName(given.select("kind", "surrogate")), attempt + 1


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` as ``document``, with ``replaced``, the text without personal data, and ``entities``, the number of mentions.

    ``key`` is the secret that surrogates depend on.  A null text stays null.
    """
    shared_dir(docs.sparkSession)
    packed = docs.select(F.struct("*").alias("document"), F.col(text).alias("text")).withColumn("found", _entities(F.col("text")))
    mentions = (packed.where(F.size("found") > 0)
                .select(F.xxhash64("text").alias("text_key"), F.explode(F.flatten("found.parts")).alias("e"))
                .select("text_key", "e.kind", "e.value").distinct().checkpoint())
    moved = settle_clashes(mentions.select("kind", "value").distinct().checkpoint(), key)
    if moved is None:
        attempts = packed.withColumn("attempts", F.lit(None).cast("map<string,int>"))
    else:
        by_text = (mentions.join(moved, ["kind", "value"]).groupBy("text_key")
                   .agg(F.map_from_entries(F.collect_set(F.struct(F.concat_ws("\n", "kind", "value"), "attempt"))).alias("attempts")))
        attempts = packed.join(by_text, F.xxhash64("text") == F.col("text_key"), "left")
    replaced = F.transform("found", lambda m: F.struct(m["mention"].alias("mention"), m["kind"].alias("kind"), F.transform(
        m["parts"], lambda e: surrogate(e["kind"], e["value"], F.coalesce(
            F.try_element_at("attempts", F.concat_ws("\n", e["kind"], e["value"])), F.lit(0)), key)).alias("parts")))
    written = F.transform(replaced, lambda m: _written(m["kind"], m["mention"], F.get(m["parts"], F.lit(0)), F.get(m["parts"], F.lit(1))))
    between = F.split("text", PATTERN, -1)
    joined = F.array_join(F.zip_with(between, written, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    found = F.size("found") > 0
    return attempts.select("document", F.when(found, joined).otherwise(F.col("text")).alias("replaced"),
                           F.when(found, F.size("found")).otherwise(0).alias("entities"))


def private_documents(spark: SparkSession, folder: str, key: str = "change this secret") -> DataFrame:
    """All documents with personal data replaced by surrogates."""
    docs = read_table(configure(spark), folder, "documents").select("doc_id", "text")
    return replace_personal_data(docs, key).select("document.doc_id", F.col("replaced").alias("text"), "entities")
