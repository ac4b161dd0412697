"""Replace personal data (PII) with keyed, format-preserving surrogates.

Everything here is a DataFrame expression; no Python runs on the executors.

An *entity* is identified by its kind and canonical value, so differently formatted mentions share
one surrogate throughout the corpus. Surrogates are generated from a hash of the key and the entity,
and regenerated if they collide with one another or with a real value.
"""

import hmac

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    initcap,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    sha2,
    sort_array,
    split,
    str_to_map,
    struct,
    substr,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

from paysift.llm.corpus import ROW_KEY, join_lookup, let, row_key, text_or_empty
from paysift.llm.name_lists import ALPHABETS, GENDERED_ENDINGS, GIVEN_NAMES, TITLES
from paysift.sources.scratch import checkpoint

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
IDENTIFIER_PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,255}+@(?:[\p{L}\p{N}-]++\.){1,8}\p{L}{2,}+",
    "ip": rf"(?:{_OCTET}\.){{3}}{_OCTET}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "iban": r"[A-Z]{2}\d{2} ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
    "card": r"\d{4}(?:[ -]?\d{4}){3}|3[47]\d{2}[ -]?\d{6}[ -]?\d{5}",
    "phone": (
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ .-]?\d){9,14}"
    ),
}

_ENTITY_KEY = ["kind", "value"]
_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names.split()]
_NAME_WORD = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}++(?:-?\p{Lu}\p{Ll}++){0,2}"
_FULL_NAME = (
    rf"(?=\p{{Lu}}){_START}(?:(?:(?:{'|'.join(TITLES.split())})\.? ){{1,3}}+"
    rf"|(?=(?:{'|'.join(_ALL_GIVEN_NAMES)}) \p{{Lu}}))((?:(?:{'|'.join(_ALL_GIVEN_NAMES)}) ){{0,3}}{_NAME_WORD}){_END}"
)
_GENDERED_ENDING = f"(?<=..)(?:{'|'.join(GENDERED_ENDINGS.split())})$"
_NUMERIC_KINDS = ("ssn", "iban", "card", "phone")

_ATTEMPTS_AVOIDING_REAL_VALUES = 8
_MAX_ATTEMPTS = 64


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace the personal data in ``text``, and add the number of mentions as ``n_replaced``.

    Detects ``IDENTIFIER_PATTERNS`` and names that start with a title or a known given name. Parts
    of a detected name are also replaced where they appear alone in the same text. Null texts stay
    null and texts without personal data are unchanged. Ids do not affect the result, so rows with
    null or duplicate ids are treated like any other.

    Anyone with ``key`` can verify guesses of the originals, and it appears in Spark's query plans.

    Texts are never truncated. Empty input returns no rows, and an input column with the same name
    as an output column is overwritten.
    """
    mentions = checkpoint(find_mentions(docs))
    formatted = _match_mention_format(col("mention"), col("kind"), col("surrogate"))
    sorted_surrogates = sort_array(
        collect_set(struct("position", formatted.alias("written")))
    )
    replacements = (
        mentions.join(generate_surrogates(mentions, key), _ENTITY_KEY)
        .groupBy(ROW_KEY)
        .agg(sorted_surrogates["written"].alias("n_replaced"))
    )
    # n_replaced temporarily holds the array of surrogates and is overwritten with its size below.
    surrogates = col("n_replaced")
    segments = split(text_or_empty(), _mention_pattern(text_or_empty()))
    rewritten = array_join(
        zip_with(segments, surrogates, lambda a, b: concat_ws("", a, b)), ""
    )
    return join_lookup(docs, replacements, row_key()).withColumns(
        {
            "text": when(surrogates.isNotNull(), rewritten).otherwise(col("text")),
            "n_replaced": coalesce(array_size(surrogates), lit(0)),
        }
    )


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return each ``mention`` with its index in the row (``position``), ``kind`` and ``value``."""
    matches = regexp_extract_all(
        text_or_empty(), _mention_pattern(text_or_empty()), lit(0)
    )
    mentions = docs.select(
        "doc_id", *row_key(), posexplode(matches).alias("position", "mention")
    )
    mention, kind = col("mention"), col("kind")
    identifier_kinds = [
        when(mention.rlike(f"^(?:{pattern})$"), name)
        for name, pattern in IDENTIFIER_PATTERNS.items()
    ]
    name_kind = when(mention.isin(_ALL_GIVEN_NAMES), "given_name").otherwise(
        "family_name"
    )
    # Strip separators and the country code: +1, +7, or the first two digits of any other.
    normalized = regexp_replace(mention, r"^\+(?:[17]|\d\d)|[^A-Z\d]", "")
    value = lower(when(kind.isin(*_NUMERIC_KINDS), normalized).otherwise(mention))
    return mentions.withColumn(
        "kind", coalesce(*identifier_kinds, name_kind)
    ).withColumn("value", value)


def generate_surrogates(mentions: DataFrame, key: str) -> DataFrame:
    """Assign a distinct ``surrogate`` to each ``kind`` and ``value``.

    Given names are permuted within their gender and script. Any other surrogate can equal a real
    value only after eight consecutive collisions, and never equals its own original. If two
    entities generate the same surrogate, it is assigned to the one with the lower value.
    """
    entities = checkpoint(mentions.select(_ENTITY_KEY).distinct())
    is_given_name = col("kind") == "given_name"
    collision_key = ["kind", "surrogate"]
    assigned = entities.filter(is_given_name).withColumn(
        "surrogate", _next_given_name(key)
    )
    pending = entities.filter(~is_given_name)
    for attempt in range(_MAX_ATTEMPTS):
        reserved = assigned.select(collision_key)
        if attempt < _ATTEMPTS_AVOIDING_REAL_VALUES:
            reserved = reserved.union(entities)
        candidates = checkpoint(
            pending.withColumn("surrogate", _generate_candidate(key, attempt))
        )
        available = candidates.filter(col("surrogate") != col("value")).join(
            reserved, collision_key, "anti"
        )
        accepted = checkpoint(
            available.groupBy(collision_key).agg(F.min("value").alias("value"))
        )
        assigned = assigned.unionByName(accepted)
        if accepted.count() == candidates.count():
            return assigned
        pending = candidates.join(accepted, _ENTITY_KEY, "anti")
    raise ValueError(
        "the corpus uses nearly all values of one format; no surrogates are left"
    )


def _mention_pattern(text: Column) -> Column:
    """Build a regex that matches any identifier or any word of the names found in ``text``."""
    names = array_distinct(regexp_extract_all(text, lit(_FULL_NAME), lit(1)))
    name_patterns = transform(names, lambda name: translate(name, " ", "|"))
    alternation = concat_ws(
        "|", lit("|".join(IDENTIFIER_PATTERNS.values())), name_patterns
    )
    return concat(lit(f"{_START}(?:"), alternation, lit(f"){_END}"))


def _next_given_name(key: str) -> Column:
    """Map ``value`` to the next given name in its list, ordered by HMAC and wrapping around."""
    pairs = []
    for names in GIVEN_NAMES.values():
        cycle = names.lower().split()
        cycle.sort(key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"))
        pairs += zip(cycle, cycle[1:] + cycle[:1])
    return str_to_map(lit(",".join(map(":".join, pairs))))[col("value")]


def _generate_candidate(key: str, attempt: int) -> Column:
    """Generate a candidate surrogate in the format of ``value``, with valid check digits."""
    kind, value = col("kind"), col("value")

    def generate_for_kind(seed: Column) -> Column:
        def randomize(template: Column) -> Column:
            return _randomize_characters(template, seed)

        def randomize_stem(suffix_pattern: str) -> Column:
            # Lengthen the word after repeated collisions to enlarge the candidate space.
            padding = repeat(
                left(value, lit(1)), attempt // _ATTEMPTS_AVOIDING_REAL_VALUES
            )
            stem = concat(regexp_replace(value, suffix_pattern, ""), padding)
            return concat(randomize(stem), regexp_extract(value, suffix_pattern, 0))

        octets = [
            1 + pmod(xxhash64(seed, lit(n)), lit(n)) for n in (223, 255, 253, 254)
        ]
        card_digits = concat(left(value, lit(1)), randomize(substr(value, lit(3))))
        return (
            when(kind == "ip", concat_ws(".", *octets))
            .when(kind == "email", randomize_stem(r"\.[^.]+$"))
            .when(kind == "family_name", randomize_stem(_GENDERED_ENDING))
            .when(kind == "card", let(card_digits, _with_luhn_digit))
            .when(
                kind == "iban",
                _build_iban(left(value, lit(2)), randomize(substr(value, lit(5)))),
            )
            .otherwise(randomize(value))
        )

    inner_hash = sha2(concat_ws("|", lit(key), lit(attempt), kind, value), 256)
    return let(sha2(concat(lit(key), inner_hash), 256), generate_for_kind)


def _randomize_characters(template: Column, seed: Column) -> Column:
    """Replace each digit, vowel and consonant with a random one of the same class and script."""

    def replace_character(character: Column, position: Column) -> Column:
        choices = when(character.rlike(r"\p{N}"), "0123456789")
        for script, (vowels, consonants) in ALPHABETS.items():
            choices = choices.when(lit(vowels).contains(character), vowels)
            choices = choices.when(character.rlike(rf"\p{{Is{script}}}"), consonants)
        choices = choices.when(character.rlike(r"\p{L}"), ALPHABETS["Latin"][1])
        position_hash = xxhash64(seed, position)
        return let(
            choices.otherwise(character),
            lambda charset: substr(
                charset, (1 + pmod(position_hash, length(charset))).cast("int"), lit(1)
            ),
        )

    return array_join(transform(split(template, ""), replace_character), "")


def _with_luhn_digit(digits: Column) -> Column:
    def apply_weight(digit: Column, position_from_right: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(position_from_right % 2 == 0, doubled).otherwise(digit).cast("int")

    terms = transform(split(reverse(digits), ""), apply_weight)
    total = aggregate(terms, lit(0), lambda acc, x: acc + x)
    return concat(digits, pmod(-total, lit(10)).cast("string"))


def _build_iban(country: Column, account: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    remainder = aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), update_mod97
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def _match_mention_format(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Format the surrogate with the mention's case, separators and country code."""

    def replace_character(character: Column, position: Column) -> Column:
        position_from_right = regexp_count(
            substr(mention, position + 1), lit(r"[A-Z\d]")
        )
        is_replaceable = character.rlike(r"[A-Z\d]") & (
            position_from_right <= length(surrogate)
        )
        return when(
            is_replaceable, substr(surrogate, -position_from_right, lit(1))
        ).otherwise(character)

    formatted = upper(array_join(transform(split(mention, ""), replace_character), ""))
    return (
        when(kind.isin(*_NUMERIC_KINDS), formatted)
        .when(mention == upper(mention), upper(surrogate))
        .when(mention.rlike(r"^\p{Lu}"), initcap(surrogate))
        .otherwise(surrogate)
    )
