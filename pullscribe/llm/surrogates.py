"""Pseudonymise personal data (PII) with keyed surrogates of the same type, using only SQL functions.

A *mention* is a span of text, and its *identity* is its normalised form, without insignificant case
or punctuation, so ``(415) 555-0100`` and ``+1 415.555.0100`` are one entity. Identifiers are detected
by :mod:`pattern <pullscribe.llm.entities>`, and :mod:`names <pullscribe.llm.names>` by context
and corpus statistics. Each identity in the corpus gets one :mod:`unique surrogate
<pullscribe.llm.formats>`, derived from a secret key and rendered in each mention's case and
punctuation. Equal identities get the same surrogate, and different identities get different ones.

Only documents that may contain personal data are materialized and shuffled.
"""

import hmac
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pullscribe.llm import entities, formats, names
from pullscribe.llm import name_cues as cues
from pullscribe.llm.formats import HEX_ALPHABETS, SLOTS, infer_format
from pullscribe.operators.keyed import look_up
from pullscribe.session import get_shuffle_partitions
from pullscribe.sources.scratch import materialize

_ENTITY_KEY = ["kind", "identity"]
# Sentinel ``part`` for a piece of the original text, so it sorts after all its replacement words.
_OLD = 2**16


def replace_personal_data(documents_df: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text`` and count the replacements in ``n_entities``, keeping other columns.

    Email, IP and street addresses, phone, card, bank account and social security numbers and
    access keys are replaced anywhere in a text of any length. Every word and initial of a name is
    also replaced if a title, a cue word, a common given name or its use elsewhere in the corpus
    identifies it as a person's; names without such evidence are left unchanged. Surrogates preserve
    the gender and script of given names, the country of phone and account numbers, and the first
    digit and validity of card numbers.

    Null, empty and PII-free texts are returned unchanged, with a count of 0. No ID is required,
    duplicate rows are rewritten identically, an existing ``n_entities`` is overwritten, and empty
    input gives an empty result. On a surrogate collision, the smaller identity keeps the surrogate.
    Uniqueness takes priority over format: surrogates grow longer only when a format is exhausted.

    The ``key`` appears in query plans, so keep the event log as private as the key.
    """
    text = F.col("row.text")
    has_identifier = text.rlike(entities.MENTION_START + entities.IDENTIFIER_PATTERN)
    may_contain_pii = (
        text.rlike(cues.HINT) | text.rlike(entities.PREFILTER_PATTERN) & has_identifier
    ).eqNullSafe(True)
    rows_df = documents_df.drop("n_entities").select(F.struct("*").alias("row"))
    candidates_df = materialize(
        _split_on_mentions(rows_df.filter(may_contain_pii)), "personal-data"
    )

    spans_df = materialize(_extract_mentions_with_context(candidates_df), "mentions")
    is_name_span = F.col("mention").rlike(r"^[^\d@]+$")
    words_df = names.recognise_names(spans_df.filter(is_name_span))
    identifiers_df = spans_df.filter(~is_name_span).select(
        "number", "place", "mention", _classify_mention().alias("kind")
    )
    identifiers_df = materialize(
        identifiers_df.withColumn("identity", _normalize_mention()), "identifiers"
    )

    names_df = names.infer_name_attributes(words_df, rows_df.select(text))
    entities_df = (
        identifiers_df.select(_ENTITY_KEY)
        .distinct()
        .withColumn("format", _identifier_format(key))
    )
    entities_df = entities_df.union(
        names_df.select(F.lit("name"), "identity", _name_format())
    )
    originals_df = (
        identifiers_df.select(_ENTITY_KEY)
        .union(words_df.select(F.lit("name"), "identity"))
        .distinct()
    )
    surrogates_df = formats.assign_unique_surrogates(
        materialize(entities_df, "entities"), originals_df, key, _with_check_digits
    )

    kind = F.when(F.col("role") == "initial", "initial").otherwise("name")
    mentions_df = words_df.withColumn("kind", F.when(F.col("is_name"), kind))
    mentions_df = mentions_df.unionByName(identifiers_df, allowMissingColumns=True)
    rewritten_df = _reassemble_text(
        candidates_df.join(
            _build_replacements(mentions_df, surrogates_df, key), "number", "left"
        )
    )
    unchanged_df = rows_df.filter(~may_contain_pii).withColumn("n_entities", F.lit(0))
    return unchanged_df.union(rewritten_df).select("row.*", "n_entities")


def _split_on_mentions(rows_df: DataFrame) -> DataFrame:
    """Assign each row a ``number`` and split its text into ``pieces``, mentions at odd indices."""
    text = F.col("row.text")
    base_pattern = f"{entities.IDENTIFIER_PATTERN}|{cues.SPAN_PATTERN}"
    alternatives = F.concat_ws(
        "|", F.lit(base_pattern), names.build_han_name_patterns(text)
    )
    pattern = F.concat(F.lit(f"{entities.MENTION_START}(?:"), alternatives, F.lit(")"))
    # A text will not contain its own hash, which makes the hash a safe delimiter.
    delimiter = F.format_string("\uffff%x\uffff", F.xxhash64(text))
    delimited = F.regexp_replace(
        text, pattern, F.concat(delimiter, F.lit("$0"), delimiter)
    )
    return rows_df.select(
        F.monotonically_increasing_id().alias("number"),
        F.col("row").withField("text", F.lit(None).cast("string")).alias("row"),
        F.split(delimited, delimiter).alias("pieces"),
    )


def _extract_mentions_with_context(candidates_df: DataFrame) -> DataFrame:
    """Return each relevant mention with its index (``place``) and ``before``/``after`` context."""
    context_length = F.lit(names.CONTEXT_CHARACTERS)

    def build_mention(index: Column) -> Column:
        before, mention, after = (
            F.get("pieces", 2 * index + offset) for offset in range(3)
        )
        context = F.right(before, context_length).alias("before"), F.left(
            after, context_length
        ).alias("after")
        return F.struct(index.alias("place"), mention.alias("mention"), *context)

    num_mentions = F.shiftright(F.size("pieces"), 1)
    indices = F.slice(F.sequence(F.lit(0), num_mentions), 1, num_mentions)
    mentions_df = candidates_df.select(
        "number", F.transform(indices, build_mention).alias("mentions")
    )
    return names.drop_sentence_starters(mentions_df).select(
        "number", F.inline("mentions")
    )


def _reassemble_text(candidates_df: DataFrame) -> DataFrame:
    """Rebuild the text of each ``row`` from its pieces, applying the replacements in ``new``."""

    def tag_original(text: Column, index: Column) -> Column:
        return F.struct(
            index.alias("place"), F.lit(_OLD).alias("part"), text.alias("text")
        )

    def should_keep(piece: Column, index: Column) -> Column:
        return (piece.part < _OLD) | ~F.get("merged", index - 1).place.eqNullSafe(
            piece.place
        )

    merged = F.sort_array(F.concat(F.transform("pieces", tag_original), "new"))
    text = F.array_join(F.coalesce(F.filter("merged", should_keep).text, "pieces"), "")
    return candidates_df.withColumn(
        "merged", F.when(F.col("n_entities") > 0, merged)
    ).select(F.col("row").withField("text", text), F.coalesce("n_entities", F.lit(0)))


def _build_replacements(
    mentions_df: DataFrame, surrogates_df: DataFrame, key: str
) -> DataFrame:
    """Collect the replacement pieces for each text's mentions into ``new``, keyed by ``number``."""
    first_letter = F.left("mention", F.lit(1))
    # If a text also contains "Mary Quill", "M. Quill" gets the initial of Mary's surrogate.
    name_window = Window.partitionBy("number", F.lower("surname"), first_letter)
    given_initial = F.min(
        F.when(F.col("role") == "given", F.left("new", F.lit(1)))
    ).over(name_window)
    initial = F.coalesce(
        given_initial, F.translate(first_letter, *_build_initials_mapping(key))
    )
    output_text = F.concat_ws("", F.coalesce("new", "mention"), "tail").alias("text")
    piece = F.struct(
        F.expr("2 * place + 1 AS place"), F.expr("nvl(part, 0) AS part"), output_text
    )
    return (
        look_up(mentions_df, surrogates_df, _ENTITY_KEY)
        .select(
            "number",
            "place",
            "part",
            "kind",
            "role",
            "surname",
            "mention",
            "tail",
            _render_surrogate(),
        )
        .repartition(get_shuffle_partitions(surrogates_df.sparkSession), "number")
        .withColumn("new", _case_by_kind(F.col("new"), initial=initial))
        .groupBy("number")
        .agg(
            F.count("new").cast("int").alias("n_entities"),
            F.collect_list(piece).alias("new"),
        )
    )


def _build_initials_mapping(key: str) -> tuple[str, str]:
    """Return the uppercase letters and their replacements under a keyed cyclic permutation.

    Initials are permuted because any large corpus already uses every one of them.
    """

    def hash_letter(letter: str) -> bytes:
        return hmac.digest(key.encode(), letter.encode(), "sha256")

    cycles = [
        "".join(sorted("".join(letters), key=hash_letter))
        for letters in formats.LETTERS.values()
    ]
    return (
        "".join(cycles).upper(),
        "".join(cycle[1:] + cycle[0] for cycle in cycles).upper(),
    )


def _interleave(separators: Column, values: Column) -> Column:
    """Concatenate each separator with the corresponding value, appending any extra values."""
    return F.array_join(
        F.zip_with(separators, values, lambda sep, value: F.concat_ws("", sep, value)),
        "",
    )


def _case_when(cases: Sequence[tuple[Column, Column]], default: Column) -> Column:
    return reduce(lambda acc, case: acc.when(*case), cases, F).otherwise(default)


def _case_by_kind(default: Column, **cases: Column) -> Column:
    return _case_when(
        [(F.col("kind") == kind, value) for kind, value in cases.items()], default
    )


def _classify_mention() -> Column:
    patterns = entities.IDENTIFIER_PATTERNS.items()
    cases = [
        (F.col("mention").rlike(f"^(?:{pattern})$"), F.lit(kind))
        for kind, pattern in patterns
    ]
    return _case_when(cases, F.lit("secret"))


def _dialling_prefix() -> Column:
    return _case_by_kind(
        F.lit(""), phone=F.regexp_extract("mention", entities.DIALLING_PREFIX, 0)
    )


def _strip_prefix(text: Column | str, prefix: Column) -> Column:
    return F.substr(text, F.length(prefix) + 1)


def _normalize_mention() -> Column:
    digits = F.regexp_replace(_strip_prefix("mention", _dialling_prefix()), r"\D", "")
    lowercased = F.lower("mention")
    return _case_by_kind(
        lowercased,
        iban=F.replace(lowercased, F.lit(" ")),
        card=digits,
        ssn=digits,
        phone=digits,
    )


def _identifier_format(key: str) -> Column:
    """Build the surrogate format for each ``identity``. Non-slot characters are kept as literals."""
    identity = F.col("identity")

    def extract_groups(pattern: str, count: int) -> list[Column]:
        return [
            F.regexp_extract(identity, pattern, group + 1) for group in range(count)
        ]

    def infer_number_format(text: Column) -> Column:
        return F.overlay(infer_format(text), F.lit(SLOTS["leading digit"]), 1, 1)

    local_part, domain, suffix = extract_groups(r"^(.*)(@.*)(\.[^.]*)$", 3)
    # Addresses in the same domain get the same surrogate domain.
    surrogate_domain = formats.get_permuted_value(
        infer_format(domain), formats.derive_seed(key, domain), F.lit(0)
    )
    issuer, token = extract_groups(r"^(akia|[a-z]{2,4}[_-](?=.*\d)|)(.*)", 2)
    token_format = F.when(
        token.rlike(r"^\p{XDigit}+$"), infer_format(token, HEX_ALPHABETS)
    )
    address, street_type = extract_groups(r"^(.*)( \S+)$", 2)
    ip_format = identity
    for num_digits in (3, 2, 1):
        ip_format = F.regexp_replace(
            ip_format, rf"\d{{{num_digits}}}", SLOTS[f"octet {num_digits}"]
        )
    country, account = extract_groups(r"^(..)..(.*)", 2)
    network, card = extract_groups(r"^(.)(.*).", 2)
    return _case_by_kind(
        infer_format(identity),
        email=F.concat(infer_format(local_part), surrogate_domain, suffix),
        ip=ip_format,
        ipv6=infer_format(identity, HEX_ALPHABETS),
        iban=F.concat(country, F.lit("00"), infer_format(account)),
        card=F.concat(
            network, infer_format(card), (_luhn_sum(identity) % 10).cast("string")
        ),
        phone=infer_number_format(identity),
        street=F.concat(infer_number_format(address), street_type),
        secret=F.concat(issuer, token_format.otherwise(infer_format(token))),
    )


def _name_format() -> Column:
    """Build the surrogate format for each name.

    Given names are chosen by script and gender. Other names keep their shape and any suffix.
    """
    identity = F.col("identity")
    is_given = F.col("is_given")

    def match_given_name(script: str) -> tuple[Column, Column]:
        slot = F.when(F.col("is_female"), SLOTS[f"{script} female"])
        condition = (
            is_given
            & identity.rlike(rf"^\p{{Is{script.title()}}}")
            & ~identity.endswith("-")
        )
        return condition, slot.otherwise(SLOTS[f"{script} male"])

    han_family_case = identity.rlike(r"^\p{IsHan}"), F.lit(SLOTS["han family"])
    is_han_given, han_slot = match_given_name("han")
    cases = [
        match_given_name("latin"),
        match_given_name("cyrillic"),
        (is_han_given, F.repeat(han_slot, F.length(identity))),
    ]
    return _case_when([*cases, han_family_case], infer_format(identity))


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda total, value: total + value)


def _with_check_digits(value: Column) -> Column:
    """Set the check digits of card numbers (Luhn) and IBANs (ISO 7064).

    For a card, the last digit of ``value`` specifies the target Luhn sum modulo 10.
    """

    def update_mod97(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    payload = F.left(value, F.length(value) - 1)
    luhn_delta = F.right(value, F.lit(1)).cast("int") - _luhn_sum(
        F.concat(payload, F.lit("0"))
    )
    rotated = F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4)))
    remainder = F.aggregate(F.split(rotated, ""), F.lit(0), update_mod97)
    return _case_by_kind(
        value,
        card=F.concat(payload, F.pmod(luhn_delta, F.lit(10)).cast("string")),
        iban=F.overlay(value, F.format_string("%02d", 98 - remainder), 3),
    )


def _render_surrogate() -> Column:
    """Render each ``surrogate`` in the case and punctuation of its ``mention``, or null if absent."""
    mention = F.col("mention")
    surrogate = F.col("surrogate")
    prefix = _dialling_prefix()

    def match_case(text: Column) -> Column:
        def match_char_case(new: Column, old: Column) -> Column:
            return F.when(old != F.lower(old), F.upper(new)).otherwise(new)

        is_uppercase = (mention == F.upper(mention)) & (mention != F.lower(mention))
        case_matched = F.array_join(
            F.zip_with(F.split(text, ""), F.split(mention, ""), match_char_case), ""
        )
        return F.when(is_uppercase, F.upper(text)).otherwise(case_matched)

    punctuation = F.split(_strip_prefix(mention, prefix), r"\d")
    formatted_number = F.concat(
        prefix, _interleave(punctuation, F.split(surrogate, ""))
    )
    surname_suffix = F.regexp_extract(F.lower(mention), cues.SURNAME_ENDING, 0)
    rendered = _case_by_kind(
        match_case(surrogate),
        name=match_case(F.replace(surrogate, F.lit("-"), surname_suffix)),
        iban=_interleave(F.split(mention, r"\w"), F.split(F.upper(surrogate), "")),
        card=formatted_number,
        ssn=formatted_number,
        phone=formatted_number,
    )
    return F.when(surrogate.isNotNull(), rendered).alias("new")
