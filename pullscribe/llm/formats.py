"""Generate unique, format-preserving surrogates from a secret key, using only SQL functions.

A *format* is a string in which each private-use character is a *slot*, a placeholder for any value
of one alphabet, and every other character is a literal. A seed defines a zero-indexed permutation
of all values of a format. Each entity first probes the start of its own permutation, which is
independent of other entities. Collisions are resolved by probing one shared permutation per format,
skipping used values and assigning free ones by rank. This always finds a free value if one exists,
at a cost linear in the number of entities, and a format is widened only when it is exhausted.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pullscribe.llm import name_cues as cues
from pullscribe.operators.keyed import look_up
from pullscribe.operators.ordered import add_row_numbers
from pullscribe.session import get_shuffle_partitions
from pullscribe.sources.scratch import materialize

# Vowels and consonants. Substituting within a class preserves script and pronounceability.
LETTERS = {
    "latin": ("aeiou", "bcdfghjklmnpqrstvwxyz"),
    "cyrillic": ("аеиоуыэюя", "бвгджзклмнпрстфхцчшщ"),
    "greek": ("αεηιουω", "βγδζθκλμνξπρστφχψ"),
}
# Suffixes for synthetic given names.
NAME_ENDINGS = {
    ("latin", "female"): "a ia ina ella etta issa".split(),
    ("latin", "male"): "o an us er on ald".split(),
    ("cyrillic", "female"): "а ия ана ена".split(),
    ("cyrillic", "male"): "ей ий ан ор".split(),
}


def _build_alphabets() -> dict[str, tuple[Sequence, list[str]]]:
    """Map each alphabet to its values and the slots it widens to. Earlier alphabets widen first."""
    alphabets = {
        "octet 1": (range(10), ["octet 2"]),
        "octet 2": (range(10, 100), ["octet 3"]),
        "digit": (range(10), ["digit", "digit"]),
        "octet 3": (range(100, 256), ["octet 3", "digit"]),
        "leading digit": (range(1, 10), ["leading digit", "digit"]),
        "hex letter": ("abcdef", ["hex letter", "digit"]),
    }
    for script, (vowels, consonants) in LETTERS.items():
        vowel = f"{script} vowel"
        consonant = f"{script} consonant"
        alphabets[vowel] = vowels, [vowel, consonant, vowel]
        alphabets[consonant] = consonants, [consonant, vowel]
    alphabets["accented vowel"] = "àáâäèéêëìíîïòóôöùúûü", [
        "accented vowel",
        "latin consonant",
    ]
    for (script, gender), names in cues.GIVEN_NAMES.items():
        ending = f"{script} {gender} ending"
        synthetic_slots = [
            f"{script} consonant",
            f"{script} vowel",
            f"{script} consonant",
            ending,
        ]
        alphabets[f"{script} {gender}"] = [
            name.lower() for name in names
        ], synthetic_slots
        alphabets[ending] = NAME_ENDINGS[script, gender], [ending]
    for category, characters in {
        "family": cues.HAN_FAMILY_NAMES,
        **cues.HAN_GIVEN_CHARACTERS,
    }.items():
        alphabets[f"han {category}"] = characters, [f"han {category}"] * 2
    return alphabets


ALPHABETS = _build_alphabets()
_FIRST_SLOT_CODE_POINT = 0xE000
SLOTS = {name: chr(code) for code, name in enumerate(ALPHABETS, _FIRST_SLOT_CODE_POINT)}
TEXT_ALPHABETS = (
    "digit",
    *(name for name in ALPHABETS if name.endswith(("vowel", "consonant"))),
)
HEX_ALPHABETS = ("digit", "hex letter")

_ENTITY = ["kind", "identity"]
_FORMAT = ["kind", "format"]
_VALUE = ["kind", "surrogate"]
_PROBES_PER_ENTITY = 4
# Shared probes per pending entity, multiplied by this factor again on each retry.
_PROBE_GROWTH_FACTOR = 16
_PROBES_PER_ROW = 1024
# Cap on cardinality; no corpus can exhaust a format with more values than this.
_MAX_CARDINALITY = 2**52


def infer_format(text: Column, alphabets: Sequence[str] = TEXT_ALPHABETS) -> Column:
    """Infer a lower-case text's format by replacing each character in ``alphabets`` with its slot.

    Any other letter becomes a vowel slot of its script, falling back to Latin.
    """
    charsets = {name: "".join(map(str, ALPHABETS[name][0])) for name in alphabets}
    slots = "".join(SLOTS[name] * len(values) for name, values in charsets.items())
    fmt = F.translate(text, "".join(charsets.values()), slots)
    for script, char_class in (
        ("cyrillic", "IsCyrillic"),
        ("greek", "IsGreek"),
        ("latin", "L"),
    ):
        fmt = F.regexp_replace(fmt, rf"\p{{{char_class}}}", SLOTS[f"{script} vowel"])
    return fmt


def _get_slot_values(slot: Column) -> Column:
    lists = [
        F.split(F.lit(" ".join(map(str, values))), " ")
        for values, _ in ALPHABETS.values()
    ]
    return F.coalesce(
        F.get(F.array(*lists), F.ascii(slot) - _FIRST_SLOT_CODE_POINT), F.array(slot)
    )


def get_cardinality(fmt: Column) -> Column:
    """Return the number of values a format can take, capped at ``_MAX_CARDINALITY``."""

    def multiply_by_slot_size(acc: Column, slot: Column) -> Column:
        return F.least(acc * F.size(_get_slot_values(slot)), F.lit(_MAX_CARDINALITY))

    return F.aggregate(F.split(fmt, ""), F.lit(1).cast("bigint"), multiply_by_slot_size)


def get_permuted_value(fmt: Column, seed: Column, index: Column) -> Column:
    """Return the value at ``index`` in the seeded permutation of a format.

    The index is read as a mixed-radix number with one digit per slot, and each digit is rotated by
    a hash of the seed and the preceding values. This is invertible slot by slot, so distinct
    indices give distinct values.
    """

    def make_state(text: Column, seed: Column, quotient: Column) -> Column:
        return F.struct(
            text.alias("text"),
            seed.alias("seed"),
            quotient.cast("bigint").alias("left"),
        )

    def fill_slot(acc: Column, values: Column) -> Column:
        radix = F.size(values)
        digit = ((acc.left + F.pmod(acc.seed, radix)) % radix).cast("int")
        quotient = F.call_function("div", acc.left, radix)
        return make_state(
            F.concat(acc.text, values[digit]), F.xxhash64(acc.seed, digit), quotient
        )

    initial = make_state(F.lit(""), F.xxhash64(seed), index)
    return F.aggregate(
        F.transform(F.split(fmt, ""), _get_slot_values), initial, fill_slot
    ).text


def widen_format(fmt: Column) -> Column:
    """Return the next larger format by widening one slot."""
    slot = F.array_min(F.regexp_extract_all(fmt, F.lit(r"\p{Co}"), 0))
    expansions = F.lit(
        ["".join(SLOTS[name] for name in names) for _, names in ALPHABETS.values()]
    )
    return F.overlay(
        fmt,
        F.get(expansions, F.ascii(slot) - _FIRST_SLOT_CODE_POINT),
        F.instr(fmt, slot),
        1,
    )


def derive_seed(key: str, *values: Column | str) -> Column:
    """Derive a seed that is indistinguishable from random without the key."""
    return F.sha2(F.concat_ws("\0", F.lit(key), *values), 256)


def assign_unique_surrogates(
    entities: DataFrame,
    real_identities: DataFrame,
    key: str,
    postprocess: Callable[[Column], Column],
) -> DataFrame:
    """Assign each (``kind``, ``identity``) a ``surrogate`` that matches its ``format``.

    Within a kind, no surrogate collides with ``real_identities`` or another entity's surrogate.
    ``postprocess`` must be a one-to-one transformation, such as appending a check digit.
    """
    # Repartition explicitly: generating values costs far more than the small row size suggests.
    num_partitions = get_shuffle_partitions(entities.sparkSession)
    used_values = real_identities.select("kind", F.col("identity").alias("surrogate"))

    def generate_free_values(probes: DataFrame, seed_col: str) -> DataFrame:
        value = get_permuted_value(
            F.col("format"), derive_seed(key, "kind", seed_col), F.col("step")
        )
        # Wrapping the value in explode stops the optimizer from recomputing it for each reference.
        generated = probes.withColumn("value", F.explode(F.array(value)))
        candidates = generated.withColumn(
            "surrogate", postprocess(F.col("value"))
        ).drop("value")
        return candidates.join(used_values, _VALUE, "left_anti")

    entity_steps = F.explode(F.sequence(F.lit(0), F.lit(_PROBES_PER_ENTITY - 1)))
    first_pass = (
        generate_free_values(
            entities.repartition(num_partitions, *_ENTITY).withColumn(
                "step", entity_steps
            ),
            "identity",
        )
        .groupBy(_VALUE)
        .agg(F.min(F.struct("step", "identity")).alias("winner"))
        .groupBy("kind", "winner.identity")
        .agg(F.min_by("surrogate", "winner.step").alias("surrogate"))
    )
    assignments = entities.join(first_pass, _ENTITY, "left").withColumn(
        "steps", F.lit(_PROBE_GROWTH_FACTOR)
    )
    assigned_dfs = []
    while True:
        assignments = materialize(assignments, "surrogates")
        assigned_dfs.append(
            assignments.dropna(subset=["surrogate"]).select(*_ENTITY, "surrogate")
        )
        pending = assignments.filter(F.isnull("surrogate")).drop("surrogate")
        if pending.isEmpty():
            return reduce(DataFrame.union, assigned_dfs)
        used_values = used_values.union(assigned_dfs[-1].select(_VALUE))
        probe_limit = F.least(F.sum("steps"), get_cardinality(F.col("format"))).alias(
            "reach"
        )
        probe_ranges = pending.groupBy(_FORMAT).agg(probe_limit)
        free_values = materialize(
            generate_free_values(
                _explode_probe_steps(probe_ranges, num_partitions), "format"
            ),
            "free-values",
        )
        assignments = _assign_free_values(pending, free_values, probe_ranges, key)


def _explode_probe_steps(probe_ranges: DataFrame, num_partitions: int) -> DataFrame:
    """Return one row per format and probe ``step``, spreading long ranges across partitions."""
    last_step = F.col("reach") - 1
    chunk_starts = F.explode(
        F.sequence(F.lit(0).cast("bigint"), last_step, F.lit(_PROBES_PER_ROW))
    )
    steps = F.explode(
        F.sequence("first", F.least(F.col("first") + _PROBES_PER_ROW - 1, last_step))
    )
    chunks = probe_ranges.withColumn("first", chunk_starts).repartition(
        num_partitions, *_FORMAT, "first"
    )
    return chunks.select(*_FORMAT, steps.alias("step"))


def _assign_free_values(
    pending: DataFrame, free_values: DataFrame, probe_ranges: DataFrame, key: str
) -> DataFrame:
    """Assign each format's nth free value to its nth pending entity, ordered by keyed hash."""
    with_sort_key = pending.withColumn("turn", derive_seed(key, *_ENTITY))
    ranked = [
        add_row_numbers(df, _FORMAT, [order_col]).drop("previous", order_col)
        for df, order_col in ((with_sort_key, "turn"), (free_values, "step"))
    ]
    candidates = materialize(
        ranked[0].join(ranked[1], [*_FORMAT, "position"], "left"), "offers"
    )
    # Two formats can produce the same value. The smallest identity keeps it and the others retry.
    accepted = (
        candidates.dropna(subset=["surrogate"]).groupBy(_VALUE).agg(F.min("identity"))
    )
    is_exhausted = F.isnull("surrogate") & (
        F.col("reach") == get_cardinality(F.col("format"))
    )
    next_steps = (
        F.when(is_exhausted, 1).otherwise(F.col("steps").cast("bigint"))
        * _PROBE_GROWTH_FACTOR
    )
    return (
        look_up(candidates, probe_ranges, _FORMAT)
        .join(accepted.toDF("kind", "won", "identity"), _ENTITY, "left")
        .select(
            *_ENTITY,
            F.when(is_exhausted, widen_format(F.col("format")))
            .otherwise(F.col("format"))
            .alias("format"),
            F.col("won").alias("surrogate"),
            next_steps.alias("steps"),
        )
    )
