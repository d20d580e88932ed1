"""Tell the names of people from other capitalised spans, in SQL functions only.

Each span is scored as a whole, from three sources:

1. Its own *evidence*: titles, :mod:`cue words <pullscribe.llm.name_cues>` around it, and its shape.
2. The corpus's *votes*. Wherever a span's own evidence is clear, it votes on its words as given
   names and as surnames, so a name that one text introduces is known in all the others, and words
   that mostly name places count against a person (after Collins and Singer, "Unsupervised models
   for named entity classification", 1999).
3. Its text: a span that is joined to a person by "and", or has the surname of one, is a person too,
   and every word of a person's name is that name wherever else the text has it.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pullscribe.llm import name_cues as cues
from pullscribe.llm.columns import is_one_of
from pullscribe.operators.keyed import look_up, prefilter_by_keys
from pullscribe.session import get_shuffle_partitions
from pullscribe.sources.scratch import materialize

# A span with this score names a person.
PERSON_THRESHOLD = 2
FEATURE_WEIGHTS = {
    "titled": 20,
    "introduced": 4,
    "cue_before": 2,
    "cue_after": 2,
    "middle_initial": 2,
    "first_initial": 1,
    "weak_cue_before": 1,
    "verb_after": 1,
    "pronoun_after": 1,
    "cue_against": -1,
    "single": -2,
    "overlong": -2,
    "thing": -8,
}
# What the words of a span add: a listed given name, the sign of the votes in either role, and a
# surname that the text also uses on its own.
LISTED = 3
VOTED_GIVEN = 2
VOTED_SURNAME = 1
SURNAME_ALONE = 1
# The mean vote on a word counts if it is at least this far from 0. A title votes twice.
VOTE_MARGIN = 0.25
CONTEXT_CHARACTERS = 48

_MAX_NAME_WORDS = 4
_CONJUNCTIONS = [" and ", " & "]


def build_han_name_patterns(text: Column) -> Column:
    """Patterns for both parts of each Chinese name that a text has before a title.

    Without capitals to go by, only these find the name where it comes again without its title.
    """

    def patterns(name: Column) -> Column:
        family = F.left(name, F.lit(1))
        given = F.substr(name, F.lit(2))
        return (
            F.when(given == "", F.concat(family, F.lit(cues.HAN_TITLE_LOOKAHEAD)))
            .when(
                F.length(given) == 1,
                F.format_string("%s(?=%s)|(?<=%1$s)%2$s", family, given),
            )
            .otherwise(F.format_string("%s(?=%s)|%2$s", family, given))
        )

    titled = F.regexp_extract_all(text, F.lit(cues.HAN_NAME), 0)
    may_have = reduce(or_, map(text.contains, sum(cues.HAN_TITLES.values(), [])))
    return F.when(may_have, F.transform(F.array_distinct(titled), patterns))


def _is_known_given_name(
    word: Column, genders: tuple[str, ...] = ("female", "male")
) -> Column:
    names = [
        names for (_, gender), names in cues.GIVEN_NAMES.items() if gender in genders
    ]
    return is_one_of(word, [name.lower() for name in sum(names, [])])


def _words(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(cues.SPAN_WORD_PATTERN), 0)


def drop_sentence_starters(texts: DataFrame) -> DataFrame:
    """Drop from each text's ``mentions`` the many single words that just open a sentence.

    Such a word can be a name only if a word with the same first letters stands out in that text.
    """

    def stands_out(found: Column) -> Column:
        return F.concat(found.before, found.mention, found.after).rlike(cues.HINT)

    def matters(found: Column) -> Column:
        word = F.lower(found.mention)
        is_one_word = found.mention.rlike(r"^[\p{Lu}\p{Ll}]+$")
        return (
            ~is_one_word
            | F.array_contains("openings", F.left(word, F.lit(2)))
            | _is_known_given_name(word)
        )

    notable = F.lower(F.array_join(F.filter("mentions", stands_out).mention, " "))
    openings = F.array_distinct(
        F.regexp_extract_all(notable, F.lit(r"(?<!\p{L})\p{L}."), 0)
    )
    # A generator keeps the optimizer from computing the openings again for each mention.
    with_openings = texts.withColumn("openings", F.explode(F.array(openings)))
    return with_openings.withColumn("mentions", F.filter("mentions", matters)).drop(
        "openings"
    )


def _score_spans(spans: DataFrame) -> DataFrame:
    """Add the ``evidence`` of each span's own shape and context, and the ``gender`` shown there."""
    span = F.col("mention")
    before = F.col("before")
    after = F.col("after")
    previous = F.substring_index("lead", " ", -1)

    def comes_after(phrases: list[str]) -> Column:
        return is_one_of(F.lower(previous), phrases) | is_one_of(
            F.lower("lead"), phrases
        )

    def has_pronoun(gender: str) -> Column:
        return F.col("in_full") & after.rlike(
            rf" (?i:{'|'.join(cues.PRONOUNS[gender])}) "
        )

    def shows(gender: str) -> Column:
        titled = is_one_of(previous, cues.TITLE_SPELLINGS[gender])
        titled |= is_one_of(F.left(after, F.lit(2)), cues.HAN_TITLES[gender])
        is_sure = titled | _is_known_given_name(first, (gender,))
        return F.when(is_sure, FEATURE_WEIGHTS["titled"]).otherwise(
            has_pronoun(gender).cast("int")
        )

    first, last = (F.lower(F.element_at("words", end)) for end in (1, -1))
    different = F.array_distinct("words")
    is_han = span.rlike(r"^\p{IsHan}")
    single = ~span.rlike("[ .]") | (F.size(different) == 1)
    # Weak signs count only where both a given name and a surname are spelled out.
    in_full = ~single & (
        F.size(F.filter(different, lambda word: F.length(word) > 1)) > 1
    )
    signs = {
        "titled": is_one_of(previous, sum(cues.TITLE_SPELLINGS.values(), [])) | is_han,
        "introduced": comes_after(cues.INTRODUCTIONS),
        "cue_before": comes_after([*cues.ROLES_AND_GREETINGS, *cues.CUES_BEFORE]),
        "cue_after": after.rlike(f"^{cues.CUE_AFTER}"),
        "middle_initial": span.rlike(r"[^.] \p{Lu}\."),
        "first_initial": span.rlike(r"^.\."),
        "weak_cue_before": comes_after(cues.WEAK_CUES_BEFORE),
        "verb_after": F.col("in_full") & after.rlike(r"^ [a-z]{2,}ed\b"),
        "pronoun_after": has_pronoun("female") | has_pronoun("male"),
        "cue_against": comes_after(cues.NEGATIVE_CUES),
        "single": single,
        "overlong": F.regexp_count(span, F.lit(r"[^.] \p{Lu}")) >= _MAX_NAME_WORDS,
        "thing": ~single
        & (
            is_one_of(first, cues.PLACE_PREFIXES)
            | is_one_of(last, cues.NON_PERSON_HEAD_NOUNS)
        ),
    }
    opens = (before == "") | before.rlike(cues.SENTENCE_END)
    return (
        spans.withColumns(
            {
                "lead": F.regexp_extract(before, cues.LEFT_CONTEXT_PATTERN, 0),
                "words": _words(span),
            }
        )
        .withColumn("in_full", in_full)
        .withColumns(signs)
        .withColumns(
            {
                "evidence": sum(
                    F.col(sign).cast("int") * FEATURE_WEIGHTS[sign] for sign in signs
                ),
                "gender": shows("female") - shows("male"),
                "opens": opens & ~F.col("titled") & ~F.col("introduced"),
                "joins_last": before.isin(_CONJUNCTIONS) & ~F.col("single"),
                "joins_next": after.isin(_CONJUNCTIONS) & ~F.col("single"),
                "surname": F.regexp_extract(span, cues.SURNAME_PATTERN, 0),
            }
        )
    )


def _explode_words(weighed: DataFrame) -> DataFrame:
    """One row per word of each span, with its ``identity`` and its ``role`` there."""
    tails = F.slice(F.split("mention", cues.SPAN_WORD_PATTERN), 2, F.size("words"))
    parts = F.posexplode(
        F.arrays_zip(F.col("words").alias("mention"), tails.alias("tail"))
    )
    kept = [
        "number",
        "place",
        "evidence",
        "gender",
        "titled",
        "single",
        "thing",
        "opens",
    ]
    kept += ["in_full", "joins_last", "joins_next", "surname"]
    word, small = F.col("mention"), F.lower("mention")
    role = (
        F.when(is_one_of(word, cues.HAN_FAMILY_NAMES), "surname")
        .when(word.rlike(r"^\p{IsHan}"), "given")
        .when(F.length(word) == 1, "initial")
        .when(F.col("single") & ~F.col("titled"), "given")
        .when(F.array_contains(_words("surname"), word), "surname")
        .otherwise("given")
    )
    # A hyphen stands for the ending of a Russian surname.
    stem = F.regexp_replace(small, cues.SURNAME_ENDING, "-")
    return (
        weighed.select(*kept, parts.alias("part", "word"))
        .select(*kept, "part", "word.*")
        .withColumns({"role": role, "listed": _is_known_given_name(small)})
        .withColumn("identity", F.when(F.col("listed"), small).otherwise(stem))
    )


def _aggregate_votes(words: DataFrame) -> DataFrame:
    """For each ``identity`` and ``role``: 1 if it mostly names people, -1 if other things."""
    evidence = F.col("evidence")
    vote = (
        F.when(F.col("titled"), 2)
        .when(evidence >= PERSON_THRESHOLD, 1)
        .when(evidence < 0, -1)
    )
    return (
        words.filter(
            (F.col("titled") | ~F.col("single")) & (F.col("role") != "initial")
        )
        .groupBy("identity", "role")
        .agg(F.avg(vote.otherwise(0)).alias("vote"))
        .filter(F.abs("vote") >= VOTE_MARGIN)
        .withColumn("vote", F.signum("vote").cast("int"))
    )


def recognise_names(spans: DataFrame) -> DataFrame:
    """Split spans into words, and tell of each whether it ``is_name``.

    A span has the ``number`` of its text, its ``place`` there, its ``mention``, and the text
    ``before`` and ``after`` it. A word has its ``part`` within the span, its own ``mention``, and
    the ``tail`` up to the next word.
    """
    words = materialize(_explode_words(_score_spans(spans)), "capitalised-words")
    in_span, alike = (
        Window.partitionBy("number", name) for name in ("place", "identity")
    )
    in_text = Window.partitionBy("number").orderBy("place")

    def best(role: str, worth: Column) -> Column:
        return F.coalesce(
            F.max(F.when(F.col("role") == role, worth)).over(in_span), F.lit(0)
        )

    vote = F.coalesce("vote", F.lit(0))
    score = F.col("score")
    as_given = best(
        "given", F.when(F.col("listed"), LISTED).otherwise(vote * VOTED_GIVEN)
    )
    as_surname = best("surname", vote * VOTED_SURNAME + F.col("alone") * SURNAME_ALONE)
    last, following = (
        F.max(score).over(in_text.rangeBetween(n, n)) >= PERSON_THRESHOLD
        for n in (-1, 1)
    )
    joins_person = F.col("joins_last") & last | F.col("joins_next") & following
    has_known_surname = F.max(F.col("is_known") & (F.col("role") == "surname")).over(
        in_span
    )
    is_name = F.col("is_person") | ~F.col("thing") & (
        F.col("is_known") | has_known_surname
    )
    judged = (
        look_up(words, _aggregate_votes(words), ["identity", "role"])
        .repartition(get_shuffle_partitions(spans.sparkSession), "number")
        .withColumn(
            "alone", (F.col("in_full") & F.max("single").over(alike)).cast("int")
        )
        .withColumn("score", F.col("evidence") + as_given + as_surname)
        .withColumn(
            "is_person",
            score + F.when(joins_person, PERSON_THRESHOLD).otherwise(0)
            >= PERSON_THRESHOLD,
        )
        .withColumn(
            "is_known", F.max(F.expr("is_person AND role <> 'initial'")).over(alike)
        )
        .withColumn("is_name", is_name)
    )
    return materialize(judged, "names")


def infer_name_attributes(words: DataFrame, texts: DataFrame) -> DataFrame:
    """Each ``identity`` that is a name, whether it mostly ``is_given`` and whether ``is_female``.

    Gender goes by the lists, then by titles, first names and pronouns, and last by the ending. A
    word that only ever opens a sentence, and that the ``texts`` also have in lower case, is no name
    after all.
    """
    identity = F.col("identity")
    is_given = F.col("role") == "given"
    names = (
        words.filter(F.col("is_name") & (F.col("role") != "initial"))
        .groupBy("identity", "listed")
        .agg(
            F.sum(
                F.when(~is_given, -1).when(F.expr("is_person OR NOT single"), 1)
            ).alias("given"),
            F.sum("gender").alias("gender"),
            F.bool_and(F.col("opens") & is_given & (F.col("part") == 0)).alias(
                "only_opens"
            ),
        )
    )
    names = materialize(names, "name-words")
    doubtful = names.filter(F.col("only_opens") & ~F.col("listed"))
    if not doubtful.isEmpty():
        small = F.regexp_extract_all("text", F.lit(r" (\p{Ll}++)(?![^ ,.]|\.\S)"), 1)
        seen = texts.select(F.explode(F.array_distinct(small)).alias("identity"))
        ordinary = doubtful.join(
            prefilter_by_keys(seen, doubtful, ["identity"]).distinct(), "identity"
        )
        names = names.join(ordinary, "identity", "left_anti")
    is_female = (
        F.when(F.col("listed"), _is_known_given_name(identity, ("female",)))
        .when(F.col("gender") != 0, F.col("gender") > 0)
        .otherwise(identity.rlike("[aая]$"))
    )
    mostly_given = F.col("listed") | F.coalesce(F.col("given") > 0, F.lit(False))
    return names.select(
        "identity", mostly_given.alias("is_given"), is_female.alias("is_female")
    )
