"""Tests for full name recognition using context cues and corpus voting. All people are fictional."""

import re
from collections import defaultdict
from random import Random
from statistics import mean
from types import SimpleNamespace

import pytest
import regex

from pullscribe.llm import name_cues as cues
from pullscribe.llm import names
from pullscribe.llm.entities import MENTION_START
from pullscribe.llm.formats import NAME_ENDINGS
from tests.llm.test_surrogates import apply_surrogates

WOMAN, MAN = (
    "(?:{}|[A-Z][a-z]+(?:{}))".format(
        *("|".join(lookup[key]) for lookup in (cues.GIVEN_NAMES, NAME_ENDINGS))
    )
    for key in (("latin", "female"), ("latin", "male"))
)
FAMILY = "".join(cues.HAN_FAMILY_NAMES)
HAN_MAN = "".join(cues.HAN_GIVEN_CHARACTERS["male"])
# Maps each input text to the regex that its pseudonymised output must match.
EXAMPLES = {
    "Mr. Kevin Smith came. Smith agreed.": rf"Mr\. {MAN} (\w{{5}}) came\. \1 agreed\.",
    "Dr. Priya Raman met Tobin Brown.": rf"Dr\. {WOMAN} \w{{5}} met {MAN} \w{{5}}\.",
    "John F. Kennedy and Mary Ann Smith": rf"{MAN} [A-EG-Z]\. \w{{7}} and {WOMAN} {WOMAN} \w{{5}}",
    "Mrs. Aisha Khan met Kevin Brown.": rf"Mrs\. {WOMAN} \w{{4}} met (?!Kevin){MAN} \w{{5}}\.",
    "San Diego Zoo": "San Diego Zoo",
    "Mr. van Oakes Jr. and Dr.Vane saw Mme d'Arcy": r"Mr\. van \w+ Jr\. and Dr\.\w+ saw Mme d'\w+",
    "Ueli Amrein visited Paris. Amrein was glad.": r"\w+ (\w{6}) visited Paris\. \1 was glad\.",
    "Mrs. Noor Khan": rf"Mrs\. {WOMAN} \w{{4}}",
    "JOHN SMITH; Smith, John": rf"([A-Z]+) ([A-Z]{{5}}); (?=[A-Z][a-z]+, {MAN})(?i:\2, \1)",
    "Maria de Souza": rf"{WOMAN} de \w{{5}}",
    "王小明先生说，小明是王小明。": rf"([{FAMILY}])([{HAN_MAN}]{{2}})先生说，\2是\1\2。",
    "Mary Quill met Olivia Stone.": rf"{WOMAN} \w{{5}} met {WOMAN} \w{{5}}\.",
    "Diego Marsh, or D. Marsh, left San Diego Zoo": r"(.)\w+ (\w+), or \1\. \2, left San Diego Zoo",
    "Suddenly Ravi Oakes said it, so suddenly.": r"Suddenly \w+ \w{5} said it, so suddenly\.",
    "Dear Sir, my name is Ingrid.": r"Dear Sir, my name is \w+\.",
    "Mr. He saw Kevin's dog.": r"Mr\. [A-Z][aeiou] saw Kevin's dog\.",
    "Jane Vane and Okon Bassey": rf"{WOMAN} \w{{4}} and {MAN} \w{{6}}",
}
REAL_NAMES = """Smith Priya Raman Tobin Brown John Kennedy Mary Ann Noor Khan Maria Souza 王 小明 Quill
    Olivia Stone Marsh Ravi Oakes Ingrid Jane Vane Okon Bassey Aisha Arcy Ueli Amrein""".split()


@pytest.fixture(scope="module")
def rewritten(session) -> dict:
    return dict(zip(EXAMPLES, apply_surrogates(session, list(EXAMPLES))))


@pytest.mark.parametrize("text", EXAMPLES, ids=range(len(EXAMPLES)))
def test_replaces_name_parts_with_matching_surrogates_without_leaks(rewritten, text):
    assert re.fullmatch(EXAMPLES[text], rewritten[text])
    assert not re.search(
        rf"(?i)(?<![a-z])(?:{'|'.join(REAL_NAMES)})(?![a-z])", rewritten[text]
    )


def extract_spans(text: str) -> list[SimpleNamespace]:
    """Extract candidate name spans from Latin-script text, with word roles and local evidence scores."""
    matches = list(regex.finditer(MENTION_START + cues.SPAN_PATTERN, text))
    spans = []
    gaps = regex.split(MENTION_START + cues.SPAN_PATTERN, text)
    for match, before, after in zip(matches, gaps, gaps[1:]):
        left_context, tokens = (
            before.split()[-2:] if before[-1:].isspace() else []
        ), match[0].split()
        phrases = {
            " ".join(left_context).lower(),
            *(word.lower() for word in left_context[-1:]),
        }
        is_single_token = len(tokens) == 1
        features = {
            "titled": any(
                word.strip(".") in sum(cues.TITLES.values(), [])
                for word in left_context[-1:]
            ),
            "introduced": phrases & set(cues.INTRODUCTIONS),
            "cue_before": phrases & {*cues.ROLES_AND_GREETINGS, *cues.CUES_BEFORE},
            "cue_after": regex.match(cues.CUE_AFTER, after),
            "middle_initial": any(token.endswith(".") for token in tokens[1:]),
            "first_initial": tokens[0].endswith("."),
            "weak_cue_before": phrases & set(cues.WEAK_CUES_BEFORE),
            "verb_after": not is_single_token and re.match(r" \w\w+ed\b", after),
            "pronoun_after": not is_single_token
            and re.search(" (?i:he|she|his|her) ", after),
            "cue_against": phrases & set(cues.NEGATIVE_CUES),
            "single": is_single_token,
            "overlong": sum(token.istitle() for token in tokens) > 4,
            "thing": not is_single_token
            and (
                tokens[0].lower() in cues.PLACE_PREFIXES
                or tokens[-1].lower() in cues.NON_PERSON_HEAD_NOUNS
            ),
        }
        words = [token.strip(",.") for token in tokens if token[0].isupper()]
        surname = (
            None
            if is_single_token and not features["titled"]
            else words[0 if "," in match[0] else -1]
        )
        roles = {
            word: "surname" if word == surname else "given"
            for word in words
            if word[1:]
        }
        evidence = sum(
            names.FEATURE_WEIGHTS[feature]
            for feature, is_active in features.items()
            if is_active
        )
        conjunct_offsets = [
            offset
            for offset, gap in ((-1, before), (1, after))
            if gap == " and " and not is_single_token
        ]
        spans.append(
            SimpleNamespace(
                **features, roles=roles, evidence=evidence, joined=conjunct_offsets
            )
        )
    return spans


def find_names_reference(texts: list[str]) -> list[list[str]]:
    """Return the person name tokens in each text, excluding initials."""
    corpus = [extract_spans(text) for text in texts]
    votes = defaultdict(list)
    for span in (
        span for spans in corpus for span in spans if span.titled or not span.single
    ):
        vote = (
            2
            if span.titled
            else (span.evidence >= names.PERSON_THRESHOLD) - (span.evidence < 0)
        )
        for word_role in span.roles.items():
            votes[word_role].append(vote)

    def score_word(word: str, role: str) -> int:
        if role == "given" and any(
            word in given_names for given_names in cues.GIVEN_NAMES.values()
        ):
            return names.LISTED
        mean_vote = mean(votes[word, role] or [0])
        sign = (mean_vote >= names.VOTE_MARGIN) - (mean_vote <= -names.VOTE_MARGIN)
        return sign * (names.VOTED_GIVEN if role == "given" else names.VOTED_SURNAME)

    results = []
    for spans in corpus:
        known_names, standalone_words = set(), {
            word for span in spans if span.single for word in span.roles
        }
        for span in spans:
            span.score = span.evidence
            for role in ("given", "surname"):
                role_words = [word for word in span.roles if span.roles[word] == role]
                span.score += max(
                    (score_word(word, role) for word in role_words), default=0
                )
            span.score += names.SURNAME_ALONE * any(
                word in standalone_words for word in role_words
            )
        for i, span in enumerate(spans):
            has_person_conjunct = any(
                spans[i + offset].score >= names.PERSON_THRESHOLD
                for offset in span.joined
            )
            span.is_person = (
                span.score + names.PERSON_THRESHOLD * has_person_conjunct
                >= names.PERSON_THRESHOLD
            )
            known_names |= span.roles.keys() if span.is_person else set()
        results.append([])
        for span in spans:
            has_known_surname = any(
                word in known_names
                for word, role in span.roles.items()
                if role == "surname"
            )
            name_mask = [
                not span.thing and (has_known_surname or word in known_names)
                for word in span.roles
            ]
            results[-1] += [
                word
                for word, is_name in zip(span.roles, name_mask)
                if is_name or span.is_person
            ]
    return results


PERSON_TEMPLATES = ["Dr. {} {} was late.", "We met {} {} there.", "Then {} {} said no."]
PERSON_TEMPLATES += [
    "It was signed by {} {}.",
    "So {} Q. {} won.",
    "{0} {1} wrote it, and {1} left.",
]
PERSON_TEMPLATES += ["{} {} visited us on her way.", "{0} {1} opened it. We thank {1}."]
# These templates have no context cue, so detection relies on votes from other texts.
PERSON_TEMPLATES += [
    "A prize for {} {}.",
    "{} {} has left.",
    "Also: {1}, {0}.",
    "Jane Roe and {} {}",
]
PLACE_TEMPLATES = [
    "We live in {} {}.",
    "The road to {} {} is long.",
    "{} {} has a harbour.",
]
PLACE_TEMPLATES += [
    "It lies near {} {}.",
    "A map of {} {}.",
    "We met at the {} {} Museum.",
]


def test_distinguishes_out_of_vocabulary_names_from_places(spark):
    rng = Random(0)
    synthetic_words = (
        "".join(rng.choices("bo ka lu mi ne ra su ti".split(), k=5)) for _ in range(999)
    )
    name_pool = list(dict.fromkeys(word.title() for word in synthetic_words))
    people = [(rng.choice(name_pool[:80]), surname) for surname in name_pool[80:280]]
    places = list(zip(name_pool[280:480], name_pool[480:680]))
    mentions = [
        (pair, template)
        for pair in people
        for template in rng.sample(PERSON_TEMPLATES, 3)
    ]
    mentions += [
        (pair, template)
        for pair in places
        for template in rng.sample(PLACE_TEMPLATES, 3)
    ]
    texts = [template.format(*pair) for pair, template in mentions]

    replaced_words = [
        [
            old
            for old, new in zip(*(re.findall(r"\w\w+", text) for text in text_pair))
            if old != new
        ]
        for text_pair in zip(texts, apply_surrogates(spark, texts))
    ]
    assert replaced_words == find_names_reference(texts)
    recall = mean(
        set(pair) <= set(words)
        for (pair, _), words in zip(mentions[:600], replaced_words)
    )
    assert recall > 0.97 and not any(replaced_words[600:])
