"""Regex patterns and context cue words for detecting person names.

Patterns use Java regex syntax. A name does not have to appear in these lists to be detected.
"""

from pullscribe.llm.entities import WORD_END

# Common given names by script and gender. They seed corpus-level voting and serve as surrogates.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """Alice Anna Barbara Carmen Charlotte Claire Elena Elizabeth Emily Emma
        Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucia Margaret Maria Marie
        Mary Monika Olivia Patricia Sarah Sofia Sophie Susan""".split(),
    (
        "latin",
        "male",
    ): """Andrew Antonio Carlos Charles Daniel David Diego Francisco George Hans
        Jacques James Javier John Joseph Juan Klaus Louis Luis Matthew Michael Miguel Pablo Paul
        Peter Pierre Richard Robert Stefan Thomas William Wolfgang""".split(),
    (
        "cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
}
# Common Chinese family names, and characters that are common in given names.
HAN_FAMILY_NAMES = list(
    "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林高罗郑梁谢宋唐许韩邓冯曹彭肖田董潘袁蔡蒋余杜叶程魏苏吕丁"
    "卢姚沈钟姜崔谭陆范汪廖石金韦贾夏邹熊孟秦邱侯江尹薛雷龙史陶贺毛段郝顾龚邵钱戴严莫孔"
)
HAN_GIVEN_CHARACTERS = {
    "female": list("芳娜敏静丽艳娟霞秀玲婷雪慧莉梅琳洁倩颖燕"),
    "male": list("伟强磊军勇杰涛明超刚辉鹏斌宇浩凯健俊峰建"),
}

# Honorifics by the gender they indicate. Chinese honorifics follow the name.
TITLES = {
    "female": "Mrs Ms Miss Frau Mme Madame Sra Señora Signora Госпожа госпожа".split(),
    "male": "Mr Sir Herr Herrn Monsieur Sr Señor Signor Господин господин".split(),
    None: "Dr Prof Mx".split(),
}
HAN_TITLES = {"female": ["女士", "小姐"], "male": ["先生"]}
PRONOUNS = {"female": ["she", "her"], "male": ["he", "his"]}

# Phrases that are almost always followed directly by a name.
INTRODUCTIONS = [
    "name is",
    "name:",
    "regards,",
    "sincerely,",
    "me llamo",
    "ich heiße",
    "зовут",
]
# Job titles and greetings that precede a name but are not part of it.
ROLES_AND_GREETINGS = """dear hello hi thanks contact president senator governor mayor minister judge officer
    captain coach doctor professor author""".split()
# Other cues that commonly precede or follow a person name.
CUES_BEFORE = (
    """met meet meets asked ask told thanked married interviewed hired emailed phoned
    invited author: contact: customer: patient: from: to: cc: signed,""".split()
)
CUES_BEFORE += [
    f"{verb} by" for verb in "written signed posted edited reviewed founded".split()
]
CUES_BEFORE += [f"{verb} to" for verb in "spoke speak talked talk wrote".split()]
CUES_AFTER = """said says wrote writes told asked replied agreed explained recalled met married died
    smiled spoke lives works thinks believes who sagte dijo сказал сказала""".split()
# Birth and age cues.
CUES_AFTER += ["was born", r"\d\d(?=,)"]
# Prepositions that precede people somewhat more often than places.
WEAK_CUES_BEFORE = ["by", "with"]
# Articles and prepositions that usually precede places and other non-person entities.
NEGATIVE_CUES = "the a an in at near into across from".split()

# Leading words of place names, and trailing head nouns of non-person entity names.
PLACE_PREFIXES = (
    "san santa são los las new north south east west lake mount fort port cape".split()
)
NON_PERSON_HEAD_NOUNS = """airport association avenue bank bridge building center centre city college company
    corp corporation council county foundation gmbh group hospital hotel inc institute island
    library license ltd museum river road school square stadium station street theatre university
    valley zoo""".split()
# Function words that can start a sentence but never a name.
SENTENCE_STARTERS = """a about after also although an and as ask at because before but by for from he her here
    his how however if in it later meanwhile meet my near now of on once our she since so soon that
    the their then there these they this to today until we what when where while why with yesterday
    you your""".split()
# Lower-case particles inside a name.
PARTICLES = "al bin da das de del della den der di dos du el ibn la le ten ter van von zu".split()
# Suffixes that may follow a name but are not part of it.
SUFFIXES = "Jr II III IV PhD MD".split()
# Russian surname and patronymic suffixes, which mark gender rather than identity.
SURNAME_ENDING = r"(?<=..)(?:(?:ов|ев)(?:а|ич|на)?|ина?|ск(?:ий|ая))$"

TITLE_SPELLINGS = {
    gender: [
        variant
        for title in titles
        for variant in (f"{title}.", f"{title.upper()}.", title)
    ]
    for gender, titles in TITLES.items()
}
_TITLE = "|".join(sum(TITLE_SPELLINGS.values(), [])).replace(".", r"\.")
_HAN_TITLE = "|".join(sum(HAN_TITLES.values(), []))

_WORD = (
    rf"(?=\p{{Lu}})(?!(?:{_TITLE}|{'|'.join(SUFFIXES)}){WORD_END})\p{{Lu}}(?:['’]\p{{Lu}})?"
    rf"[\p{{Lu}}\p{{Ll}}\p{{M}}]{{1,30}}+{WORD_END}(?![\w.%+-]{{0,63}}+@)"
)
_NOT_STOPWORD = (
    rf"(?!(?i:{'|'.join([*SENTENCE_STARTERS, *ROLES_AND_GREETINGS])}){WORD_END})"
)
_INITIALS = rf"(?:\p{{Lu}}\. ?){{1,3}}{_NOT_STOPWORD}"
_PARTICLES = rf"(?:(?:{'|'.join(PARTICLES)})[ -]|[dl]['’]){{1,2}}"
_NAME_SEPARATOR = rf"(?:-| (?:{_INITIALS}|{_PARTICLES})?)"
_INVERTED_NAME_TAIL = (
    rf", {_NOT_STOPWORD}{_WORD}(?: \p{{Lu}}(?=\.(?! ?\p{{Lu}})))?(?= ?[;:(\n]|\.|$)"
)

# A span is a full run of capitalised words with its initials and particles, or "Surname, Given".
SPAN_PATTERN = (
    rf"(?=\p{{Lu}})(?:{_INITIALS}|{_NOT_STOPWORD}|(?<=(?:{_TITLE}) )){_WORD}"
    rf"(?:{_INVERTED_NAME_TAIL}|(?:{_NAME_SEPARATOR}{_WORD}){{0,7}})"
)
SPAN_WORD_PATTERN = r"\p{Lu}(?:['’]\p{Lu})?[\p{L}\p{M}]*|\p{IsHan}+"
# A span's surname: the text before a comma, the text from a particle onwards, or the last word.
SURNAME_PATTERN = r"^[^,]+(?=,)|(?<![^ .])(?:\p{Ll}.*|[^ .]+)$"
# The one or two words before a span, skipping any leading particles of the name.
LEFT_CONTEXT_PATTERN = (
    rf"(?<!\p{{L}})(?:\p{{L}}++ )??\p{{L}}++[.,:]?(?=\s{{0,2}}(?:{_PARTICLES})?\z)"
)
SENTENCE_END = r"""[.!?:\n]["'“” ]*\z"""
CUE_AFTER = rf",? (?:{'|'.join(CUES_AFTER)}){WORD_END}"
HAN_NAME = rf"[{''.join(HAN_FAMILY_NAMES)}]\p{{IsHan}}{{0,2}}?(?={_HAN_TITLE})"
HAN_TITLE_LOOKAHEAD = f"(?={_HAN_TITLE})"

_CANDIDATE_CAPITAL = (
    rf"(?<=[\p{{L}}\p{{M}},:][\s'’-]{{1,2}})|[\p{{L}}\p{{M}}]{{1,31}}+{CUE_AFTER}"
    rf"|(?=\p{{L}}{{1,8}}+\.)(?:{_TITLE}|\p{{Lu}}\.)\s{{0,2}}\p{{Lu}}"
)
# Prefilter: without a match, all spans are single sentence-initial words, which are not names and
# cast no votes. Consuming a character before the lookbehind is the fastest way to skip most text.
HINT = rf"[^a-z ](?<=(?=(?=\p{{Lu}})(?:{_CANDIDATE_CAPITAL})|(?=[一-鿿])(?:{_HAN_TITLE})).)"
