"""Java regular expressions for identifiers that can be detected by their format alone."""

# The country code or trunk prefix of a phone number, which is preserved.
DIALLING_PREFIX = r"^(?:0|\+(?:\d{1,3}(?=\D)|[17]|\d\d))"
# The suffix of a street address, which is preserved.
STREET_TYPES = (
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Street St Way".split()
)

_ALPHANUMERIC = r"\p{Lu}\p{Ll}\d"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"

# One pattern per kind of identifier. The first pattern to match a mention determines its kind.
IDENTIFIER_PATTERNS = {
    "email": rf"(?![_.%+-]{{1,64}}+@)[{_ALPHANUMERIC}_][{_ALPHANUMERIC}_.%+-]{{0,63}}+@"
    rf"(?:[{_ALPHANUMERIC}-]{{1,63}}+\.){{1,8}}[\p{{Lu}}\p{{Ll}}]{{2,24}}",
    "ip": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "ipv6": r"(?=[\p{XDigit}:]{0,8}\d)\p{XDigit}{4}(?:::?\p{XDigit}{1,4}+){2,7}",
    "iban": r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "card": r"(?<!\d\.)(?:\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5})",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){7,12}"
    r"|(?<!\d[ .,-])0[1-9]\d{0,3}[ -]\d{3,4}[ -]?\d{3,4}(?![ .,-]\d)",
    "street": rf"[1-9]\d{{0,4}}[A-Za-z]? (?:\p{{Lu}}\p{{Ll}}{{1,20}} ){{1,3}}"
    rf"(?:{'|'.join(STREET_TYPES)})",
}
_TOKEN_CHARACTER = r"[A-Za-z0-9_+/-]"
# Access keys are detected by their issuer's prefix, or by the name they are assigned to.
_SECRET_PATTERN = (
    rf"(?={_TOKEN_CHARACTER}{{16}})(?={_TOKEN_CHARACTER}{{0,40}}?\d)(?:(?=AKIA|gh[pousr]_|sk-|xox[abps]-)"
    rf"""|(?<=(?i:token|secret|key|password)["']? ?[=:] ?["']?)){_TOKEN_CHARACTER}++"""
)

# Matches the start of any word that is not plain lower case. The cheapest checks come first.
MENTION_START = rf"(?<![a-z])(?![a-zß-ÿ]*+(?:[ ,]|\.\s))(?<![{_ALPHANUMERIC}_])"
WORD_END = rf"(?![{_ALPHANUMERIC}_])"

_NUMERIC_ID_PATTERN = "|".join(
    IDENTIFIER_PATTERNS[kind] for kind in ("ip", "ssn", "card", "phone", "street")
)
_ALPHANUMERIC_ID_PATTERN = "|".join(
    [
        *(IDENTIFIER_PATTERNS[kind] for kind in ("email", "ipv6", "iban")),
        _SECRET_PATTERN,
    ]
)
# Matches any identifier. Apply it at positions where a mention may start.
IDENTIFIER_PATTERN = (
    rf"(?:{_ALPHANUMERIC_ID_PATTERN}|(?=[\d+(])(?:{_NUMERIC_ID_PATTERN})){WORD_END}"
)
# Every text containing an identifier matches this prefilter, which is much cheaper to evaluate.
PREFILTER_PATTERN = "[0-9@]"
