"""Mine message templates from comments.

A text is converted to its template in three steps. First, obvious variables are masked: URLs, code
spans and words containing a digit. Next, further variables are inferred from the comments: a token
position is variable if it takes many values across otherwise identical lines. Finally, consecutive
duplicate lines are collapsed, so that lists of any length share a template.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pullscribe.operators.keyed import look_up
from pullscribe.sources.scratch import materialize

PLACEHOLDER = "<*>"

# A word may have inner dots, slashes and dashes, as names, paths and versions do.
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}_]++(?:[./-][\p{L}\p{M}\p{N}_]++)*+"
_WORD_START_PATTERN = r"(?<![\p{L}\p{M}\p{N}_./-])"
_VARIABLE_PATTERN = "|".join(
    [
        r"\bhttps?://\S++",
        r"`[^`\n]++`",
        _WORD_START_PATTERN + r"[+-]?(?=[\p{L}\p{M}_./-]*+\p{N})" + _WORD_PATTERN,
    ]
)
_TOKEN_PATTERN = rf"<\*>|{_WORD_PATTERN}"
# The first pass finds tokens that vary alone; the second finds those that only vary with another.
_NUM_PASSES = 2
# A word with at least this relative frequency at its position stays literal, despite any outliers.
_DOMINANT_SHARE = 0.9


def mask_variables(body: Column) -> Column:
    """Mask obvious variables, normalise whitespace and drop blank lines."""
    masked = F.regexp_replace(body, _VARIABLE_PATTERN, PLACEHOLDER)
    normalised = F.regexp_replace(masked, r"\h{2,}+|[\h&&[^ ]]", " ")
    return F.btrim(F.regexp_replace(normalised, r" ?\v[ \v]*+", "\n"), F.lit(" \n"))


def _split_lines(column: str) -> Column:
    return F.split(column, "\n")


def _mask_variable_tokens(lines: DataFrame, min_variants: int) -> DataFrame:
    """Mask the tokens in each line's ``pattern`` that take many values in the same context."""
    tokens = F.regexp_extract_all("pattern", F.lit(f"{_TOKEN_PATTERN}|."), 0)
    # XOR lets one token be removed from a line's hash in constant time, regardless of line length.
    token_hashes = F.transform(
        "tokens", lambda token, position: F.xxhash64(position, token)
    )
    line_hash = F.aggregate(
        token_hashes, F.lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )
    hashed_lines = lines.withColumn("tokens", tokens).withColumn("line_hash", line_hash)
    hashed_lines = materialize(hashed_lines, "tokens")
    masked_tokens = F.transform(
        "tokens",
        lambda token, i: F.when(F.array_contains("slots", i), PLACEHOLDER).otherwise(
            token
        ),
    )
    return look_up(
        hashed_lines,
        _find_variable_positions(hashed_lines, min_variants),
        ["line_hash"],
    ).select("line", "comments", F.array_join(masked_tokens, "").alias("pattern"))


def _find_variable_positions(hashed_lines: DataFrame, min_variants: int) -> DataFrame:
    """Return the positions to mask (``slots``) per ``line_hash``, skipping single-word lines."""
    other_tokens_hash = F.col("line_hash").bitwiseXOR(F.xxhash64("position", "token"))
    word_count = F.regexp_count("pattern", F.lit(_WORD_PATTERN)).alias("words")
    candidate_tokens = (
        hashed_lines.groupBy("line_hash", "tokens", word_count)
        .agg(F.sum("comments").alias("comments"))
        .select(
            "line_hash",
            "words",
            "comments",
            F.posexplode("tokens").alias("position", "token"),
        )
        .filter(F.col("token").rlike(_TOKEN_PATTERN))
        .withColumn("context", F.xxhash64(other_tokens_hash, "position"))
    )
    is_variable = (F.count("*") >= min_variants) | F.bool_or(
        F.col("token") == PLACEHOLDER
    )
    contexts = candidate_tokens.groupBy("context").agg(
        is_variable.alias("varies"), F.sum("comments").alias("in_context")
    )
    return (
        look_up(candidate_tokens, contexts.filter("varies"), ["context"], "inner")
        .filter(
            (F.col("words") > 1)
            & (F.col("comments") < _DOMINANT_SHARE * F.col("in_context"))
        )
        .groupBy("line_hash")
        .agg(F.collect_list("position").alias("slots"))
    )


def learn_templates(masked_texts: DataFrame, min_variants: int) -> DataFrame:
    """Infer a ``template`` for each distinct masked text (``shape``), given its ``comments`` count.

    Collected lists only ever hold the positions of one line or the lines of one text.
    """
    patterns = (
        masked_texts.select(F.explode(_split_lines("shape")).alias("line"), "comments")
        .groupBy("line")
        .agg(F.sum("comments").alias("comments"), F.col("line").alias("pattern"))
    )
    for _ in range(_NUM_PASSES):
        patterns = materialize(
            _mask_variable_tokens(patterns, min_variants), "patterns"
        )

    text_hash = F.sha2("shape", 256).alias("shape_id")
    numbered_lines = masked_texts.select(
        text_hash, _split_lines("shape").alias("lines")
    ).select("shape_id", F.posexplode("lines").alias("number", "line"))
    ordered_patterns = F.sort_array(F.collect_list(F.struct("number", "pattern")))[
        "pattern"
    ]
    collapsed_patterns = F.filter(
        "patterns", lambda line, i: ~line.eqNullSafe(F.get("patterns", i - 1))
    )
    return (
        look_up(numbered_lines, patterns, ["line"])
        .groupBy("shape_id")
        .agg(ordered_patterns.alias("patterns"))
        .join(masked_texts.select("shape", text_hash), "shape_id")
        .select("shape", F.array_join(collapsed_patterns, "\n").alias("template"))
    )


def summarize_templates(comments: DataFrame, min_variants: int = 5) -> DataFrame:
    """Return one row per template with its usage statistics.

    Every comment counts towards exactly one template; a one-off text is its own template. A high
    ``most_on_one_subject`` indicates flooding, and ``example`` is the template's shortest comment.
    A position needs ``min_variants`` distinct words to be masked, which keeps "passed" and "failed"
    in separate templates.
    """

    def build_usage_aggs() -> list[Column]:
        return [
            F.sum("comments").alias("comments"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.min_by("example", F.struct(F.octet_length("example"), "example")).alias(
                "example"
            ),
        ]

    masked_comments = comments.select(
        mask_variables(F.col("body")).alias("shape"),
        "subject_id",
        F.lit(1).alias("comments"),
        F.col("created_at").alias("first_at"),
        F.col("created_at").alias("last_at"),
        F.col("body").alias("example"),
    )
    usage_stats = materialize(
        masked_comments.groupBy("shape", "subject_id").agg(*build_usage_aggs()),
        "shapes",
    )
    masked_texts = usage_stats.groupBy("shape").agg(F.sum("comments").alias("comments"))
    templates = learn_templates(masked_texts, min_variants)
    subject_aggs = F.count("*").alias("subjects"), F.max("comments").alias(
        "most_on_one_subject"
    )
    share = (F.col("comments") / usage_stats.agg(F.sum("comments")).scalar()).alias(
        "share"
    )
    return (
        look_up(usage_stats, templates, ["shape"])
        .groupBy("template", "subject_id")
        .agg(*build_usage_aggs())
        .groupBy("template")
        .agg(*build_usage_aggs(), *subject_aggs)
        .select(
            "template",
            "comments",
            share,
            "subjects",
            "most_on_one_subject",
            "first_at",
            "last_at",
            "example",
        )
    )
