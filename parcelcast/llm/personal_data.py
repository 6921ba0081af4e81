"""Finding and masking personal data, by patterns that are bootstrapped from the corpus.

Emails, IP addresses, card numbers and phone numbers are recognised by their form. They are the
seeds. The words around a mention are its patterns, and patterns and values form a graph: a pattern
is as reliable as the values it stands beside, and a value as its most reliable pattern. Reliable
patterns thus uncover identifiers of unknown forms, which vouch for further patterns in turn.
Everything is done with built-in functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelcast.llm.documents import (
    IDENTITY_COLUMNS,
    join_results,
    select_identity_and_text,
    temp_column_name,
    text_or_empty,
)
from parcelcast.llm.storing import Store, scratch_tables, stored
from parcelcast.operators.joins import lookup_join

# Look-behinds and possessive repeats change no match. They keep long words from taking quadratic
# time, and long matches from overflowing the stack.
SEED_PATTERNS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))"
        r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What could be an identifier: a token with a digit or an at sign, and any digit groups after it.
LEARNED_KIND = "identifier"
CANDIDATE_PATTERN = (
    r"(?<![\p{L}0-9_@./+-])(?=[\p{L}_./+-]*+[0-9@])[\p{L}0-9_@./+-]*[\p{L}0-9]"
    r"(?:(?<=[0-9])\x20[0-9]++(?:-[0-9]++)*+(?![\p{L}_@]))*+"
)
MIN_CANDIDATE_CHARS = 6
PII_KINDS = (*SEED_PATTERNS, LEARNED_KIND)
# Words after which an identifier is personal from the start.
CONTEXT_KEYWORDS = (
    "password",
    "passwd",
    "secret",
    "token",
    "api_key",
    "passport",
    "ssn",
    "iban",
)

CONTEXT_CHARS = 48
LETTERS = r"[\p{L}_]++"
GAP = r"[^\p{L}\p{N}_\n]*+"
SPAN_TYPE = "array<struct<start: long, end: long, kind: string>>"


def find_personal_data(
    documents: DataFrame,
    *,
    cues: Sequence[str] = CONTEXT_KEYWORDS,
    min_confidence: float = 0.6,
    min_support: int = 3,
    rounds: int = 3,
) -> DataFrame:
    """Add ``spans``: the ``start``, exclusive ``end`` and ``kind`` of all personal data in a text.

    Places count code points, and spans are sorted by start and then as in ``KINDS``. Seeds of
    different kinds may overlap; a learned identifier overlaps none. In each of up to ``rounds``
    rounds, a pattern is trusted if it follows a cue, or if it has ``min_support`` distinct known
    values and their confidences make up ``min_confidence`` of all its distinct values plus one.
    Repeated rows and copies thus add no evidence.

    A null or empty text has no spans. Every row stays, whatever its id, and so do all columns but
    an earlier ``spans``. An empty table gives no rows.
    """
    return _with_spans(documents, "spans", cues, min_confidence, min_support, rounds)


def mask_personal_data(
    documents: DataFrame,
    *,
    cues: Sequence[str] = CONTEXT_KEYWORDS,
    min_confidence: float = 0.6,
    min_support: int = 3,
    rounds: int = 3,
) -> DataFrame:
    """Replace what :func:`find_personal_data` finds by its kind, such as ``[EMAIL]``.

    Overlapping spans get one mask. A null text stays null, and no other column changes.
    """
    name = temp_column_name("spans")
    found = _with_spans(documents, name, cues, min_confidence, min_support, rounds)
    spans, text = F.col(name), F.col("text")
    covered = F.array_prepend(
        _prefix_scan(spans["end"], F.greatest), F.lit(0).cast("long")
    )

    def piece(start: Column, span: Column) -> Column:
        kept = text.substr(start + 1, F.coalesce(span["start"], F.length(text)) - start)
        mask = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.when(span.isNull(), kept).when(
            span["start"] >= start, F.concat(kept, mask)
        )

    masked = F.array_join(F.zip_with(covered, spans, piece), "")
    return found.withColumn(
        "text", F.when(F.size(spans) > 0, masked).otherwise(text)
    ).drop(name)


def _with_spans(
    documents: DataFrame,
    name: str,
    cues: Sequence[str],
    min_confidence: float,
    min_support: int,
    rounds: int,
) -> DataFrame:
    """Texts without a digit or an at sign hold no mention, and are neither parsed nor shuffled."""
    may_mention = text_or_empty().rlike("[0-9@]")
    with scratch_tables(documents.sparkSession, "personal-data") as store:
        mentions = store(
            _extract_mentions(select_identity_and_text(documents.filter(may_mention)))
        )
        known = _bootstrap_confidence(
            mentions, cues, min_confidence, min_support, rounds, store
        )
        rank = F.array_position(F.lit(list(PII_KINDS)), F.col("kind")).alias("rank")
        ordered = F.array_sort(F.collect_list(F.struct("start", rank, "end", "kind")))
        spans = (
            lookup_join(mentions.drop("before", "after"), known, "value")
            .dropna(subset="confidence")
            .groupBy(*IDENTITY_COLUMNS)
            .agg(F.transform(ordered, lambda span: span.dropFields("rank")).alias(name))
        )
        searched = join_results(
            documents.filter(may_mention), stored(spans, "personal-data-spans")
        )
    none = F.array().cast(SPAN_TYPE)
    others = documents.filter(~may_mention).drop(name).withColumn(name, none)
    return searched.withColumn(name, F.coalesce(name, none)).union(others)


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Each distinct seed or candidate with its place and the text on both sides."""
    forms = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.regexp_extract_all("text", F.lit(form), 0).alias("values"),
            F.split("text", form).alias("gaps"),
        )
        for kind, form in {**SEED_PATTERNS, LEARNED_KIND: CANDIDATE_PATTERN}.items()
    ]
    n_values = F.size("values")
    before = F.slice("gaps", 1, n_values)
    after = F.slice("gaps", 2, n_values)
    steps = F.zip_with(
        before, "values", lambda gap, value: F.length(gap) + F.length(value)
    )
    found = F.arrays_zip(
        F.col("values").alias("value"),
        _prefix_scan(steps, lambda total, step: total + step).alias("end"),
        F.transform(before, lambda gap: F.right(gap, F.lit(CONTEXT_CHARS))).alias(
            "before"
        ),
        F.transform(after, lambda gap: F.left(gap, F.lit(CONTEXT_CHARS))).alias(
            "after"
        ),
    )
    end = F.col("end").cast("long")
    mentions = (
        texts.select(*IDENTITY_COLUMNS, F.inline(F.array(*forms)))
        .select(*IDENTITY_COLUMNS, "kind", F.inline(found))
        .filter(_is_valid(F.col("kind"), F.col("value")))
        .withColumns({"start": end - F.length("value"), "end": end})
        .distinct()
    )
    return _drop_covered_candidates(mentions)


def _prefix_scan(values: Column, combine) -> Column:
    """Running totals of an array, in a logarithmic number of passes that double their reach."""
    passes = F.sequence(
        F.lit(0), F.floor(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int")
    )

    def widen(totals: Column, power: Column) -> Column:
        reach = F.pow(2, power).cast("int")
        return F.transform(
            totals,
            lambda own, at: F.coalesce(combine(F.get(totals, at - reach), own), own),
        )

    return F.aggregate(passes, values, widen)


def _is_valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    is_address = F.forall(
        F.split(value, r"\."), lambda part: part.try_cast("int") <= 255
    )
    return (
        F.when(kind == "ip", is_address)
        .when(kind == "card", F.length(digits).between(12, 19) & _passes_luhn(digits))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .when(kind == LEARNED_KIND, F.length(value) >= MIN_CANDIDATE_CHARS)
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    from_right = F.regexp_extract_all(F.reverse(digits), F.lit("."), 0).cast(
        "array<int>"
    )
    doubled = F.transform(from_right, lambda digit, place: digit * (1 + place % 2))
    total = F.aggregate(
        doubled, F.lit(0), lambda sum_, n: sum_ + F.when(n > 9, n - 9).otherwise(n)
    )
    return total % 10 == 0


def _drop_covered_candidates(mentions: DataFrame) -> DataFrame:
    is_seed = F.col("kind") != LEARNED_KIND
    text = Window.partitionBy(*IDENTITY_COLUMNS)
    seed_end = F.max(F.when(is_seed, F.col("end"))).over(text.orderBy("start"))
    seed_start = F.min(F.when(is_seed, F.col("start"))).over(
        text.orderBy(F.desc("start"))
    )
    covered = ((seed_end > F.col("start")) | (seed_start < F.col("end"))).eqNullSafe(
        True
    )
    return (
        mentions.withColumn("stays", is_seed | ~covered).filter("stays").drop("stays")
    )


def _build_value_pattern_edges(mentions: DataFrame, cues: Sequence[str]) -> DataFrame:
    """The distinct pairs of a value and a pattern, such as ``write to <>`` or ``to <> today``."""

    def context(side: str, form: str) -> Column:
        return F.nullif(F.regexp_extract(F.lower(side), form, 1), F.lit(""))

    slot = F.lit("<>")
    word = context("before", rf"({LETTERS}{GAP})\z")
    two_words = context("before", rf"({LETTERS}{GAP}{LETTERS}{GAP})\z")
    next_word = context("after", rf"\A({GAP}{LETTERS})")
    patterns = [
        F.concat(word, slot),
        F.concat(two_words, slot),
        F.concat(word, slot, next_word),
    ]
    cued = context("before", rf"({LETTERS}){GAP}\z").isin([cue.lower() for cue in cues])
    pattern = F.explode(F.array(*patterns)).alias("pattern")
    return (
        mentions.select("value", cued.alias("cued"), pattern)
        .dropna(subset="pattern")
        .distinct()
    )


def _bootstrap_confidence(
    mentions: DataFrame,
    cues: Sequence[str],
    min_confidence: float,
    min_support: int,
    rounds: int,
    store: Store,
) -> DataFrame:
    """The ``confidence`` of every ``value`` that counts as personal."""
    edges = store(_build_value_pattern_edges(mentions, cues))
    seed_values = (
        mentions.filter(F.col("kind") != LEARNED_KIND).select("value").distinct()
    )
    known = seeds = store(seed_values.withColumn("confidence", F.lit(1.0)))
    n_known = known.count()
    precision = F.sum("confidence") / (F.count("*") + 1)
    reliability = F.when(F.max("cued"), 1.0).when(
        F.count("confidence") >= min_support, precision
    )
    for _ in range(rounds):
        scored = lookup_join(edges, known, "value", spread_by="pattern").groupBy(
            "pattern"
        )
        trusted = scored.agg(reliability.alias("confidence"))
        trusted = store(trusted.filter(F.col("confidence") >= min_confidence))
        vouched = (
            lookup_join(edges, trusted, "pattern")
            .select("value", "confidence")
            .dropna()
        )
        best = F.max("confidence").alias("confidence")
        known = store(vouched.union(seeds).groupBy("value").agg(best))
        n_before, n_known = n_known, known.count()
        if n_known == n_before:
            break
    return known
