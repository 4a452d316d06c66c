"""Redaction of PII and of the terms that could reveal it (C-sanitisation; Sanchez and Batet, 2016).

Masking an address is not enough if a rare surname next to it identifies its owner. An entity c has an information
content of ``IC(c) = -log2 p(c)`` bits, of which a term t reveals ``PMI(c; t) = log2 p(c|t) - log2 p(c)``. A term that
reveals at least ``IC(c) / alpha`` bits of any entity is sanitised in every document. It is generalised to its prefix if
the prefix stays below the same threshold, and redacted otherwise.

Probabilities are computed over the whole corpus using only DataFrame functions. A term co-occurs with an entity if it
appears in the entity's context window, so the number of pairs scales with the number of mentions rather than
quadratically with document length. Identical windows count once, because duplicate passages add no evidence.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.llm.expressions import (
    WORD_CHARACTER,
    bound,
    find_match_spans,
    exclusive_scan,
    pack_row_struct,
    with_substrings,
    words_of,
)
from hearthline.llm.identifiers import PII_IDENTIFIERS, Identifier
from hearthline.operators.joins import Lookup, lookup_join
from hearthline.runtime.scratch import materialize

TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REMOVED]"

_WORD_AT_EDGE = rf"\A{WORD_CHARACTER}++|(?<!{WORD_CHARACTER}){WORD_CHARACTER}++\z"


@dataclass(frozen=True)
class DisclosurePolicy:
    """The identifiers to protect and the disclosure threshold for terms.

    With an `alpha` of 1, only terms that fully reveal an entity are sanitised; higher values are stricter. A term must
    appear within `window_chars` of the entity in at least `least_evidence` distinct passages and as many documents. A
    generalised term keeps its first `stem_chars` characters.
    """

    identifiers: tuple[Identifier, ...] = PII_IDENTIFIERS
    alpha: float = 1.05
    window_chars: int = 60
    least_evidence: int = 3
    stem_chars: int = 3


def sanitise(
    documents: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Add or replace the columns ``spans`` and ``sanitised`` (the ``text`` with those spans redacted).

    Each span is ``kind, start, end, replacement``, with code point offsets and an exclusive end. Spans are sorted by
    start, then by kind in policy order, with revealing terms last. Identifiers may overlap each other; terms inside an
    identifier are omitted. All rows are preserved. Null text has no spans and stays null.
    """
    rows = documents.select(
        pack_row_struct(documents, "spans", "sanitised"),
        F.xxhash64("text").alias("text_key"),
    )
    text = F.coalesce(F.col("row.text"), F.lit(""))
    term_lookup = Lookup(
        find_revealing_terms(documents, policy).select("term", "replacement"), ["term"]
    )
    terms = rows.select(
        "text_key", F.explode(F.array_distinct(words_of(text))).alias("term")
    )
    replacements = F.map_from_entries(
        F.collect_set(F.struct("term", "replacement"))
    ).alias("replacements")
    replacements_by_text = (
        term_lookup.join(terms, "inner").groupBy("text_key").agg(replacements)
    )

    all_spans = F.concat(
        _identifier_spans(text, policy),
        _term_spans(text, F.col("replacements"), len(policy.identifiers)),
    )
    result = bound(
        bound(F.sort_array(all_spans), _drop_covered_terms),
        lambda spans: _apply_redactions(F.col("row.text"), spans),
    )
    sanitised = lookup_join(rows, replacements_by_text, ["text_key"]).select(
        "row", F.inline(F.array(result))
    )
    return sanitised.select("row.*", "spans", "sanitised")


def find_revealing_terms(
    documents: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return each lower-cased ``term`` that meets the threshold, its maximum revealed ``share`` and ``replacement``."""

    def to_stem(term: Column) -> Column:
        return F.substring(term, 1, policy.stem_chars)

    def extract_stems(text: Column) -> Column:
        pattern = f"({WORD_CHARACTER}{{1,{policy.stem_chars}}}+){WORD_CHARACTER}*+"
        return F.regexp_extract_all(F.lower(text), F.lit(pattern), 1)

    texts = documents.select(F.coalesce(F.col("text"), F.lit("")).alias("text"))
    mentions = materialize(_extract_mentions(texts, policy))
    corpus_size = max(texts.count(), 1)
    bits = -F.log2(F.col("evidence") / corpus_size)
    entities = Lookup(
        _count_evidence(mentions, ["entity"], policy).select(
            "entity", bits.alias("bits")
        ),
        ["entity"],
    )
    terms = materialize(_score_disclosures(texts, mentions, entities, words_of, policy))
    if terms.isEmpty():
        return terms.withColumn("replacement", F.lit(REDACTION_PLACEHOLDER))

    stems = _score_disclosures(texts, mentions, entities, extract_stems, policy).toDF(
        "stem", "stem_share"
    )
    can_generalise = F.col("stem_share").isNull() & (F.col("stem") != F.col("term"))
    replacement = F.when(can_generalise, F.concat("stem", F.lit("*"))).otherwise(
        REDACTION_PLACEHOLDER
    )
    with_stems = lookup_join(
        terms.withColumn("stem", to_stem(F.col("term"))), stems, ["stem"]
    )
    return with_stems.select("term", "share", replacement.alias("replacement"))


def _extract_mentions(texts: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return ``document, entity, window`` for each identifier match, dropping words truncated by the window."""
    radius = policy.window_chars + 1

    def build_mentions(spans: Column) -> Column:
        def to_mention(
            span: Column, substring: Callable[[Column, Column], Column]
        ) -> Column:
            window = substring(span["start"], span["end"] + 2 * radius)
            whole_words = F.regexp_replace(window, _WORD_AT_EDGE, "")
            entity = F.xxhash64(span["kind"], F.lower(span["value"]))
            return F.struct(entity.alias("entity"), whole_words.alias("window"))

        padded = F.concat(F.lit(" " * radius), F.col("text"), F.lit(" "))
        mentions = with_substrings(
            padded,
            lambda substring: F.transform(
                spans, lambda span: to_mention(span, substring)
            ),
        )
        return F.when(F.size(spans) > 0, mentions)

    with_ids = texts.withColumn("document", F.monotonically_increasing_id())
    return with_ids.select(
        "document",
        F.inline(bound(_identifier_spans(F.col("text"), policy), build_mentions)),
    )


def _count_evidence(
    mentions: DataFrame, keys: list[str], policy: DisclosurePolicy
) -> DataFrame:
    n_documents = F.count_distinct("document")
    evidence = F.least(n_documents, F.count_distinct(F.xxhash64("window")))
    counts = mentions.groupBy(*keys).agg(
        n_documents.alias("together"), evidence.alias("evidence")
    )
    return counts.filter(F.col("evidence") >= policy.least_evidence)


def _score_disclosures(
    texts: DataFrame,
    mentions: DataFrame,
    entities: Lookup,
    extract_terms: Callable[[Column], Column],
    policy: DisclosurePolicy,
) -> DataFrame:
    """Return ``term, share`` for terms that reveal at least ``1 / alpha`` of any entity's information content."""

    def explode_terms(column: str) -> Column:
        return F.explode(F.array_distinct(extract_terms(F.col(column)))).alias("term")

    context_terms = entities.join(mentions, "inner").select(
        "*", explode_terms("window")
    )
    pairs = materialize(
        _count_evidence(context_terms, ["entity", "bits", "term"], policy)
    )
    candidates = Lookup(pairs.select("term").distinct(), ["term"])
    occurrences = texts.select(explode_terms("text"))
    # If there are too many candidates to broadcast, aggregate all terms before joining to keep the shuffle small.
    if candidates.is_small:
        occurrences = candidates.join(occurrences, "left_semi")
    doc_frequencies = occurrences.groupBy("term").agg(F.count("*").alias("documents"))

    n_without_entity = F.greatest(F.col("documents") - F.col("together"), F.lit(0))
    revealed_bits = F.log2(
        F.col("evidence") / (F.col("evidence") + n_without_entity)
    ) + F.col("bits")
    return (
        lookup_join(pairs, doc_frequencies, ["term"], "inner")
        .groupBy("term")
        .agg(F.max(F.try_divide(revealed_bits, "bits")).alias("share"))
        .filter(F.col("share") >= 1 / policy.alpha)
    )


def _matches_to_spans(
    matches: Column, order: int, kind: str, get_replacement: Callable[[Column], Column]
) -> Column:
    def to_span(match: Column) -> Column:
        return F.struct(
            match["start"].alias("start"),
            F.lit(order).alias("order"),
            match["end"].alias("end"),
            F.lit(kind).alias("kind"),
            match["value"].alias("value"),
            get_replacement(match["value"]).alias("replacement"),
        )

    return F.transform(matches, to_span)


def _identifier_spans(text: Column, policy: DisclosurePolicy) -> Column:
    def find_spans(order: int, identifier: Identifier) -> Column:
        return _matches_to_spans(
            identifier.spans(text),
            order,
            identifier.kind,
            lambda _: F.lit(f"[{identifier.kind.upper()}]"),
        )

    return F.concat(
        *(
            find_spans(order, identifier)
            for order, identifier in enumerate(policy.identifiers)
        )
    )


def _term_spans(text: Column, replacements: Column, order: int) -> Column:
    words = find_match_spans(text, f"{WORD_CHARACTER}++")
    spans = _matches_to_spans(
        words,
        order,
        TERM_KIND,
        lambda word: F.try_element_at(replacements, F.lower(word)),
    )
    revealing_spans = F.filter(spans, lambda span: span["replacement"].isNotNull())
    return F.when(replacements.isNotNull(), revealing_spans).otherwise(F.array())


def _drop_covered_terms(spans: Column) -> Column:
    """Add ``reach``, the maximum end of all preceding spans, to each span and drop terms that are already covered."""
    annotated = F.zip_with(
        spans,
        exclusive_scan(spans["end"], F.greatest),
        lambda span, max_end: span.withField("reach", max_end),
    )
    return F.filter(
        annotated,
        lambda span: (span["kind"] != TERM_KIND) | (span["end"] > span["reach"]),
    )


def _apply_redactions(text: Column, spans: Column) -> Column:
    def redact(substring: Callable[[Column, Column], Column]) -> Column:
        uncovered = F.filter(spans, lambda span: span["end"] > span["reach"])
        parts = F.transform(
            uncovered,
            lambda span: F.concat(
                substring(span["reach"], span["start"]), span["replacement"]
            ),
        )
        return F.concat(
            F.array_join(parts, ""),
            substring(F.array_max(spans["end"]), F.length(text)),
        )

    def to_output_span(span: Column) -> Column:
        return F.struct(
            *(
                span[name].alias(name)
                for name in ("kind", "start", "end", "replacement")
            )
        )

    sanitised = F.when(F.size(spans) > 0, with_substrings(text, redact)).otherwise(text)
    return F.struct(
        F.transform(spans, to_output_span).alias("spans"), sanitised.alias("sanitised")
    )
