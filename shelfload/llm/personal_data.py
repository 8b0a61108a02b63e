"""Detect and redact personal data (PII) and the terms that disclose it, using only native Spark expressions.

Regular expressions find the protected entities: e-mail addresses, IP addresses, card numbers and phone numbers.
Masking an entity is not enough when a nearby term, such as its owner's name, allows re-identification.
Following Sánchez and Batet (2016), a term discloses the fraction PMI(entity; term) / IC(entity) of an entity's
information content. Both are estimated from document frequencies over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    greatest,
    inline,
    length,
    lit,
    log2,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from shelfload.llm.corpus import StepStorage, select_document_texts, update_texts
from shelfload.operators.lookup import lookup_join

# Patterns for the protected entities. Lookbehinds and possessive quantifiers do not affect the matches; they
# keep matching linear in time and constant in stack depth on very long runs.
ENTITY_PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Two space-separated numbers form one match above, which fails validation. These patterns match each separately.
RUN_ON_PATTERNS = {
    "run_on_card": r"[0-9](?<![0-9]{2})[0-9]{13,18}+(?![0-9])",
    "run_on_phone": r"\+[0-9](?:[\x20().-]{0,2}[0-9]){9,14}?(?![0-9])",
}
TERM_PATTERN = r"\p{L}[\p{L}\p{M}]*+"

# Tie-break order for spans with the same start. Revealing terms are removed and suggestive terms are generalised.
SPAN_KINDS = (*ENTITY_PATTERNS, *RUN_ON_PATTERNS, "revealing", "suggestive")


@dataclass(frozen=True)
class DisclosurePolicy:
    """Thresholds for deciding whether a term discloses an entity.

    A term co-occurs with an entity if it is within `context_terms` terms before or after it. The pair must
    co-occur in at least `min_documents` documents, since any rare word would appear disclosing in just one.
    A disclosure of 1 means that the term only ever occurs together with the entity.
    """

    generalise_from: float = 0.8
    remove_from: float = 0.95
    context_terms: int = 8
    min_documents: int = 2


def find_personal_data(
    documents: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return the personal data `spans` for each `doc_id`, sorted by start and kind.

    Each span has `kind`, `start`, `end` (exclusive) and `replacement`, with offsets in code points.

    Entities are the leftmost non-overlapping matches of each kind, excluding those that fail validation. A card
    or phone number that fails only because of an adjacent number gets a `run_on_` span. Spans of different
    kinds may overlap. A disclosing term is flagged throughout each document in which it co-occurs with the
    entity, so documents without entities, including null or empty ones, have no spans. Duplicate texts count
    as separate documents.

    Rows with a null id are dropped, rows are deduplicated by id, and other columns are ignored. Empty input
    produces an empty result.
    """
    texts = select_document_texts(documents)
    doc_spans = texts.select("doc_id").join(
        _find_spans(texts, policy), "doc_id", "left"
    )
    output_spans_sql = "transform(spans, span -> struct(span.kind, span.start, span.end, span.replacement))"
    return doc_spans.selectExpr(
        "doc_id", f"coalesce({output_spans_sql}, array()) AS spans"
    )


def redact_personal_data(
    documents: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return all documents with the spans from `find_personal_data` redacted. Texts without spans are unchanged.

    Entities are replaced with a placeholder such as `[EMAIL]`, suggestive terms are replaced with `[NAME]` or
    `[WORD]`, and revealing terms are removed.
    """
    texts = select_document_texts(documents)
    spans = _find_spans(texts, policy)
    affected_texts = texts.join(
        StepStorage(documents.sparkSession).store_for_join(spans.select("doc_id")),
        "doc_id",
        "left_semi",
    )
    # Array indexing takes constant time, whereas each substring call would scan the text from the start.
    characters = affected_texts.join(spans, "doc_id").select(
        "doc_id", "spans", split("text", "").alias("characters")
    )

    def build_substring_sql(start: str, end: str) -> str:
        return f"IF({start} < {end}, array_join(transform(sequence({start}, {end} - 1), n -> characters[n]), ''), '')"

    segment_sql = f"{build_substring_sql('span.covered', 'span.start')} || IF(span.end > span.covered, span.replacement, '')"
    suffix_sql = build_substring_sql("array_max(spans.end)", "size(characters)")
    redacted_sql = (
        f"array_join(transform(spans, span -> {segment_sql}), '') || {suffix_sql}"
    )
    return update_texts(
        documents, characters.selectExpr("doc_id", f"{redacted_sql} AS text")
    )


def _find_spans(texts: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return `spans` for the documents that have any. A span's `covered` is the maximum end of the preceding spans."""
    spark = texts.sparkSession
    with StepStorage(spark) as steps:
        entities = steps.store(_extract_entities(texts, policy.context_terms))
        disclosing_terms = steps.store(
            _find_disclosing_terms(
                texts,
                entities.filter(col("kind").isin(*ENTITY_PATTERNS)),
                policy,
                steps,
            )
        )
        affected_texts = texts.join(
            steps.store_for_join(disclosing_terms.select("doc_id").distinct()),
            "doc_id",
            "left_semi",
        )
        terms = _find_matches(affected_texts, {"term": TERM_PATTERN}).withColumn(
            "term", _hash_term(lower("value"))
        )
        kind = when(col("disclosure") >= policy.remove_from, "revealing").otherwise(
            "suggestive"
        )
        columns = ["doc_id", "kind", "start", "end", "value"]
        all_spans = entities.select(columns).union(
            terms.join(disclosing_terms, ["doc_id", "term"]).withColumn("kind", kind)[
                columns
            ]
        )

        ranked = all_spans.withColumn(
            "rank", array_position(lit(list(SPAN_KINDS)), col("kind"))
        )
        preceding_window = (
            Window.partitionBy("doc_id")
            .orderBy("start", "rank")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        with_coverage = ranked.withColumn(
            "covered", zeroifnull(F.max("end").over(preceding_window))
        )
        replacement = expr(
            "CASE kind WHEN 'revealing' THEN '' WHEN 'suggestive' THEN IF(value = lower(value), '[WORD]', '[NAME]')"
            " ELSE '[' || upper(replace(kind, 'run_on_')) || ']' END AS replacement"
        )
        span = struct("start", "rank", "end", "kind", "covered", replacement)
        output_spans = with_coverage.filter(
            f"rank <= {len(ENTITY_PATTERNS)} OR end > covered"
        )
        return StepStorage(spark).store(
            output_spans.groupBy("doc_id").agg(
                sort_array(collect_list(span)).alias("spans")
            )
        )


def _find_matches(
    texts: DataFrame, patterns: Mapping[str, str], *context_columns: Column
) -> DataFrame:
    """Return one row per regex match with `doc_id`, `kind`, `value`, `start`, `end` and any `context_columns`.

    Context columns can reference `before` and `after`, the text up to the neighbouring matches of the same
    kind. Offsets are computed as a running sum of the gap and match lengths.
    """
    match_structs = (
        struct(
            lit(kind).alias("kind"),
            regexp_extract_all("text", lit(pattern), 0).alias("value"),
            split("text", pattern).alias("gaps"),
        )
        for kind, pattern in patterns.items()
    )
    matches_by_kind = texts.select("doc_id", inline(array(*match_structs)))
    explode_sql = "posexplode(transform(value, (v, n) -> struct(v AS value, gaps[n] AS before, gaps[n + 1] AS after)))"
    matches = matches_by_kind.selectExpr("doc_id", "kind", explode_sql).select(
        "doc_id", "kind", "pos", "col.*"
    )
    with_gaps = matches.select(
        "doc_id",
        "kind",
        "pos",
        "value",
        length("before").alias("gap"),
        *context_columns,
    )
    running_window = (
        Window.partitionBy("doc_id", "kind")
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_end_offsets = with_gaps.withColumn(
        "end", F.sum(col("gap") + length("value")).over(running_window)
    )
    return with_end_offsets.withColumn("start", col("end") - length("value")).drop(
        "pos", "gap"
    )


def _extract_entities(texts: DataFrame, context_terms: int) -> DataFrame:
    """Return valid matches, each with an `entity` key hashed from its normalised value and its `context` terms."""
    nearest_terms = (
        F.slice(terms, 1, context_terms)
        for terms in (reverse(_extract_terms("before")), _extract_terms("after"))
    )
    candidates = texts.filter(col("text").rlike("[0-9@]"))
    matches = _find_matches(
        candidates,
        ENTITY_PATTERNS | RUN_ON_PATTERNS,
        concat(*nearest_terms).alias("context"),
    )
    digit_sql = "int(substring(digits, -n, 1))"
    doubled_sql = f"{digit_sql} * 2 % 10 + int({digit_sql} > 4)"
    luhn_sql = f"aggregate(sequence(1, length(digits)), 0, (sum, n) -> sum + IF(n % 2 = 1, {digit_sql}, {doubled_sql}))"
    is_valid_sql = f"""CASE replace(kind, 'run_on_')
        WHEN 'ip' THEN forall(split(value, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))
        WHEN 'card' THEN IF(length(digits) BETWEEN 14 AND 19, {luhn_sql} % 10 = 0, false)
        WHEN 'phone' THEN length(digits) BETWEEN 10 AND 15
        ELSE true END"""
    entity_key_sql = (
        "xxhash64(kind, IF(kind IN ('card', 'phone'), digits, lower(value))) AS entity"
    )
    valid_matches = matches.withColumn(
        "digits", regexp_replace("value", "[^0-9]", "")
    ).filter(is_valid_sql)
    return valid_matches.selectExpr(
        "doc_id", "kind", "start", "end", "value", "context", entity_key_sql
    )


def _find_disclosing_terms(
    texts: DataFrame, entities: DataFrame, policy: DisclosurePolicy, steps: StepStorage
) -> DataFrame:
    """Return the maximum `disclosure` over co-occurring entities for each `doc_id` and `term`.

    Terms scoring below `policy.generalise_from` are omitted.
    """
    entity_terms = entities.select("doc_id", "entity", explode("context").alias("term"))
    cooccurrences = steps.store(
        entity_terms.withColumn("term", _hash_term(col("term"))).distinct()
    )
    pair_counts = _count_documents_by(
        cooccurrences, "entity", "term", name="both"
    ).filter(f"both >= {policy.min_documents}")

    corpus_terms = texts.select(explode(array_distinct(_extract_terms("text")))).select(
        _hash_term(col("col")).alias("term")
    )
    term_counts = _count_documents_by(corpus_terms, "term", name="with_term")
    entity_counts = _count_documents_by(
        entities.select("doc_id", "entity").distinct(), "entity", name="with_entity"
    )
    pair_stats = lookup_join(
        lookup_join(pair_counts, term_counts, ["term"]), entity_counts, ["entity"]
    )

    information_content = log2(texts.count() / col("with_entity"))
    pmi = information_content + log2(col("both") / greatest("with_term", "both"))
    scored = pair_stats.select(
        "entity", "term", try_divide(pmi, information_content).alias("disclosure")
    )
    disclosing_pairs = steps.store_for_join(
        scored.filter(col("disclosure") >= policy.generalise_from)
    )
    return (
        cooccurrences.join(disclosing_pairs, ["entity", "term"])
        .groupBy("doc_id", "term")
        .agg(F.max("disclosure").alias("disclosure"))
    )


def _count_documents_by(df: DataFrame, *keys: str, name: str) -> DataFrame:
    return df.groupBy(*keys).agg(count("*").alias(name))


def _extract_terms(text_column: str) -> Column:
    return regexp_extract_all(lower(text_column), lit(TERM_PATTERN), 0)


def _hash_term(term: Column) -> Column:
    """Hash a term into a grouping and join key, so that rows have a fixed width regardless of word length."""
    return xxhash64(term)
