"""Redaction of personal identifiers (PII) and of the terms that could disclose them.

An identifier that occurs in a fraction p of the documents has information content -log p. The
amount a term discloses is their pointwise mutual information (PMI), estimated from co-occurrence
counts in the corpus (Sánchez and Batet, C-sanitized). Terms that disclose too much about any
identifier are generalised or removed in every document, even where the identifier is absent.

Everything runs as Spark SQL.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    bit_xor,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tabclass.functions.columns import column
from tabclass.llm.expressions import (
    bind,
    utf32_length,
    encode_utf32,
    utf32_slice,
    decode_utf32,
    find_match_spans,
    exclusive_scan,
)
from tabclass.llm.frames import bloom_inner_join, sparse_lookup_join
from tabclass.llm.identifiers import (
    STANDARD_IDENTIFIERS,
    Identifier,
    find_identifiers,
    span,
)
from tabclass.operators.joins import lookup
from tabclass.runtime import stored

TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REMOVED]"

_WORD = r"[\p{L}\p{M}\p{N}]+"
_WORD_SEPARATOR = r"[^\p{L}\p{M}\p{N}]+"
_MAX_COMMON_TERMS = 500_000


@dataclass(frozen=True)
class DisclosurePolicy:
    """The identifiers to protect and the thresholds for flagging a term as revealing.

    Terms are lowercased runs of letters and digits. A term co-occurs with an identifier if both
    appear in the same text, at any distance. It is revealing if it discloses at least a fraction
    `max_disclosure` of the identifier's information content. A term that occurs nowhere else, such
    as a unique name, discloses all of it. Other terms must co-occur in at least `min_contexts`
    distinct contexts, since a single co-occurrence may be coincidental. A context covers
    `context_chars` characters on either side of the identifier.
    """

    identifiers: Sequence[Identifier] = STANDARD_IDENTIFIERS
    max_disclosure: float = 0.9
    context_chars: int = 160
    min_contexts: int = 2


def sanitise(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    taxonomy: DataFrame | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Add the `sanitised` text and `spans`, an array of (`kind`, `start`, `end`) structs.

    Span offsets are in code points, end exclusive. Spans are sorted by start, then by the policy's
    order of kinds, with revealing terms last; a term inside an identifier gets no span. In the
    text, identifiers are replaced with their kind, such as `[EMAIL]`. Revealing terms are
    generalised using `taxonomy`, a table of `term`, `broader` and `level`, to the lowest-level
    broader term that is not itself revealing. If there is none, the term becomes `[REMOVED]`.

    Null or empty text has no spans and is returned unchanged.
    """
    text = column(text_column)
    disclosures = stored(compute_term_disclosures(docs, policy, text_column))
    replacements = stored(
        _build_replacements(disclosures.filter("is_revealing"), taxonomy)
    )
    join_key = struct(xxhash64(text).alias("high"), xxhash64(lit(1), text).alias("low"))
    candidate_terms = (
        docs.select(join_key.alias("key"), _tokenize(text).alias("words"))
        .select("key", posexplode_outer("words").alias("word_no", "word"))
        .select("key", "word_no", lower("word").alias("term"))
        .withColumn("hash", xxhash64("term"))
        .join(broadcast(_safe_common_term_hashes(disclosures)), "hash", "left_anti")
    )
    replacements_by_text = stored(
        bloom_inner_join(candidate_terms, replacements, "term")
        .groupBy("key")
        .agg(collect_set(struct("word_no", "replacement")).alias("value"))
    )

    def redact_text(revealing_terms: Column) -> Column:
        spans = _find_redaction_spans(
            coalesce(text, lit("")), revealing_terms, policy.identifiers
        )
        return bind(spans, lambda bound: _redact_spans(text, bound))

    return sparse_lookup_join(docs, join_key, replacements_by_text, redact_text)


def compute_term_disclosures(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    text_column: str = "text",
) -> DataFrame:
    """Score each term that co-occurs with an identifier.

    Returns `term`, `term_rows`, `disclosure` and `is_revealing`. The disclosure is the largest
    fraction of any identifier's information content that the term discloses. Probabilities are
    fractions of all rows. Duplicates add no evidence, so rows that repeat an identifier's context
    are counted once. An identifier that occurs in every row has no information to disclose.

    A term that is too common to reveal an identifier is scored against it only within its contexts,
    so a disclosure below `max_disclosure` is a lower bound.
    """
    texts = docs.select(column(text_column).alias("text"))
    pii_docs = stored(_extract_mentions(texts, policy))
    n_texts = texts.count()
    mentions = pii_docs.select("row", inline("mentions"))
    n_rows = count_distinct("row")
    n_contexts = count_distinct("context")
    n_unique = least(n_rows, n_contexts)
    entities = stored(
        mentions.groupBy("entity").agg(
            n_rows.alias("entity_rows"),
            n_unique.alias("entity_cases"),
            (n_unique / (n_texts - n_rows + n_unique)).alias("prior"),
        )
    )
    doc_terms = pii_docs.select("row", explode("terms").alias("term"))
    # Avoid a semi-join: Spark would push it below the count and shuffle every word in the corpus.
    doc_freqs = stored(
        texts.select(explode(_distinct_terms(_tokenize(col("text")))).alias("term"))
        .groupBy("term")
        .agg(count("*").alias("term_rows"))
        .join(doc_terms.select("term").distinct(), "term")
    )
    context_terms = mentions.select(
        "entity", "row", "context", explode("terms").alias("term")
    )
    rare_terms = _rare_term_cooccurrences(
        mentions, entities, lookup(doc_terms, doc_freqs, ["term"]), policy
    )
    pair_counts = stored(
        context_terms.unionByName(rare_terms)
        .groupBy("entity", "term")
        .agg(n_unique.alias("pair_cases"), (n_rows - n_unique).alias("pair_copies"))
    )

    prior = col("prior")
    posterior = col("pair_cases") / (col("term_rows") - col("pair_copies"))
    disclosure = try_divide(log(posterior) - log(prior), -log(prior))
    has_support = (posterior == 1) | (col("pair_cases") >= policy.min_contexts)
    is_revealing = count_if(has_support & (disclosure >= policy.max_disclosure)) > 0
    return (
        lookup(lookup(pair_counts, entities, ["entity"]), doc_freqs, ["term"])
        .groupBy("term", "term_rows")
        .agg(F.max(disclosure).alias("disclosure"), is_revealing.alias("is_revealing"))
    )


def _safe_common_term_hashes(disclosures: DataFrame) -> DataFrame:
    """Return the `hash` of each frequent, non-revealing term that can skip the replacement lookup.

    These terms make up most of any text. At most `_MAX_COMMON_TERMS` terms can exceed the frequency
    threshold, which bounds the size of the result.
    """
    (total,) = disclosures.agg(zeroifnull(F.sum("term_rows"))).first()
    is_common = F.max("term_rows") > total / _MAX_COMMON_TERMS
    by_hash = disclosures.groupBy(xxhash64("term").alias("hash"))
    flagged_df = by_hash.agg(
        (is_common & ~bool_or("is_revealing")).alias("is_harmless")
    )
    return stored(flagged_df.filter("is_harmless").select("hash"))


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD), 0)


def _distinct_terms(words: Column) -> Column:
    return array_distinct(transform(words, lambda word: lower(word)))


def _extract_mentions(texts: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return the distinct `terms` and the `mentions` of each `row` that contains an identifier.

    Each mention holds hashes of its `entity` and `context`, and the `terms` in that context.
    """

    def build_mention(match: Column, context: Column) -> Column:
        # The context has one extra character at each end, so the first and last tokens are either
        # empty or extend beyond the context window.
        tokens = split(context, _WORD_SEPARATOR)
        words = F.slice(tokens, 2, greatest(size(tokens) - 2, lit(0)))
        entity = xxhash64(match.kind, match.value).alias("entity")
        return struct(
            entity,
            xxhash64(context).alias("context"),
            _distinct_terms(words).alias("terms"),
        )

    def build_doc_record(matches: Column) -> Column:
        def extract_contexts(utf32: Column) -> Column:
            def extract_context(match: Column) -> Column:
                start = greatest(match.start - policy.context_chars, lit(0))
                context = utf32_slice(
                    utf32, start, match.end + policy.context_chars + 2 - start
                )
                return bind(
                    decode_utf32(context), lambda bound: build_mention(match, bound)
                )

            return transform(matches, extract_context)

        padded = encode_utf32(concat(lit(" "), "text", lit(" ")))
        terms = _distinct_terms(_tokenize(col("text"))).alias("terms")
        record = struct(terms, bind(padded, extract_contexts).alias("mentions"))
        return when(size(matches) > 0, array(record))

    matches = find_identifiers(col("text"), policy.identifiers)
    texts_with_id = texts.withColumn("row", monotonically_increasing_id())
    return texts_with_id.select("row", inline(bind(matches, build_doc_record)))


def _rare_term_cooccurrences(
    mentions: DataFrame,
    entities: DataFrame,
    doc_terms: DataFrame,
    policy: DisclosurePolicy,
) -> DataFrame:
    """Pair each mention with every `term` in its row that is rare enough to reveal its entity.

    A revealing term needs a posterior of at least `prior ** (1 - max_disclosure)`, or 1 if there
    are too few contexts, and the posterior is at most `entity_rows / term_rows`. Entities whose
    contexts occur in the same rows give every term the same score, so only one representative is
    scored. This keeps the cost linear for texts that list many identifiers, such as a directory.
    """
    representatives = (
        mentions.select("entity", "context", "row")
        .distinct()
        .groupBy("entity", "context")
        .agg(bit_xor(xxhash64("row")).alias("rows"))
        .groupBy("entity")
        .agg(F.sum(xxhash64("rows").cast("decimal(28,0)")).alias("pattern"))
        .groupBy("pattern")
        .agg(F.min("entity").alias("entity"))
    )
    has_support = col("entity_cases") >= policy.min_contexts
    min_posterior = when(
        has_support, F.pow("prior", 1 - policy.max_disclosure)
    ).otherwise(1)
    max_rows = ceil(col("entity_rows") / min_posterior).alias("max_rows")
    bounds = stored(entities.join(representatives, "entity").select("entity", max_rows))
    mentions_with_bounds = bloom_inner_join(
        mentions.drop("terms"), bounds, "entity"
    ).distinct()
    cooccurrences = mentions_with_bounds.join(doc_terms, "row").filter(
        "term_rows <= max_rows"
    )
    return cooccurrences.select("entity", "row", "context", "term")


def _build_replacements(
    revealing_terms: DataFrame, taxonomy: DataFrame | None
) -> DataFrame:
    if taxonomy is None:
        return revealing_terms.select(
            "term", lit(REDACTION_PLACEHOLDER).alias("replacement")
        )
    candidates = taxonomy.filter(col("broader").isNotNull()).select(
        lower("term").alias("narrower"),
        lower("broader").alias("term"),
        "broader",
        "level",
    )
    nearest_broader = F.min(struct(isnull("level"), "level", "broader")).broader
    safe_generalisations = (
        lookup(candidates, revealing_terms, ["term"])
        .filter(col("is_revealing").isNull())
        .groupBy(col("narrower").alias("term"))
        .agg(nearest_broader.alias("broader"))
    )
    replacement = coalesce("broader", lit(REDACTION_PLACEHOLDER)).alias("replacement")
    return revealing_terms.join(safe_generalisations, "term", "left").select(
        "term", replacement
    )


def _find_redaction_spans(
    text: Column, revealing_terms: Column, identifiers: Sequence[Identifier]
) -> Column:
    """Return the sorted spans to redact.

    In each span, `value` is the replacement and `after` is the maximum end of all preceding spans.
    """

    def set_placeholder(match: Column) -> Column:
        return match.withField("value", concat(lit("["), upper(match.kind), lit("]")))

    def locate_terms(word_spans: Column) -> Column:
        def to_span(term: Column) -> Column:
            return span(
                word_spans[term.word_no], len(identifiers), TERM_KIND, term.replacement
            )

        return transform(revealing_terms, to_span)

    def with_prev_end(spans: Column) -> Column:
        prev_ends = exclusive_scan(
            spans.end, lit(0), lambda left, right: greatest(left, right)
        )
        return zip_with(
            spans, prev_ends, lambda match, end: match.withField("after", end)
        )

    term_spans = when(
        revealing_terms.isNotNull(), bind(find_match_spans(text, _WORD), locate_terms)
    )
    pii_spans = transform(find_identifiers(text, identifiers), set_placeholder)
    spans = bind(
        sort_array(concat(pii_spans, term_spans.otherwise(array()))), with_prev_end
    )
    return F.filter(spans, lambda s: (s.rank < len(identifiers)) | (s.end > s.after))


def _redact_spans(text: Column, spans: Column) -> Column:
    def redact(utf32: Column) -> Column:
        def replace_span(match: Column) -> Column:
            gap = utf32_slice(
                utf32, match.after, greatest(match.start - match.after, lit(0))
            )
            return when(match.end > match.after, concat(decode_utf32(gap), match.value))

        end = array_max(spans.end)
        suffix = decode_utf32(utf32_slice(utf32, end, utf32_length(utf32) - end))
        return concat(array_join(transform(spans, replace_span), ""), suffix)

    def to_output_span(match: Column) -> Column:
        return struct(
            *[match[field].alias(field) for field in ("kind", "start", "end")]
        )

    redacted = when(size(spans) > 0, bind(encode_utf32(text), redact)).otherwise(text)
    return struct(
        transform(spans, to_output_span).alias("spans"), redacted.alias("sanitised")
    )
