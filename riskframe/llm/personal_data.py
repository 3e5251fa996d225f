"""Information-theoretic sanitisation (Sánchez and Batet 2016), with built-in functions alone.

Removing an address is not enough if a rare name beside it identifies the same person. Each direct
identifier is therefore a protected entity ``e``, and the corpus tells how much of its information
content a term ``t`` gives away::

    disclosure(e, t) = PMI(e; t) / IC(e) = log(p(e | t) / p(e)) / -log p(e)

It is 0 for an unrelated term, and 1 for a term that occurs only in the entity's documents.
Probabilities are shares of documents, over the whole corpus, and a term co-occurs with an entity
wherever in a document the two stand.

Entities that occur in exactly the same texts form a *cohort*. Every term discloses them alike, so
the thousands of people that only one page lists are paired with its terms once, and not one by one.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_union,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    create_map,
    explode,
    inline,
    left,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    repeat,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    upper,
    when,
    xxhash64,
)

from riskframe.llm.identifiers import (
    BASE_KINDS,
    TERM_CHARACTER,
    IdentifierKind,
    find_identifier_spans,
    build_protected_kind,
)
from riskframe.llm.spans import find_all, let, rewrite
from riskframe.llm.tasks import row_key, unique_column_name, with_struct_fields
from riskframe.operators.lookup import lookup_join
from riskframe.session import ScratchTables

GENERALISED, REMOVED = "generalised", "removed"
_TERM_PATTERN = f"{TERM_CHARACTER}++"
_STEM_LETTERS = 3
_DECIMALS = 9


@dataclass(frozen=True)
class SanitisationPolicy:
    """What is protected, and when a term reveals it.

    A term is sanitised if it discloses ``max_disclosure`` or more of an entity with which it
    shares a document, if only one. It gives way to its entry in ``broader``, or else to its first
    letters, unless that form is just as revealing.

    ``smoothing`` damps chance co-occurrence: each term counts as if it were also in that many
    documents drawn at random. That spares rare words, and rare names with them.

    ``protected`` adds words or phrases to the built-in identifiers. A revealing term gives its
    entity away wherever it stands, so it is sanitised in every document. Turning ``everywhere``
    off leaves it in those that mention no protected entity.
    """

    max_disclosure: float = 0.9
    smoothing: float = 0.0
    protected: Sequence[str] = ()
    broader: Mapping[str, str] = field(default_factory=dict)
    everywhere: bool = True

    @property
    def kinds(self) -> tuple[IdentifierKind, ...]:
        """All kinds of protected entity."""
        return (
            (*BASE_KINDS, build_protected_kind(self.protected))
            if self.protected
            else BASE_KINDS
        )


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Add ``pii_spans`` and the ``sanitised_text`` in which each of them is replaced.

    A span has ``kind``, ``start``, ``end`` and ``replacement``, and they are sorted by start. The
    kinds are ``email``, ``ip``, ``card``, ``phone`` and ``protected`` for entities, and
    ``generalised`` or ``removed`` for the terms that reveal one.

    A null text has no spans and stays null. ``doc_id`` may be null or repeated. Copies of a text
    count as documents.
    """
    found = find_identifier_spans(col("text"), policy.kinds)
    key = unique_column_name(docs, "key")
    terms = unique_column_name(docs, "terms")
    with ScratchTables(docs.sparkSession, "disclosure") as tables:
        corpus = _mask_entities(docs, found)
        mentioning = tables.store(corpus.where(F.size("mentions") > 0))
        _, forms = _find_cohorts_and_revealing_forms(corpus, mentioning, policy, tables)
        revealing = tables.store(forms.select("form").distinct())
        exposed = corpus if policy.everywhere else mentioning
        term_spans = _find_term_spans(exposed, revealing, policy, tables).toDF(
            key, terms
        )
        joined = lookup_join(docs.withColumn(key, row_key()), term_spans, [key], "left")

    def with_tag(span: Column) -> Column:
        tag = concat(lit("<"), upper(span["kind"]), lit(">"))
        return span.withField("replacement", tag).dropFields("entity")

    merged = sort_array(concat(transform(found, with_tag), coalesce(terms, array())))
    names = ("kind", "start", "end", "replacement")
    spans = transform(
        merged, lambda span: struct(*(span[name].alias(name) for name in names))
    )
    marked = with_struct_fields(joined, struct(spans.alias("pii_spans"))).drop(
        key, terms
    )

    def replacement(span: Column, length: Column) -> Column:
        return when(length > 0, span["replacement"]).otherwise("")

    sanitised = rewrite(col("text"), col("pii_spans"), replacement)
    return marked.withColumn("sanitised_text", sanitised)


def find_disclosures(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """The evidence behind ``sanitise``: each ``entity``, revealing ``form`` and ``disclosure``."""
    with ScratchTables(docs.sparkSession, "disclosure") as tables:
        corpus = _mask_entities(docs, find_identifier_spans(col("text"), policy.kinds))
        mentioning = tables.store(corpus.where(F.size("mentions") > 0))
        cohorts, forms = _find_cohorts_and_revealing_forms(
            corpus, mentioning, policy, tables
        )
        return tables.result(
            cohorts.join(forms, "cohort").select("entity", "form", "disclosure")
        )


def _mask_entities(docs: DataFrame, found: Column) -> DataFrame:
    """Each row's ``key``, its ``mentions`` of entities, and its ``text`` with those blanked out."""
    texts = docs.select(row_key().alias("key"), "text")
    rows = with_struct_fields(texts, struct(found.alias("mentions")))
    blanked = rewrite(
        col("text"), col("mentions"), lambda _, size: repeat(lit(" "), size)
    )
    return rows.withColumn("text", blanked)


def _find_cohorts_and_revealing_forms(
    corpus: DataFrame,
    mentioning: DataFrame,
    policy: SanitisationPolicy,
    tables: ScratchTables,
) -> tuple[DataFrame, DataFrame]:
    """Each entity's cohort, and the terms and general forms that disclose too much of a cohort."""
    # Every document counts for the empty form, which so gives the size of the corpus.
    all_forms = array_append(coalesce(_extract_forms(col("text"), policy), array()), "")
    with_form = tables.store(_document_counts(corpus, all_forms, "form"))
    total = lit(with_form.where(col("form") == "").agg(F.sum("with_form")).first()[0])

    entities = array_distinct("mentions.entity").alias("entities")
    texts = mentioning.groupBy("text", entities).agg(count("*").alias("copies"))
    texts = tables.store(texts.withColumn("wording", monotonically_increasing_id()))
    named = texts.select("wording", "copies", explode("entities").alias("entity"))
    cohorts = tables.store(_assign_cohorts(named))
    present = named.join(cohorts, "entity").groupBy("wording")
    present = present.agg(
        collect_set("cohort").alias("cohorts"),
        F.max("cohort.with_entity").alias("commonest"),
    )

    def within_reach(with_entity: Column) -> Column:
        # A commoner form misses the threshold even if all of the entity's documents hold it.
        lowest = policy.max_disclosure - 10**-_DECIMALS
        return col("with_form") <= ceil(total * F.pow(with_entity / total, lowest))

    used = texts.select(
        "wording", "copies", explode(_extract_forms(col("text"), policy)).alias("form")
    )
    together = (
        lookup_join(used.join(with_form, "form"), present, ["wording"])
        .where(within_reach(col("commonest")))
        .select("form", "with_form", "copies", explode("cohorts").alias("cohort"))
        .where(within_reach(col("cohort.with_entity")))
        .groupBy("cohort", "form", "with_form")
        .agg(F.sum("copies").alias("both"))
    )
    prior = col("cohort.with_entity") / total
    posterior = (col("both") + policy.smoothing * prior) / (
        col("with_form") + policy.smoothing
    )
    disclosure = F.round(try_divide(log(posterior / prior), -log(prior)), _DECIMALS)
    measured = together.select("cohort", "form", disclosure.alias("disclosure"))
    return cohorts, measured.where(col("disclosure") >= policy.max_disclosure)


def _assign_cohorts(named: DataFrame) -> DataFrame:
    """The ``cohort`` of each ``entity``: its number of documents, and a 128-bit digest of them."""
    digests = (
        bit_xor(xxhash64(lit(half), "wording")).alias(half) for half in ("hi", "lo")
    )
    cohort = struct(F.sum("copies").alias("with_entity"), *digests)
    return named.groupBy("entity").agg(cohort.alias("cohort"))


def _document_counts(docs: DataFrame, values: Column, name: str) -> DataFrame:
    counted = docs.select(explode(values).alias(name)).groupBy(name).count()
    return counted.withColumnRenamed("count", f"with_{name}")


def _extract_terms(text: Column) -> Column:
    written = array_distinct(regexp_extract_all(text, lit(_TERM_PATTERN), 0))
    return array_distinct(transform(written, lambda term: lower(term)))


def _extract_forms(text: Column, policy: SanitisationPolicy) -> Column:
    """The distinct terms of a text and their general forms."""

    def with_general(terms: Column) -> Column:
        return array_union(
            terms, transform(terms, lambda term: _generalise_term(term, policy))
        )

    return let(_extract_terms(text), with_general)


def _generalise_term(term: Column, policy: SanitisationPolicy) -> Column:
    """A vaguer form of a term; the term itself if there is none."""
    stem = concat(left(term, lit(_STEM_LETTERS)), lit("…"))
    general = when(F.length(term) > _STEM_LETTERS, stem).otherwise(term)
    if not policy.broader:
        return general
    entries = (lit(word.lower()) for pair in policy.broader.items() for word in pair)
    return coalesce(try_element_at(create_map(*entries), term), general)


def _find_term_spans(
    exposed: DataFrame,
    revealing: DataFrame,
    policy: SanitisationPolicy,
    tables: ScratchTables,
) -> DataFrame:
    """The spans of the revealing terms, for each ``key`` that has any."""
    choices = revealing.select(
        "form", _generalise_term(col("form"), policy).alias("general")
    )
    too_telling = revealing.select(
        col("form").alias("general"), lit("").alias("nothing")
    )
    substitutes = choices.join(too_telling, "general", "left").select(
        "form", coalesce("nothing", "general").alias("substitute")
    )
    used = exposed.select("key", explode(_extract_terms(col("text"))).alias("form"))
    affected = (
        lookup_join(used, revealing, ["form"], "left_semi").select("key").distinct()
    )
    # Storing frees the shuffle of all documents' terms before the next one starts.
    terms = lookup_join(exposed, tables.store(affected), ["key"], "left_semi").select(
        "key", inline(find_all(col("text"), _TERM_PATTERN))
    )
    span = struct(
        "start",
        lit(len(policy.kinds)).alias("rank"),
        "end",
        when(col("substitute") == "", REMOVED).otherwise(GENERALISED).alias("kind"),
        col("substitute").alias("replacement"),
    )
    replaced = lookup_join(
        terms.withColumn("form", lower("value")), substitutes, ["form"]
    )
    return tables.store(replaced.groupBy("key").agg(collect_set(span).alias("spans")))
