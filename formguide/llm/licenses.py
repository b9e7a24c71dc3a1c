"""Licence detection using only built-in Spark expressions: TF-IDF template matching, then directory inheritance.

Each file's passages are compared with the templates as sparse unigram and bigram vectors. A prefilter
drops only passages that cannot reach the similarity threshold for any template. Related licences differ
by a word or a version number, which barely affects cosine similarity, so the best match is then checked
for these. A file without its own licence inherits from the nearest ancestor directory with licence files.
"""

import json
from collections.abc import Callable, Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formguide.llm.arrays import bind, prevent_inlining
from formguide.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from formguide.llm.selection import text_hash
from formguide.llm.tables import select_id_and_text
from formguide.operators.joins import lookup_join
from formguide.sources.scratch import materialize

MIN_SIMILARITY = 0.7
UNRECOGNISED = "NOASSERTION"
# Template terms are broadcast, so the total template size is capped.
MAX_TEMPLATE_CHARS = 10_000_000

_LICENSE_FILE = r"(?i)^(?:(?:un)?licen[cs]e|copying|copyright)(?:-[\w.-]*)?(?:\.(?:txt|md|rst|lesser))?$"
# A source file's header comment, in the most common comment syntaxes.
_HEADER = (
    r"\A\s*+(?:/\*[\s\S]*?\*/|<!--[\s\S]*?-->|(?:[ \t]*+(?:#|//|--|;)[^\n]*+\n?)++)"
)
_WORD = r"\p{L}++|[0-9]++(?:\.[0-9]++)*+"
_IGNORED_WORD = "^(?:the|[0-9]{4})$"
# In passages with these keywords, single-word licence names such as 'mit' match case-insensitively.
_LICENSE_KEYWORDS = "(?i)licen|copyright|rights reserved|redistribut|public domain|creative commons|cc by|cc0 "
# Traits that distinguish related licences: version numbers and keywords for additional conditions.
_VERSION = r"(?:\bversion\W{0,9}|\bv\.? ?|(?<=[a-z])[ /-](?=[0-9]\.[0-9]))([0-9](?:\.[1-9])?)(?:\.0)?(?![.-]?[0-9])"
_CONDITION = r"\b(affero|(?:lesser|library)(?=\W++general)|non-?commercial|no-?deriv|share-?alike|(?<=-)(?:nc|nd|sa)\b)"
# Captures the licence expression of an SPDX declaration.
_SPDX_DECLARATION = r"SPDX-License-Identifier:[ \t]*+(\(*+\w[\w.+:-]*+\)*+(?: ++(?i:AND|OR|WITH) ++\(*+[\w.+:-]++\)*+)*+)"
_DIRECTORY_KEYS = ["repository", "directory"]
# Round similarities so that floating-point summation order cannot break a tie.
_DECIMALS = 9
# The prefilter quantises weights to powers of this base to fit a few hash sets, as Spark map lookups are linear scans.
_STEP = 1.25


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Detect the licence of each file, given its ``doc_id``, ``repository``, ``path`` and ``text``.

    Returns the first three columns plus ``license``, ``similarity``, ``origin`` ('own', 'inherited' or
    'none') and ``inherited_from`` (a directory). ``templates`` holds (licence, template text) pairs.

    A file's own licence comes from its most similar passage, but any licence grant takes precedence over
    a plain 'all rights reserved' notice. Ties are broken by passage position, then by licence name. An
    unmatched licence file is 'NOASSERTION' and overrides licence files in ancestor directories. Licences
    from multiple licence files in one directory are joined with ' AND '.

    The result is also 'NOASSERTION' if the best passage names a version or condition that conflicts with
    the matched licence. A file's first SPDX declaration takes precedence over all passages. Its operators
    are preserved and identifiers without a template become 'NOASSERTION', so such a file never inherits.

    A single-word template may also be an ordinary word, as 'MIT' is in German. It is matched
    case-sensitively unless the file is a licence file or the passage contains a licensing keyword.

    A null or empty text has no licence of its own, and texts are never truncated. A null path
    inherits nothing, and null repositories are treated as one repository. Duplicate rows and null
    ids are preserved, and empty input returns no rows. Extra columns are ignored regardless of
    name.
    """
    terms = _template_terms(files.sparkSession, templates)
    prefilter = _build_prefilter(terms, min_similarity)
    path_parts = F.filter(F.split("path", r"[/\\]"), lambda part: ~part.isin("", "."))
    df = select_id_and_text(files, "repository", "path", text_hash()).withColumn(
        "names", path_parts
    )
    df = materialize(
        df.select(
            "doc_id",
            "repository",
            "path",
            "text_hash",
            F.array_join(
                F.slice("names", 1, F.greatest(F.size("names") - 1, F.lit(0))), "/"
            ).alias("directory"),
            F.try_element_at("names", F.lit(-1))
            .rlike(_LICENSE_FILE)
            .alias("is_license_file"),
            _extract_spdx_license(F.col("text"), {name for name, _ in templates}).alias(
                "declared"
            ),
            "text",
        )
        .withColumn(
            "passages",
            prevent_inlining(
                _extract_passages(F.col("text"), F.col("is_license_file"), prefilter)
            ),
        )
        .drop("text")
    )
    text_keys = ["text_hash", "is_license_file"]
    passages = df.select(*text_keys, F.posexplode("passages").alias("place", "passage"))
    passages = passages.withColumn("passage_hash", F.xxhash64("passage"))
    matches = _cosine_similarities(
        passages.select("passage_hash", "passage").distinct(), terms
    )
    matches = matches.filter(F.col("similarity") >= min_similarity)
    matches = matches.join(F.broadcast(_traits_by_license(terms)), "license")
    single_word_names = _find_single_word_names(
        F.col("passage"), F.col("is_license_file"), terms
    )
    passages = passages.withColumns(
        {"named": single_word_names, "traits": _extract_traits(F.col("passage"))}
    ).drop("passage")
    is_valid_match = F.isnull("lone_word") | F.array_contains(
        "named", F.col("lone_word")
    )
    sort_key = F.struct(
        F.col("license") == ALL_RIGHTS_RESERVED,
        -F.col("similarity"),
        "place",
        "license",
    )
    best_matches = (
        lookup_join(passages, matches, ["passage_hash"], "inner")
        .filter(is_valid_match)
        .groupBy(*text_keys)
    )
    validated_license = F.when(
        _has_conflicting_traits(F.col("traits"), F.col("known_traits")), UNRECOGNISED
    ).otherwise(F.col("license"))
    best_matches = materialize(
        best_matches.agg(
            F.min_by(
                F.struct(validated_license.alias("license"), "similarity"), sort_key
            ).alias("own")
        )
    )

    unrecognised = F.struct(
        F.lit(UNRECOGNISED).alias("license"),
        F.lit(None).cast("double").alias("similarity"),
    )
    df = lookup_join(df.drop("passages"), best_matches, text_keys, match_nulls=True)
    own_license = F.coalesce(
        "declared", "own", F.when(F.col("is_license_file"), unrecognised)
    )
    df = materialize(df.withColumn("own", own_license))
    df = lookup_join(df, _nearest_licenses(df), _DIRECTORY_KEYS, match_nulls=True)
    has_own_license = F.col("own").isNotNull()
    effective_license = F.coalesce("own", "nearest.found")
    return df.select(
        "doc_id",
        "repository",
        "path",
        effective_license["license"].alias("license"),
        effective_license["similarity"].alias("similarity"),
        F.when(has_own_license, "own")
        .when(effective_license.isNotNull(), "inherited")
        .otherwise("none")
        .alias("origin"),
        F.when(~has_own_license, F.col("nearest.ancestor")).alias("inherited_from"),
    )


def compute_similarities(
    passages: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES
) -> DataFrame:
    """Return the highest template cosine ``similarity`` for each ``passage_hash`` and ``license`` that share a term.

    A term's weight is (1 + ln count) * (1 + ln(licences / licences that use it)). An out-of-vocabulary
    term, such as an author's name, gets the same minimum IDF as a term used by every licence.
    """
    similarities = _cosine_similarities(
        passages, _template_terms(passages.sparkSession, templates)
    )
    return similarities.groupBy("passage_hash", "license").agg(
        F.max("similarity").alias("similarity")
    )


def _template_terms(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return one row per template and ``term``, with its IDF (``rarity``) and L2-normalised TF-IDF weight.

    For single-word templates, ``lone_word`` holds the word in its original case.
    """
    if not 0 < sum(len(text) for _, text in templates) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates must have from 1 to {MAX_TEMPLATE_CHARS} characters"
        )
    template_array = F.from_json(
        F.lit(json.dumps(list(templates))), "array<array<string>>"
    )
    templates_df = spark.range(1, numPartitions=1).select(
        F.posexplode(template_array).alias("template", "pair")
    )
    templates_df = templates_df.selectExpr(
        "template", "pair[0] AS license", "pair[1] AS passage"
    )
    words = F.regexp_extract_all("passage", F.lit(_WORD), 0)
    templates_df = templates_df.withColumn(
        "lone_word", F.when(F.size(words) == 1, F.get(words, 0))
    )
    templates_df = templates_df.withColumn("traits", _extract_traits(F.col("passage")))
    licenses_per_term = F.size(
        F.collect_set("license").over(Window.partitionBy("term"))
    )
    terms = _term_weights(templates_df).withColumn(
        "rarity", 1 + F.log(len({name for name, _ in templates}) / licenses_per_term)
    )
    weight = F.col("frequency") * F.col("rarity")
    unit_weight = weight / F.sqrt(
        F.sum(weight * weight).over(Window.partitionBy("template"))
    )
    return materialize(
        terms.withColumn("template_weight", unit_weight).drop("frequency")
    )


def _build_prefilter(
    terms: DataFrame, min_similarity: float
) -> Callable[[Column], Column]:
    """Build a shuffle-free predicate that never rejects a passage reaching ``min_similarity`` with any template.

    The predicate uses an upper bound on cosine similarity. The dot product takes each term's maximum
    contribution across templates, rounded up, and the passage norm takes its weight with the IDF rounded down.
    """
    max_contribution = F.max(F.col("rarity") * F.col("template_weight"))
    exponents = F.ceil(F.log(_STEP, max_contribution)).alias("gain"), F.floor(
        F.log(_STEP, F.min("rarity"))
    ).alias("rarity")
    vocabulary = terms.groupBy("term").agg(*exponents).collect()

    def lookup_quantised(field: str, term: Column) -> Column:
        buckets = groupby(sorted(vocabulary, key=itemgetter(field)), itemgetter(field))
        return F.coalesce(
            *(
                F.when(term.isin([row.term for row in rows]), _STEP**exponent)
                for exponent, rows in buckets
            )
        )

    def compute_term_stats(known_terms: Column) -> Column:
        def build_stats(term: Column) -> Column:
            frequency = (
                1
                + F.log(F.size(known_terms) - F.size(F.array_remove(known_terms, term)))
            ).alias("frequency")
            return F.struct(
                frequency,
                *(
                    lookup_quantised(field, term).alias(field)
                    for field in ("gain", "rarity")
                ),
            )

        return F.transform(F.array_distinct(known_terms), build_stats)

    def may_reach_threshold(passage_terms: Column) -> Column:
        def check_upper_bound(term_stats: Column) -> Column:
            num_unknown = (
                F.size(F.array_distinct(passage_terms)) - F.size(term_stats)
            ).cast("double")
            dot_product = F.aggregate(
                term_stats, F.lit(0.0), lambda acc, x: acc + x["frequency"] * x["gain"]
            )
            squared_norm = F.aggregate(
                term_stats,
                num_unknown,
                lambda acc, x: acc + (x["frequency"] * x["rarity"]) ** 2,
            )
            return (dot_product > 0) & (
                dot_product >= (min_similarity - 10**-_DECIMALS) * F.sqrt(squared_norm)
            )

        return bind(
            bind(
                F.filter(
                    passage_terms,
                    lambda term: term.isin([row.term for row in vocabulary]),
                ),
                compute_term_stats,
            ),
            check_upper_bound,
        )

    return lambda passage: (
        bind(_hash_terms(passage), may_reach_threshold) if vocabulary else F.lit(False)
    )


def _cosine_similarities(passages: DataFrame, terms: DataFrame) -> DataFrame:
    weight = F.col("frequency") * F.coalesce("rarity", F.lit(1.0))
    vectors = _term_weights(passages).join(
        F.broadcast(terms.select("term", "rarity").distinct()), "term", "left"
    )
    vectors = vectors.select("passage_hash", "term", weight.alias("weight"))
    norms = vectors.groupBy("passage_hash").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm")
    )
    dot_products = vectors.join(F.broadcast(terms), "term").groupBy(
        "passage_hash", "license", "lone_word", "template"
    )
    dot_products = dot_products.agg(
        F.expr("sum(weight * template_weight) AS product")
    ).join(norms, "passage_hash")
    cosine = F.round(F.col("product") / F.col("norm"), _DECIMALS)
    return dot_products.groupBy("passage_hash", "license", "lone_word").agg(
        F.max(cosine).alias("similarity")
    )


def _find_single_word_names(
    passage: Column, is_license_file: Column, terms: DataFrame
) -> Column:
    """Return the single-word templates that can be treated as licence names in a passage.

    Case-sensitive matching skips multi-word lines in all caps, where case is uninformative.
    """

    def extract_cased_words(line: Column) -> Column:
        words = F.regexp_extract_all(line, F.lit(_WORD), 0)
        return F.when((line != F.upper(line)) | (F.size(words) == 1), words).otherwise(
            F.array()
        )

    single_word_names = F.lit(terms.agg(F.collect_set("lone_word")).first()[0]).cast(
        "array<string>"
    )
    exact_matches = F.array_intersect(
        F.flatten(F.transform(F.split(passage, "\n"), extract_cased_words)),
        single_word_names,
    )
    return F.when(
        is_license_file | passage.rlike(_LICENSE_KEYWORDS), single_word_names
    ).otherwise(exact_matches)


def _extract_traits(passage: Column) -> Column:
    """Extract the licence ``versions`` and additional ``conditions`` mentioned in a passage."""
    versions, conditions = (
        F.regexp_extract_all(F.lower(passage), F.lit(pattern), 1)
        for pattern in (_VERSION, _CONDITION)
    )
    conditions = F.transform(conditions, lambda word: F.replace(word, F.lit("-")))
    return F.struct(versions.alias("versions"), conditions.alias("conditions"))


def _traits_by_license(terms: DataFrame) -> DataFrame:
    """Return the ``known_traits`` of each ``license``: the union of the traits of its templates."""
    fields = ("versions", "conditions")
    merged_traits = (
        F.array_distinct(F.flatten(F.collect_set(f"traits.{field}"))).alias(field)
        for field in fields
    )
    return terms.groupBy("license").agg(F.struct(*merged_traits).alias("known_traits"))


def _has_conflicting_traits(found: Column, known: Column) -> Column:
    both_have_versions = (F.size(found["versions"]) > 0) & (
        F.size(known["versions"]) > 0
    )
    version_mismatch = both_have_versions & ~F.arrays_overlap(
        found["versions"], known["versions"]
    )
    return version_mismatch | (
        F.size(F.array_except(found["conditions"], known["conditions"])) > 0
    )


def _extract_spdx_license(text: Column, licenses: set[str]) -> Column:
    """Return the ``license`` from a text's SPDX declaration with a ``similarity`` of 1, or null if there is none."""
    canonical_ids = F.from_json(
        F.lit(json.dumps({name.lower(): name for name in sorted(licenses)})),
        "map<string, string>",
    )

    def resolve_token(token: Column) -> Column:
        identifier = F.regexp_replace(
            F.lower(token), r"(?:-only|-or-later|\+)?[.-]*\z", ""
        )
        operand = F.coalesce(canonical_ids[identifier], F.lit(UNRECOGNISED))
        return F.when(token.rlike(r"\A[ ()]"), token).otherwise(operand)

    expression = F.when(
        text.contains("SPDX-License-Identifier:"),
        F.regexp_extract(text, _SPDX_DECLARATION, 1),
    )
    tokens = F.regexp_extract_all(
        expression, F.lit(r"(?i) ++WITH ++[^ ()]++| ++(?:AND|OR) ++|[()]|[^ ()]++"), 0
    )
    return bind(
        F.array_join(F.transform(tokens, resolve_token), ""),
        lambda resolved: F.when(
            resolved != "",
            F.struct(resolved.alias("license"), F.lit(1.0).alias("similarity")),
        ),
    )


def _extract_passages(
    text: Column, is_license_file: Column, prefilter: Callable[[Column], Column]
) -> Column:
    """Return the header comment (full text for licence files), then the paragraphs and lines passing ``prefilter``."""

    def extract_candidates(text: Column) -> Column:
        primary_passage = F.when(is_license_file, text).otherwise(
            F.regexp_extract(text, _HEADER, 0)
        )
        chunks = F.array_union(
            F.split(text, r"\n[^\p{L}\p{N}\n]*+\n"), F.split(text, "\n")
        )
        return F.array_union(
            F.array_remove(F.array(primary_passage), ""), F.filter(chunks, prefilter)
        )

    return bind(text, extract_candidates)


def _hash_terms(passage: Column) -> Column:
    """Hash each unigram and bigram in a passage."""

    def hash_ngrams(words: Column) -> Column:
        bigrams = F.transform(
            F.slice(words, 2, F.size(words)),
            lambda word, i: F.xxhash64(F.get(words, i), word),
        )
        return F.concat(F.transform(words, lambda word: F.xxhash64(word)), bigrams)

    words = F.filter(
        F.regexp_extract_all(F.lower(passage), F.lit(_WORD), 0),
        lambda word: ~word.rlike(_IGNORED_WORD),
    )
    return bind(words, hash_ngrams)


def _term_weights(passages: DataFrame) -> DataFrame:
    """Explode ``passage`` into one row per distinct unigram or bigram hash, with its log-scaled ``frequency``."""
    occurrences = passages.withColumn(
        "term", F.explode(_hash_terms(F.col("passage")))
    ).drop("passage")
    return occurrences.groupBy(*occurrences.columns).agg(
        (1 + F.log(F.count("*"))).alias("frequency")
    )


def _nearest_licenses(files: DataFrame) -> DataFrame:
    """Return each directory's ``nearest`` ancestor (or itself) with licence files, if any, and their licence."""
    licenses = F.sort_array(F.collect_set("own.license"))
    parenthesised = F.transform(
        licenses, lambda expr: F.regexp_replace(expr, r"(?i)\A.* OR .*", "($0)")
    )
    expression = F.array_join(
        F.when(F.size(licenses) > 1, parenthesised).otherwise(licenses), " AND "
    )
    combined_license = F.struct(
        expression.alias("license"), F.min("own.similarity").alias("similarity")
    ).alias("found")
    directory_licenses = (
        files.filter("is_license_file")
        .groupBy("repository", F.col("directory").alias("ancestor"))
        .agg(combined_license)
    )
    directories = files.select(*_DIRECTORY_KEYS).dropna(subset="directory").distinct()
    ancestors = directories.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.size(F.split("directory", "/"))))
    )
    ancestors = ancestors.withColumn(
        "ancestor", F.expr("substring_index(directory, '/', depth)")
    )
    licensed_ancestors = lookup_join(
        ancestors,
        directory_licenses,
        ["repository", "ancestor"],
        "inner",
        match_nulls=True,
    )
    return licensed_ancestors.groupBy(*_DIRECTORY_KEYS).agg(
        F.max_by(F.struct("ancestor", "found"), "depth").alias("nearest")
    )
