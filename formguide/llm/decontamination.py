"""Detect benchmark items in documents, even with changed numbers, names or units, using only native Spark expressions.

Items and documents are normalised to templates that replace those values with typed placeholders.
Hashed template windows (n-grams) are joined to find candidate offsets. The full item is compared at
each offset to determine its coverage and which values were substituted. Substituted values count
toward a match only if the substitution is consistent.

Many items may start with the same phrase. An item's most frequent windows are therefore excluded
from candidate generation, provided they cover too little of it to match on their own. They are
checked only in documents that already contain another of the item's windows.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formguide.llm.arrays import bind, prevent_inlining, indices
from formguide.llm.selection import text_hash, exclude_documents
from formguide.llm.tables import select_id_and_text, sanitize_text
from formguide.operators.joins import lookup_join, split_by_bitmap
from formguide.sources.scratch import materialize

# Broadcast benchmarks with up to this many windows (about 150 bytes each).
MAX_BROADCAST_WINDOWS = 500_000

# Spelled-out numbers and units, and words that are not treated as names when capitalised.
NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen "
    "eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen"
).split()
UNIT_NAMES = (
    "second minute hour day week month year millimeter millimetre centimeter centimetre meter metre kilometer "
    "kilometre yard mile milligram gram kilogram ton tonne ounce pound milliliter millilitre liter litre cup pint "
    "gallon acre hectare degree watt volt joule cent dollar euro rupee"
).split()
UNIT_SYMBOLS = "mm cm m km ft foot feet inch inches mg g kg lb lbs oz ml mph kph percent yen % ° $ € £ ¥".split()
FUNCTION_WORDS = (
    "after all an and as at before but by calculate each every find for from given he her his how if in is it its let "
    "of on she so suppose that the their then there these they this to we what when where which while who why with you"
).split()

# Additional stop words that carry no information about a question's topic.
STOP_WORDS = "a are be been can did do does had has have many much not or was were whom whose will would".split()

# Thai, Lao, Myanmar, Khmer, kana and Han are written without spaces, so each of their letters is a token.
_UNSPACED_SCRIPTS = (
    r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u9FFF\x{20000}-\x{3FFFF}"
)
_TOKEN = rf"(?:[a-zA-Z]++|[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPTS}]])++|\p{{L}}\p{{M}}*+|[0-9]++(?:[.,][0-9]++)*+|[%°$€£¥]"
_NUMBER = "<number>"
_UNIT = "<unit>"
_NAME = "<name>"
_DOCUMENT = ("doc_id", "text_hash")
_ITEM = ("item_hash", "item_tokens")
_TOKEN_FORMS = ("words", "template")


@dataclass(frozen=True)
class MatchSettings:
    """Thresholds for deciding whether a document contains a benchmark item.

    Matching windows of ``window`` tokens must cover at least ``enough_tokens`` tokens of the item, or
    the fraction ``enough_share`` of it. An item shorter than ``window`` is a single window. An item with
    fewer than ``min_words`` tokens is hard to distinguish from ordinary text, so it must appear
    verbatim, and on its own line if it is a single bare word.

    A match with substituted values must cover either ``min_words`` non-placeholder words or the whole
    item, including at least one content word (not, for example, "who" or "is"). A substitution is
    consistent if the ratio of distinct item values to distinct (value, replacement) pairs is at
    least ``min_consistency``.
    """

    window: int = 8
    min_words: int = 4
    enough_tokens: int = 13
    enough_share: float = 0.7
    min_consistency: float = 0.8


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    max_broadcast_windows: int = MAX_BROADCAST_WINDOWS,
) -> DataFrame:
    """Check each row of ``doc_id`` and ``text`` against a ``benchmark`` of ``item_id`` and ``text``.

    Returns one row per input row: ``doc_id``, ``contaminated``, the sorted matching ``item_ids``, their
    maximum ``coverage``, and ``reparameterised``, which is true if any item matched with substituted values.

    Case, punctuation and whitespace are ignored. Null or empty documents and items never match, and
    texts are never truncated. Tied items are all listed, and duplicate items are listed once. An item
    with a null id counts as contamination but is not listed. Duplicate rows and rows with null ids are
    evaluated on their own text. Empty input returns no rows; an empty benchmark leaves all documents clean.
    Extra columns in either table are ignored regardless of their names.
    """
    matches = (
        find_item_matches(documents, benchmark, settings, max_broadcast_windows)
        .groupBy(*_DOCUMENT)
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("coverage").alias("coverage"),
            F.max("reparameterised").alias("reparameterised"),
        )
    )
    joined_df = lookup_join(
        select_id_and_text(documents, text_hash()).drop("text"),
        matches,
        _DOCUMENT,
        match_nulls=True,
    )
    return joined_df.select(
        "doc_id",
        F.col("coverage").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
        F.coalesce("reparameterised", F.lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated, preserving all columns."""
    return exclude_documents(
        documents,
        materialize(
            find_item_matches(documents, benchmark, settings).select(*_DOCUMENT)
        ),
    )


def find_item_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    max_broadcast_windows: int = MAX_BROADCAST_WINDOWS,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``item_id``, ``coverage`` and ``reparameterised`` per document-item match."""
    distinct_items = materialize(
        benchmark.select(
            "item_id", sanitize_text(), text_hash().alias("item_hash")
        ).distinct()
    )
    items = _tokenise(
        distinct_items.select("item_hash", "text")
        .distinct()
        .withColumn("verbatim", _literal_match_text())
    )
    items = items.withColumn("item_tokens", F.size("words"))
    items = materialize(
        items.withColumn(
            "verbatim", F.when(F.size("words") < settings.min_words, F.col("verbatim"))
        )
    )
    index = materialize(
        _flag_candidate_windows(_item_windows(items, settings), settings)
    )
    counts_by_length = dict(index.groupBy("length").count().collect())
    # Every token belongs to a window, but long words can make the window count underestimate the size.
    can_broadcast = (
        max(sum(counts_by_length.values()), _estimate_size_in_windows(distinct_items))
        <= max_broadcast_windows
    )

    def join_benchmark(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
        if can_broadcast:
            return df.join(F.broadcast(lookup_df), join_key)
        return lookup_join(
            split_by_bitmap(df, lookup_df, join_key)[0], lookup_df, [join_key], "inner"
        )

    texts = select_id_and_text(documents, text_hash())
    windows = _hash_windows(
        _tokenise(texts), sorted(counts_by_length) or [settings.window]
    ).select(*_DOCUMENT, "position", "window")
    hits = materialize(
        join_benchmark(windows, index.select("window").distinct(), "window")
    )
    candidate_span = F.struct(
        *_ITEM, "verbatim", (F.col("position") - F.col("item_position")).alias("offset")
    )
    shared_windows = _shared_window_positions(hits, index, join_benchmark)
    candidates = materialize(
        shared_windows.groupBy(*_DOCUMENT).agg(
            F.collect_set(candidate_span).alias("places")
        )
    )
    items = items.select(
        "item_hash", *(F.col(form).alias(f"item_{form}") for form in _TOKEN_FORMS)
    )
    alignments = _compare_spans(
        join_benchmark(_stretches(texts, candidates), items, "item_hash"), settings
    )
    matches = alignments.groupBy(*_DOCUMENT, *_ITEM).agg(
        *(
            F.size(_collect_union(F.col(column))).alias(column)
            for column in ("covered", "plain", "telling", "literal")
        ),
        F.max("reparameterised").alias("reparameterised"),
    )
    is_fully_covered = F.col("covered") == F.col("item_tokens")
    is_template_match = (F.col("telling") > 0) & (
        is_fully_covered | (F.col("plain") >= settings.min_words)
    )
    covered_count = F.when(is_template_match, F.col("covered")).otherwise(
        F.col("literal")
    )
    matches = join_benchmark(
        matches.filter(_meets_coverage_threshold(covered_count, settings)),
        distinct_items.drop("text"),
        "item_hash",
    )
    coverage = covered_count / F.col("item_tokens")
    reparameterised = is_template_match & F.col("reparameterised")
    return matches.select(
        *_DOCUMENT,
        "item_id",
        coverage.alias("coverage"),
        reparameterised.alias("reparameterised"),
    )


def _meets_coverage_threshold(covered_count: Column, settings: MatchSettings) -> Column:
    return (covered_count >= settings.enough_tokens) | (
        covered_count / F.col("item_tokens") >= settings.enough_share
    )


def _estimate_size_in_windows(listed: DataFrame) -> float:
    """Estimate the memory used by the items, their words and their ids, as an equivalent number of windows."""
    return listed.agg(F.sum(F.octet_length("text") / 50 + 1)).first()[0] or 0


def _literal_match_text() -> Column:
    text = F.btrim("text", F.lit(" \t\r\n"))
    return F.when(
        text.rlike(rf"\A(?:{_TOKEN})\z"), F.concat(F.lit("\n"), text, F.lit("\n"))
    ).otherwise(text)


def _shared_window_positions(
    hits: DataFrame,
    index: DataFrame,
    join: Callable[[DataFrame, DataFrame, str], DataFrame],
) -> DataFrame:
    """Return the ``position`` and ``item_position`` of every window shared by a candidate document-item pair."""
    candidate_hits = join(hits, index.filter("proposes"), "window")
    frequent_windows = index.filter("NOT proposes")
    if frequent_windows.isEmpty():
        return candidate_hits
    windows_to_check = join(
        candidate_hits.select(*_DOCUMENT, "item_hash").distinct(),
        frequent_windows,
        "item_hash",
    )
    return candidate_hits.unionByName(
        lookup_join(
            windows_to_check,
            hits.distinct(),
            [*_DOCUMENT, "window"],
            "inner",
            match_nulls=True,
        )
    )


def _stretches(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Extract the document's ``words`` and ``template`` tokens for each candidate span in ``places``."""

    def passes_verbatim_check(span: Column) -> Column:
        padded_text = F.concat(F.lit("\n"), F.replace("text", F.lit("\r")), F.lit("\n"))
        return span["verbatim"].isNull() | padded_text.contains(span["verbatim"])

    candidate_docs = lookup_join(
        split_by_bitmap(texts, candidates, "text_hash")[0],
        candidates,
        _DOCUMENT,
        "inner",
        match_nulls=True,
    )
    candidate_docs = candidate_docs.withColumn(
        "places", F.filter("places", passes_verbatim_check)
    )
    spans = _tokenise(candidate_docs).select(
        *_DOCUMENT, *_TOKEN_FORMS, F.inline("places")
    )
    start = F.greatest("offset", F.lit(0)) + 1
    length = F.col("item_tokens") + F.least("offset", F.lit(0))
    return spans.withColumns(
        {form: F.slice(form, start, length) for form in _TOKEN_FORMS}
    )


def _compare_spans(spans: DataFrame, settings: MatchSettings) -> DataFrame:
    """Compare each span with its item and return the ``covered`` item positions.

    Also returns the positions of non-placeholder words (``plain``), content words (``telling``) and
    exact matches (``literal``). If the substitution is inconsistent, only exact matches are covered.
    """

    def get_span_token(form: str, pos: Column) -> Column:
        return F.get(form, pos + F.least("offset", F.lit(0)))

    def tokens_match(form: str, pos: Column) -> Column:
        return get_span_token(form, pos).eqNullSafe(F.get(f"item_{form}", pos))

    def is_placeholder(pos: Column) -> Column:
        return F.get("item_template", pos).startswith("<")

    def is_content_word(pos: Column) -> Column:
        return ~is_placeholder(pos) & ~F.get("item_words", pos).isin(
            *FUNCTION_WORDS, *STOP_WORDS
        )

    def get_replacement(pos: Column) -> Column:
        return F.struct(
            F.get("item_words", pos).alias("old"),
            get_span_token("words", pos).alias("new"),
        )

    token_count = F.col("item_tokens")
    window_size = F.least(token_count, F.lit(settings.window))
    literal_positions = _positions_in_matching_runs(
        token_count, window_size, lambda pos: tokens_match("words", pos)
    )
    template_positions = _positions_in_matching_runs(
        token_count,
        window_size,
        lambda pos: tokens_match("words", pos) | tokens_match("template", pos),
    )
    alignments = spans.withColumn(
        "literal", prevent_inlining(literal_positions)
    ).withColumn("alike", prevent_inlining(template_positions))
    alignments = alignments.withColumn(
        "replacements",
        F.array_distinct(
            F.transform(F.filter("alike", is_placeholder), get_replacement)
        ),
    )
    is_consistent = F.size(
        F.array_distinct("replacements.old")
    ) >= settings.min_consistency * F.size("replacements")
    covered_positions = F.when(is_consistent, F.col("alike")).otherwise(
        F.col("literal")
    )
    return alignments.select(
        *_DOCUMENT,
        *_ITEM,
        "literal",
        covered_positions.alias("covered"),
        F.filter(covered_positions, lambda pos: ~is_placeholder(pos)).alias("plain"),
        F.filter(covered_positions, is_content_word).alias("telling"),
        (
            is_consistent
            & F.exists("replacements", lambda pair: pair["old"] != pair["new"])
        ).alias("reparameterised"),
    )


def _positions_in_matching_runs(
    count: Column, length: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Return the positions from 0 to ``count`` - 1 in runs of at least ``length`` that satisfy ``predicate``."""

    def expand_runs(run_ends: Column) -> Column:
        def expand_run(end: Column, i: Column) -> Column:
            start = F.coalesce(F.get(run_ends, i - 1) + 1, F.lit(0))
            return F.when(end - start >= length, F.sequence(start, end - 1)).otherwise(
                F.array()
            )

        return F.flatten(F.transform(run_ends, expand_run))

    return bind(
        F.concat(F.filter(indices(count), lambda pos: ~predicate(pos)), F.array(count)),
        expand_runs,
    )


def _collect_union(arrays: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _canonicalise_token(token: Column, word: Column) -> Column:
    """Return the placeholder for ``token``, or else its lowercase ``word``. Mixed-case words are treated as names."""
    units = [*UNIT_SYMBOLS, *UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES)]
    return (
        F.when(((word < ":") & (word >= "0")) | word.isin(NUMBER_WORDS), _NUMBER)
        .when(word.isin(units), _UNIT)
        .when(
            (token != word) & (token != F.upper(token)) & ~word.isin(FUNCTION_WORDS),
            _NAME,
        )
        .otherwise(word)
    )


def _tokenise(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with two token arrays: the lowercase ``words`` and the normalised ``template``."""
    tokens = F.regexp_extract_all(
        F.replace("text", F.lit("ß"), F.lit("ss")), F.lit(_TOKEN), 0
    )
    texts = texts.withColumn("tokens", tokens).withColumn(
        "words", F.transform("tokens", lambda t: F.lower(t))
    )
    return texts.withColumn(
        "template", F.zip_with("tokens", "words", _canonicalise_token)
    ).drop("text", "tokens")


def _hash_windows(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """Compute a ``window`` hash for each of the given lengths at each ``position`` in the tokenised texts.

    Name detection depends on case, so the ``literal`` words are hashed as well as the ``template``.
    """
    texts = texts.withColumns(
        {
            f"{form}_hashes": F.transform(form, lambda word: F.xxhash64(word))
            for form in _TOKEN_FORMS
        }
    )

    def hash_window(form: str, length: int) -> Column:
        return F.xxhash64(
            F.lit(length),
            *(
                F.get(f"{form}_hashes", F.col("position") + offset)
                for offset in range(length)
            ),
        )

    last_position = F.greatest(F.size("words") - lengths[0], F.lit(0))
    positions = texts.withColumn(
        "position", F.explode(F.sequence(F.lit(0), last_position))
    )
    hashes = F.array(
        *(hash_window(form, length) for form in _TOKEN_FORMS for length in lengths)
    )
    windows = positions.select("*", F.posexplode(hashes).alias("variant", "window"))
    variant = F.col("variant")
    length = F.get(F.lit(lengths), variant % len(lengths))
    return windows.withColumns({"literal": variant < len(lengths), "length": length})


def _item_windows(items: DataFrame, settings: MatchSettings) -> DataFrame:
    """Return the hashed windows used to search for the tokenised items.

    Placeholder-only windows are skipped, as they would match any list of values. They are also redundant:
    a match with substituted values covers a non-placeholder word and is found by the windows containing it.
    """
    windows = _hash_windows(items, list(range(1, settings.window + 1)))
    position = F.col("position")
    length = F.col("length")
    is_full_window = (length == F.least("item_tokens", F.lit(settings.window))) & (
        position + length <= F.col("item_tokens")
    )
    has_non_placeholder = F.exists(
        F.slice("template", position + 1, length), lambda token: ~token.startswith("<")
    )
    windows = windows.filter(
        is_full_window
        & (F.col("literal") | (has_non_placeholder & F.isnull("verbatim")))
    )
    return windows.select(
        "window", *_ITEM, "verbatim", position.alias("item_position"), "length"
    ).distinct()


def _flag_candidate_windows(windows: DataFrame, settings: MatchSettings) -> DataFrame:
    """Add a ``proposes`` flag marking the windows used for candidate generation.

    A token's frequency is that of the most frequent window containing it. With an item's tokens sorted
    by descending frequency, the cutoff is the frequency at which they first meet the coverage threshold.
    Windows above the cutoff cannot meet it on their own, so every match includes a flagged window.
    """
    windows = materialize(windows)
    window_frequencies = windows.groupBy("window").agg(
        F.count_distinct("item_hash").alias("sharing")
    )
    windows = lookup_join(windows, window_frequencies, ["window"], "inner")
    token_position = F.explode(
        F.sequence("item_position", F.col("item_position") + F.col("length") - 1)
    ).alias("token")
    tokens = (
        windows.select(*_ITEM, "sharing", token_position)
        .groupBy(*_ITEM, "token")
        .agg(F.max("sharing").alias("sharing"))
    )
    tokens = tokens.withColumn(
        "taken",
        F.row_number().over(Window.partitionBy("item_hash").orderBy(F.desc("sharing"))),
    )
    cutoffs = (
        tokens.filter(_meets_coverage_threshold(F.col("taken"), settings))
        .groupBy("item_hash")
        .agg(F.max("sharing").alias("most"))
    )
    is_within_cutoff = F.coalesce(F.col("sharing") <= F.col("most"), F.lit(False))
    return (
        lookup_join(windows, cutoffs, ["item_hash"])
        .withColumn("proposes", is_within_cutoff)
        .drop("sharing", "most")
    )
