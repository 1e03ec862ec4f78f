"""Detect benchmark items in documents, even with changed numbers, names or units. Uses only built-in Spark functions.

Items and documents are normalized to templates in which those tokens become typed slots. A join on hashed template
windows finds candidate alignments of an item within a document. Each candidate is verified against the item's full
template, and a match counts if the document fills the item's slots consistently.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_position,
    array_remove,
    bit_or,
    bool_and,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    element_at,
    explode_outer,
    expr,
    flatten,
    forall,
    get,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    lower,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallylake.llm.corpus import (
    document_key,
    rebalance_partitions,
    rebalance_and_materialize,
    sanitized_text,
)
from tallylake.operators.skew import lookup_join
from tallylake.runtime.scratch import materialize, tidy

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Maximum number of benchmark windows to broadcast. Each takes less than a kilobyte.
MAX_BROADCAST_WINDOWS = 50_000

# Above that, a Bloom filter is broadcast instead. It has at most this many 64-bit words, sized for 20 million windows.
_BLOOM_FILTER_WORDS = 1 << 22

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
""".split()

# Units of length, mass, volume, time, money, and others.
UNIT_WORDS = """
    mm cm m km meter meters metre metres centimeters centimetres kilometer kilometers kilometre kilometres
    inch inches foot feet ft yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons tonne tonnes ounce ounces oz pound pounds lb lbs
    ml liter liters litre litres gallon gallons cup cups pint pints
    second seconds minute minutes hour hours day days week weeks month months year years
    $ € £ ¥ cent cents dollar dollars euro euros yen
    % percent ° degree degrees mph kph watt watts volt volts
""".split()

# Words that are capitalised at the start of a sentence and should not be treated as names.
SENTENCE_OPENERS = """
    a after all an and answer are as assume at before but by calculate can compute consider determine did do does each
    every explain find for from given he her his how if in is it its let no now on please prove question she show since
    so solve suppose that the their then there these they this to was we what when where which while who why with
    write you
""".split()

_CJK_RANGES = r"぀-ヿ㐀-鿿"
_TOKEN_PATTERN = rf"[\p{{L}}\p{{M}}&&[^{_CJK_RANGES}]]+|\d+(?:,\d{{3}}(?!\d)){{0,8}}(?:\.\d+)?|[{_CJK_RANGES}$€£¥%°]"


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = 8,
    min_tokens: int = 13,
    min_item_tokens: int = 3,
    broadcast_windows: int = MAX_BROADCAST_WINDOWS,
) -> DataFrame:
    """Return one row per document and leaked item of ``benchmark`` (``item_id``, ``text``).

    The output columns are ``document`` (see ``document_key``), ``item_id``, ``item_tokens``,
    ``matched_tokens`` and ``changed_slots``. Matching ignores case, whitespace and punctuation. An item
    has leaked if matching windows cover ``min_tokens`` of its tokens, or all of them if it is shorter.
    Items with null text or fewer than ``min_item_tokens`` tokens are too short to identify and are skipped.

    A window is a seed if it matches verbatim, or matches as a template and is informative (at least half
    of its tokens are fixed words). A seed aligns the item with the document. Within that alignment, every
    window that matches as a template counts, regardless of its slot count. An item with no informative
    window is matched by its full template, provided it has a fixed word and at least half a window of
    non-name tokens. Anything less, such as a bare list of numbers, would match unrelated text and
    requires a verbatim seed.

    Within an alignment, equal slots must map to equal values and distinct names to distinct values.
    For an inconsistent alignment, only verbatim windows count.

    Only seeds, their documents and a few Bloom filter false positives are shuffled. The benchmark's
    windows are broadcast if there are at most ``broadcast_windows`` of them.
    """
    item_key = struct("item_id", xxhash64("text")).alias("item")
    items = _tokenize(benchmark.select(item_key, "text").distinct(), "item")
    texts = documents.select(document_key().alias("document"), "text")
    with tidy() as keep:
        items = rebalance_and_materialize(
            items.filter(size("values") >= min_item_tokens)
        )
        index = materialize(_item_windows(items, window_size))
        counts_by_width = dict(
            index.groupBy(least("item_tokens", lit(window_size))).count().collect()
        )
        windows = _document_windows(
            _tokenize(texts, "document"), sorted(counts_by_width) or [window_size]
        )
        if sum(counts_by_width.values()) <= broadcast_windows:
            matches = windows.join(broadcast(index), "key")
        else:
            matches = _apply_bloom_filter(windows, index).join(
                index.hint("merge"), "key"
            )
        passages = rebalance_and_materialize(
            _extract_passages(texts, rebalance_and_materialize(_collect_seeds(matches)))
        )
        coverage = _compute_coverage(
            _align_passages(lookup_join(passages, items, "item", "inner"), window_size)
        )
        return keep(
            rebalance_partitions(
                coverage.filter(
                    col("matched_tokens") >= least("item_tokens", lit(min_tokens))
                )
            )
        )


def flag_leaks(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items``, ``matched_tokens`` and ``changed_slots`` for each input row.

    Null or empty text is never flagged. Rows are keyed by ID and text, so duplicate rows get the same
    result, while rows that share only an ID, or have none, are evaluated separately. Other columns are ignored.
    """
    totals = leaks.groupBy("document").agg(
        count("*").alias("n_items"),
        *(F.sum(name).alias(name) for name in ("matched_tokens", "changed_slots")),
    )
    joined = lookup_join(
        documents.select(document_key().alias("document")),
        rebalance_and_materialize(totals),
        "document",
    )
    metrics = (coalesce(name, lit(0)).alias(name) for name in totals.columns[1:])
    return joined.select(
        "document.doc_id", col("n_items").isNotNull().alias("contaminated"), *metrics
    )


def drop_leaks(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the rows that ``flag_leaks`` marks as contaminated, preserving all columns."""
    keyed = documents.select(document_key().alias("document"), struct("*").alias("row"))
    return lookup_join(
        keyed,
        rebalance_and_materialize(leaks.select("document").distinct()),
        "document",
        "left_anti",
    ).select("row.*")


def _to_template_token(token: Column, value: Column) -> Column:
    is_capitalised = (token != value) & token.rlike(r"^\p{Lu}.*\p{Ll}")
    return (
        when(value.isin(UNIT_WORDS), UNIT)
        .when(value.between("0", ":") | value.isin(NUMBER_WORDS), NUMBER)
        .when(is_capitalised & ~value.isin(SENTENCE_OPENERS), NAME)
        .otherwise(value)
    )


def _is_slot(word: Column) -> Column:
    return word.isin(NUMBER, NAME, UNIT)


def _tokenize(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Tokenize each text into its lowercase ``values`` and its ``template``."""
    tokens = df.select(
        *keep_cols,
        regexp_extract_all(sanitized_text(), lit(_TOKEN_PATTERN), 0).alias("tokens"),
    )
    lowercased = tokens.withColumn(
        "values", transform("tokens", lambda token: lower(token))
    )
    return lowercased.select(
        *keep_cols,
        "values",
        zip_with("tokens", "values", _to_template_token).alias("template"),
    )


def _window_key(array_col: str, start_col: str, width: int) -> Column:
    """Hash a token window. Nulls are skipped, so a window that overruns the array hashes only the tokens present."""
    return xxhash64(
        *(get(array_col, col(start_col) + offset) for offset in range(width))
    )


def _item_windows(items: DataFrame, width: int) -> DataFrame:
    """Compute the join ``key`` of every seed window. A ``weak`` seed requires the item's full template to match."""

    def count_fixed_words(start: Column) -> Column:
        return size(
            F.filter(
                F.slice("template", start + 1, width), lambda word: ~_is_slot(word)
            )
        )

    def is_informative(fixed_count_col: str) -> Column:
        return 2 * col(fixed_count_col) >= least(size("template"), lit(width))

    starts = sequence(lit(0), greatest(size("values") - width, lit(0)))
    is_distinctive = (col("most_fixed") > 0) & (
        2 * size(array_remove("template", NAME)) >= width
    )
    best_start = array_position("fixed", col("most_fixed")) - 1
    windows = (
        items.withColumn("fixed", transform(starts, count_fixed_words))
        .withColumn("most_fixed", array_max("fixed"))
        .withColumn(
            "weak_start",
            when(is_distinctive & ~is_informative("most_fixed"), best_start),
        )
        .select("*", posexplode("fixed").alias("item_start", "n_fixed"))
    )
    verbatim_key, template_key = (
        _window_key(array_col, "item_start", width)
        for array_col in ("values", "template")
    )
    seeds = array(
        struct(verbatim_key.alias("key"), lit(False).alias("weak")),
        when(
            is_informative("n_fixed") | (col("item_start") == col("weak_start")),
            struct(
                template_key.alias("key"), (~is_informative("n_fixed")).alias("weak")
            ),
        ),
    )
    distinct_seeds = inline(array_distinct(array_compact(seeds)))
    return windows.select(
        distinct_seeds, "item", size("values").alias("item_tokens"), "item_start"
    )


def _document_windows(documents: DataFrame, widths: list[int]) -> DataFrame:
    # Use outer generators: for non-outer ones, Spark infers a filter that tokenizes every text a second time.
    positions = documents.select(
        "*", posexplode_outer("values").alias("start", "first_value")
    )
    keys = array(
        *(
            _window_key(array_col, "start", width)
            for array_col in ("values", "template")
            for width in widths
        )
    )
    return positions.withColumn("key", explode_outer(keys)).select(
        "key", "document", "start"
    )


def _apply_bloom_filter(df: DataFrame, index: DataFrame) -> DataFrame:
    """Keep the rows of ``df`` whose key may be in ``index``. Each key sets three bits in one word of the filter."""
    word_index = pmod(shiftright("key", 18), lit(_BLOOM_FILTER_WORDS))
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in (0, 6, 12)
        )
    )
    bloom_filter = index.groupBy(word_index.alias("word")).agg(
        bit_or(mask).alias("bits")
    )
    might_contain = (word_index == col("word")) & (col("bits").bitwiseAND(mask) == mask)
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")


def _collect_seeds(matches: DataFrame) -> DataFrame:
    """Collect each document's ``seeds``, one per matched ``item`` and alignment ``offset``."""
    offset = (col("start") - col("item_start")).alias("offset")
    alignments = matches.groupBy("document", "item", "item_tokens", offset).agg(
        bool_and("weak").alias("weak")
    )
    return alignments.groupBy("document").agg(
        collect_list(struct(*alignments.columns[1:])).alias("seeds")
    )


def _extract_passages(texts: DataFrame, seeds: DataFrame) -> DataFrame:
    """Extract the document ``passage`` aligned with each seed's item. Out-of-range tokens are null."""
    key = xxhash64("document").alias("key")
    candidates = (
        _apply_bloom_filter(texts.select("*", key), seeds.select(key))
        .dropDuplicates(["document"])
        .join(seeds, "document")
    )
    alignments = _tokenize(candidates, "document", "seeds").select(
        "document", "values", "template", inline_outer("seeds")
    )
    passage = transform(
        sequence("offset", col("offset") + col("item_tokens") - 1),
        lambda pos: struct(
            get("template", pos).alias("word"), get("values", pos).alias("value")
        ),
    )
    return alignments.select(
        "document", "item", "item_tokens", "weak", passage.alias("passage")
    )


def _align_passages(passages: DataFrame, window_size: int) -> DataFrame:
    """Compare each passage with its full item and keep the ``tokens`` that count towards coverage."""

    def compare_token(passage_token: Column, pos: Column) -> Column:
        word = get("template", pos)
        value = get("values", pos)
        is_verbatim = value.eqNullSafe(passage_token["value"])
        fields = {
            "place": pos,
            "word": word,
            "value": value,
            "found": passage_token["value"],
            "same": is_verbatim,
        }
        matches_template = is_verbatim | word.eqNullSafe(passage_token["word"])
        return struct(
            *(field.alias(name) for name, field in fields.items()),
            matches_template.alias("fits"),
        )

    def get_covered_tokens(field: str) -> Column:
        width = least("item_tokens", lit(window_size))
        starts = sequence(lit(1), col("item_tokens") - width + 1)
        match_starts = F.filter(
            starts,
            lambda start: forall(
                F.slice("paired", start, width), lambda token: token[field]
            ),
        )
        positions = array_distinct(
            flatten(
                transform(
                    match_starts, lambda start: sequence(start, start + width - 1)
                )
            )
        )
        return transform(positions, lambda pos: element_at("paired", pos))

    paired = passages.withColumn("paired", transform("passage", compare_token))
    verified = paired.filter(
        ~col("weak") | forall("paired", lambda token: token["fits"])
    )
    aligned = verified.withColumns(
        {"tokens": get_covered_tokens("fits"), "verbatim": get_covered_tokens("same")}
    )

    def count_distinct(tokens: Column, *fields: str) -> Column:
        keys = transform(
            tokens, lambda token: concat_ws(" ", *(token[field] for field in fields))
        )
        return size(array_distinct(keys))

    slots = F.filter("tokens", lambda token: _is_slot(token["word"]))
    names = F.filter("tokens", lambda token: token["word"] == NAME)
    slots_are_consistent = count_distinct(slots, "value", "found") == count_distinct(
        slots, "value"
    )
    names_are_distinct = count_distinct(names, "value", "found") == count_distinct(
        names, "found"
    )
    is_consistent = slots_are_consistent & names_are_distinct
    return aligned.withColumn(
        "tokens", when(is_consistent, col("tokens")).otherwise(col("verbatim"))
    )


def _compute_coverage(alignments: DataFrame) -> DataFrame:
    unchanged = F.filter("tokens", lambda token: token["value"] == token["found"])
    n_matched = size(_collect_array_union(col("tokens.place")))
    coverage = alignments.groupBy("document", "item", "item_tokens").agg(
        n_matched.alias("matched_tokens"),
        (n_matched - size(_collect_array_union(unchanged["place"]))).alias(
            "changed_slots"
        ),
    )
    return coverage.select(
        "document", "item.item_id", "item_tokens", "matched_tokens", "changed_slots"
    )


def _collect_array_union(arrays: Column) -> Column:
    return array_distinct(flatten(collect_set(arrays)))
