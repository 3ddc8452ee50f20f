"""Detect benchmark items in a corpus, even if their numbers, names or units were changed.

Both sides are converted to templates, in which such tokens are typed placeholders (slots). Sliding
windows of template tokens are hashed and joined. Aligned hits form an occurrence of the item, whose
slots must be filled consistently: where the item repeats a value, the document must repeat one too.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_set,
    concat_ws,
    count_if,
    explode,
    explode_outer,
    get,
    greatest,
    initcap,
    lag,
    least,
    lit,
    lower,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    replace,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from swipelake.llm.documents import materialize_lookup, document_key, exclude_documents
from swipelake.workspace import Workspace

# In scripts without spaces between words, each letter and its combining marks form one token.
_UNSPACED_SCRIPTS = ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar")
_UNSPACED_CHARS = "".join(rf"\p{{Is{script}}}" for script in _UNSPACED_SCRIPTS) + "ーｰ"

# ASCII letters are listed first so that they skip the Unicode script lookups.
TOKEN_PATTERN = (
    rf"[a-zA-Z[\p{{L}}\p{{M}}&&[^{_UNSPACED_CHARS}]]]+|\p{{L}}\p{{M}}*"
    r"|[0-9]+(?:[.,][0-9]+){0,8}|[%$€£¥°+=×÷^]"
)

# A template token is either one of these placeholders or the hash of a lower-cased word.
SLOTS = NUMBER, NAME, UNIT = 1, 2, 3

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time and currency. Spelled-out units also match with a plural s.
UNIT_SIGNS = "% $ € £ ¥ ° mm cm m km ft yd mph mg g kg lb lbs oz ml l ms min h usd eur gbp".split()
UNIT_WORDS = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch inches foot
    feet yard mile milligram gram kilogram ton tonne ounce pound milliliter liter millilitre litre
    gallon pint cup second minute hour day week month year cent dollar euro yen percent degree
""".split()

_WINDOW_TOKEN_BYTES = 24


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Matching windows must cover ``min_tokens`` of the item's tokens or a ``min_coverage`` fraction
    of them, whichever is less. A ``min_consistency`` fraction of the item's repeated slot values
    must also repeat in the document, unless that fraction of the match is verbatim, as in a copy
    with a typo.
    """

    window: int = 6
    min_tokens: int = 13
    min_coverage: float = 0.6
    min_consistency: float = 0.75

    def __post_init__(self):
        if self.window < 1:
            raise ValueError("A window needs at least one token.")


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and number of matched benchmark items.

    ``benchmark_df`` has ``item_id`` and ``text``. The best match (most tokens, then lowest item id)
    is described by ``item_id``, ``matched_tokens``, item ``coverage``, ``slot_consistency`` and
    ``changed_slots``, which is 0 for a verbatim copy. Copies match despite changes in case or
    punctuation.

    Null and empty texts are clean, and all clean rows have null match columns. An item shorter than
    a window matches wherever all its tokens appear verbatim, and an item that is null or has no
    tokens matches nothing. Rows with null or duplicate ids are each evaluated on their own text. An
    empty corpus gives an empty result, an empty benchmark leaves every row clean, and other columns
    are ignored.
    """
    match_cols = [
        "item_id",
        "matched_tokens",
        "coverage",
        "slot_consistency",
        "changed_slots",
    ]
    best_match = F.min(struct(-col("matched_tokens"), *match_cols)).alias("best")
    matches_df = (
        _find_benchmark_matches(
            docs_df, benchmark_df, config, Workspace(docs_df.sparkSession, "leaks")
        )
        .groupBy("key")
        .agg(F.size(collect_set("item")).cast("long").alias("n_items"), best_match)
    )
    return (
        docs_df.select(document_key())
        .join(matches_df, "key", "left")
        .select(
            "key.doc_id",
            col("best").isNotNull().alias("contaminated"),
            zeroifnull("n_items").alias("n_items"),
            *(f"best.{name}" for name in match_cols),
        )
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags, preserving all columns."""
    workspace = Workspace(docs_df.sparkSession, "leaks")
    return exclude_documents(
        docs_df,
        _find_benchmark_matches(docs_df, benchmark_df, config, workspace),
        workspace,
    )


def _find_benchmark_matches(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return one row per occurrence of an item in a document that meets the match thresholds."""
    words_bytes = octet_length(concat_ws("", "item_words"))
    items_df = materialize_lookup(
        _build_item_windows(benchmark_df, config.window),
        workspace,
        words_bytes + config.window * _WINDOW_TOKEN_BYTES,
    )
    texts_df = docs_df.select(document_key(), "text")
    windows_df = _build_template_windows(texts_df, config.window)
    short_sizes_df = (
        items_df.filter(col("item_tokens") < config.window)
        .select("item_tokens")
        .distinct()
    )
    if sizes := sorted(size for (size,) in short_sizes_df.collect()):
        windows_df = windows_df.unionByName(_build_exact_windows(texts_df, lit(sizes)))
    # Duplicate rows produce identical hits, so deduplicate before they are shuffled to one task.
    hits_df = (
        windows_df.select("key", "start", "hash", "words")
        .join(items_df, "hash")
        .distinct()
    )

    required_tokens = least(
        lit(config.min_tokens), col("item_tokens") * config.min_coverage
    )
    is_consistent = col("slot_consistency") >= config.min_consistency
    is_verbatim = col("copied_tokens") >= col("matched_tokens") * config.min_consistency
    occurrences_df = _group_hits_into_occurrences(hits_df, config.window)
    return occurrences_df.filter(
        (col("matched_tokens") >= required_tokens) & (is_consistent | is_verbatim)
    )


def _template_token(token: Column, word: Column) -> Column:
    """Map a token to its slot type, or to the hash of its lower-cased form if it has none.

    Any capitalised word other than a number or unit is a name, so that a token's type never depends
    on its neighbours.
    """
    units = [*UNIT_SIGNS, *UNIT_WORDS, *(f"{unit}s" for unit in UNIT_WORDS)]
    number_or_unit = when(word.isin(NUMBER_WORDS), NUMBER).otherwise(UNIT)
    return (
        when((word < ":") & (word >= "0"), NUMBER)
        .when(word.isin(NUMBER_WORDS + units), number_or_unit)
        .when((token != word) & token.rlike(r"^\p{Lu}\p{M}*\p{Ll}"), NAME)
        .otherwise(xxhash64(word))
    )


def _build_templates(texts_df: DataFrame) -> DataFrame:
    """Tokenize ``text`` into ``words`` and ``template``, with one row per token ``start``."""
    other_cols = [name for name in texts_df.columns if name != "text"]
    # Upper-casing turns ß into SS, and lower-casing does not turn it back.
    normalized = replace("text", lit("ß"), lit("ss"))
    return (
        texts_df.select(
            *other_cols,
            regexp_extract_all(normalized, lit(TOKEN_PATTERN), 0).alias("tokens"),
        )
        .withColumn("words", transform("tokens", lambda token: lower(token)))
        .withColumn("template", zip_with("tokens", "words", _template_token))
        # With a non-outer explode, Spark would infer a filter that recomputes the whole template.
        .select("*", posexplode_outer("template").alias("start", "first"))
    )


def _build_template_windows(texts_df: DataFrame, size: int) -> DataFrame:
    """Explode ``text`` into sliding windows with ``start``, ``hash``, ``words`` and ``template``.

    A window that is all slots, or mostly slots of one type, would match any table of figures or
    list of names. It is hashed by its words instead, so that it only matches a verbatim copy.
    """
    other_cols = [name for name in texts_df.columns if name != "text"]
    window_tokens = [get("template", col("start") + offset) for offset in range(size)]
    words, template = (
        F.slice(name, col("start") + 1, size) for name in ("words", "template")
    )
    slot_counts = [
        sum((token == slot).cast("int") for token in window_tokens) for slot in SLOTS
    ]
    is_generic = (sum(slot_counts) == size) | (greatest(*slot_counts) * 2 > size)
    return (
        _build_templates(texts_df)
        .filter(col("start") + size <= F.size("template"))
        .select(
            *other_cols,
            "start",
            when(is_generic, xxhash64(words))
            .otherwise(xxhash64(*window_tokens))
            .alias("hash"),
            words.alias("words"),
            template.alias("template"),
            F.size("template").alias("tokens"),
        )
    )


def _build_exact_windows(texts_df: DataFrame, sizes: Column) -> DataFrame:
    """Like :func:`_build_template_windows`, but for all ``sizes`` and always hashed by words."""
    start, size = col("start"), col("size")
    words, template = (F.slice(name, start + 1, size) for name in ("words", "template"))
    return (
        _build_templates(texts_df)
        .withColumn("size", explode_outer(sizes))
        .filter(start + size <= F.size("template"))
        .select(
            *texts_df.drop("text").columns,
            "start",
            xxhash64(words).alias("hash"),
            words.alias("words"),
            template.alias("template"),
            F.size("template").alias("tokens"),
        )
    )


def _build_item_windows(benchmark_df: DataFrame, size: int) -> DataFrame:
    """Build windows for the original, lower-case and title-case variants of each item.

    An item shorter than ``size`` becomes one exact window, because such a short template would
    match unrelated texts.
    """
    variants_df = benchmark_df.select(
        "item_id",
        xxhash64("item_id", "text").alias("item"),
        explode(array("text", lower("text"), initcap("text"))).alias("text"),
    )
    renames = {
        name: f"item_{name}" for name in ("start", "words", "template", "tokens")
    }
    short_items_df = _build_exact_windows(
        variants_df, array(F.size("template"))
    ).filter(col("tokens") < size)
    return (
        _build_template_windows(variants_df, size)
        .unionByName(short_items_df)
        .distinct()
        .withColumnsRenamed(renames)
    )


def _group_hits_into_occurrences(hits_df: DataFrame, size: int) -> DataFrame:
    """Group hits that align an item at nearly the same offset, and compare their slot values.

    An inserted or deleted word shifts later hits slightly. A separate copy of the item shifts them
    by at least one window and may have different slot values.
    """
    shift_window = Window.partitionBy("key", "item").orderBy("shift")
    is_new_occurrence = col("shift") - lag("shift").over(shift_window) >= size
    pairs = arrays_zip("item_template", "item_words", "words")
    tokens_df = (
        hits_df.withColumn("shift", col("start") - col("item_start"))
        .withColumn("jumps", is_new_occurrence)
        .withColumn("occurrence", count_if("jumps").over(shift_window))
        .withColumn("copied", col("words") == col("item_words"))
        .select("*", posexplode(pairs).alias("offset", "pair"))
    )

    def count_distinct_if(value: Column, condition: Column) -> Column:
        return F.size(collect_set(when(condition, value))).cast("long")

    position = col("item_start") + col("offset")
    pair = col("pair")
    is_slot = pair.item_template.isin(*SLOTS)
    num_values = count_distinct_if(pair.item_words, is_slot)
    num_repeats = count_distinct_if(position, is_slot) - num_values
    num_conflicts = (
        count_distinct_if(struct(pair.item_words, pair.words), is_slot) - num_values
    )
    matched_tokens = count_distinct_if(position, lit(True))
    consistency = 1 - zeroifnull(
        try_divide(least(num_conflicts, num_repeats), num_repeats)
    )
    return tokens_df.groupBy("key", "item", "item_id", "item_tokens", "occurrence").agg(
        matched_tokens.alias("matched_tokens"),
        count_distinct_if(position, col("copied")).alias("copied_tokens"),
        (matched_tokens / col("item_tokens")).alias("coverage"),
        consistency.alias("slot_consistency"),
        count_distinct_if(position, is_slot & (pair.words != pair.item_words)).alias(
            "changed_slots"
        ),
    )
