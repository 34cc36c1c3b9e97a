"""Judge documents by rules, with built-in expressions only.

The base rules reject a text that is short or mostly repeats itself. The line rule finds the lines
that many documents of one host share, removes them, and rejects what little is left of a document
that consisted mostly of such lines.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    array_union,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    flatten,
    greatest,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from halfwave.llm.columns import (
    WORD_PATTERN,
    unused_column_name,
    row_key,
    text_or_empty,
    split_words,
)
from halfwave.llm.lookups import lookup
from halfwave.sinks.publish import materialize

_SYMBOL = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityLimits:
    """The limits of the rules.

    A line is removed if it is in more than ``line_documents`` documents of its host and also in
    more than ``line_share`` of them. A document is depleted if its removed lines held more than
    ``removed_share`` of its characters.
    """

    min_words: int = 50
    repeat_percent: int = 50
    line_documents: int = 5
    line_share: float = 0.002
    removed_share: float = 0.5


def apply_quality_rules(
    documents: DataFrame,
    host: Column | str = "source",
    limits: QualityLimits = QualityLimits(),
) -> DataFrame:
    """Remove frequent lines from ``text``, and add a verdict on every document.

    Adds the ``text_statistics`` of the input, ``base_failed``, ``n_removed_lines``, ``depleted``
    and ``kept``. Lines are compared in lower case, with all numbers alike and without punctuation;
    a line with no letter or digit always stays.

    A null or empty text fails the base rules and stays as it is. Long texts are measured whole.
    Null is a host like any other. Repeated rows count as one document and get the same verdict.
    """
    key = unused_column_name(documents, "key")
    cuts = unused_column_name(documents, "cuts")
    keyed = documents.withColumn(key, row_key().withField("host", xxhash64(host)))
    removals = (
        _frequent_line_occurrences(
            keyed.select(col(key).alias("document"), "text"), limits
        )
        .groupBy(col("document").alias(key))
        .agg(collect_list("number").alias("numbers"), F.sum("n_chars").alias("n_chars"))
        .select(key, struct("numbers", "n_chars").alias(cuts))
    )

    length = unused_column_name(documents, "length")
    numbers = col(cuts)["numbers"]
    n_words = col("n_words")
    too_repetitive = 100 * col("n_repeat_words") > limits.repeat_percent * n_words
    base_failed = (n_words < limits.min_words) | too_repetitive
    depleted = coalesce(col(cuts)["n_chars"], lit(0)) > limits.removed_share * col(
        length
    )
    return (
        text_statistics(keyed.withColumn(length, F.length(text_or_empty())))
        .join(removals, key, "left")
        .withColumns(
            {
                "text": when(numbers.isNull(), col("text")).otherwise(
                    _remove_lines(numbers)
                ),
                "base_failed": base_failed,
                "n_removed_lines": coalesce(array_size(numbers), lit(0)).cast("long"),
                "depleted": depleted,
                "kept": ~base_failed & ~depleted,
            }
        )
        .drop(key, cuts, length)
    )


def text_statistics(documents: DataFrame) -> DataFrame:
    """Add counts over each whole ``text``, without any shuffle. A null text gives zeros.

    - ``n_words``, and ``word_chars``, the characters in them;
    - ``n_symbols``, the characters among ``#*$%&|<>``;
    - ``n_dup_lines``, the lines with a word that equal an earlier line;
    - ``n_repeat_words``, the words in any three-word window that the text has more than once.
    """
    names = [
        unused_column_name(documents, name)
        for name in ("words", "windows", "twins", "counts")
    ]
    words, windows, twins, counts = map(col, names)
    lines = F.filter(
        split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    starts = array_union(twins["one"]["start"], twins["next"]["start"])
    covered = flatten(
        transform(starts, lambda start: array(start, start + 1, start + 2))
    )
    statistics = {
        "n_words": size(words),
        "word_chars": F.length(array_join(words, "")),
        "n_symbols": regexp_count(text_or_empty(), lit(_SYMBOL)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": size(array_distinct(covered)),
    }
    together = struct(
        *(value.cast("long").alias(name) for name, value in statistics.items())
    )
    # The last step is a generator, so that a later filter can't copy all of this into itself.
    steps = (
        split_words(text_or_empty()),
        _sorted_windows(words),
        _adjacent_duplicates(windows),
        explode(array(together)),
    )
    for name, step in zip(names, steps):
        documents = documents.withColumn(name, step)
    return documents.withColumns({name: counts[name] for name in statistics}).drop(
        *names
    )


def _sorted_windows(words: Column) -> Column:
    n_windows = greatest(size(words) - 2, lit(0))
    parts = (
        F.slice(words, at, n_windows).alias(name)
        for at, name in enumerate("abc", start=1)
    )
    starts = F.slice(sequence(lit(0), n_windows), 1, n_windows).alias("start")
    return sort_array(arrays_zip(*parts, starts))


def _adjacent_duplicates(windows: Column) -> Column:
    def are_equal(pair: Column) -> Column:
        c, b, a = (pair["one"][name] == pair["next"][name] for name in "cba")
        return c & b & a

    following = F.slice(windows, 2, size(windows))
    return F.filter(
        arrays_zip(windows.alias("one"), following.alias("next")), are_equal
    )


def _frequent_line_occurrences(
    documents: DataFrame, limits: QualityLimits
) -> DataFrame:
    """The ``document``, ``number`` and ``n_chars`` of every line that is above the limits."""
    host, raw = col("document.host"), col("raw")
    normalized = regexp_replace(
        regexp_replace(lower(raw), r"\d+", "0"), r"[\s\p{P}]+", ""
    )
    lines = materialize(
        documents.select(
            "document", posexplode(split("text", "\n")).alias("number", "raw")
        )
        .filter(raw.rlike(r"[\p{L}\p{N}]"))
        .select(
            "document",
            "number",
            F.length(raw).alias("n_chars"),
            xxhash64(host, normalized).alias("line"),
        ),
        "lines",
    )

    n_documents = count_distinct("document")
    shared = (
        lines.groupBy(host.alias("host"), col("line").alias("key"))
        .agg(n_documents.alias("value"))
        .filter(col("value") > limits.line_documents)
    )
    host_limits = (
        lines.groupBy(host.alias("key"))
        .agg((n_documents * limits.line_share).alias("value"))
        .filter(col("value") > limits.line_documents)
    )
    limited = lookup(shared, "limit", col("host"), host_limits, spread=col("key"))
    frequent = limited.filter(col("value") > coalesce("limit", lit(0)))
    return (
        lookup(lines, "n_documents", col("line"), frequent, spread=col("document"))
        .filter(col("n_documents").isNotNull())
        .select("document", "number", "n_chars")
        .distinct()
    )


def _remove_lines(numbers: Column) -> Column:
    def keep_others(lines: Column) -> Column:
        others = array_except(sequence(lit(0), size(lines) - 1), numbers)
        return array_join(transform(others, lambda number: lines[number]), "\n")

    # As the argument of a lambda, the text is split once and not for every line.
    return transform(array(split("text", "\n")), keep_others)[0]
