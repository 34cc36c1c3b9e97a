"""Extract the main text of web pages by removing content repeated across a host's pages.

A host's pages are concatenated into a token stream. A suffix array finds long substrings shared by
distinct pages; the blocks they cover are boilerplate, and the unique runs are kept. Repetition
can't detect reader comments, or anything on a single-page host, so blocks that the markup places
outside the article are removed as well.

Large hosts are split across batches, but a second pass keeps their counts exact. A repeat must
occur on a minimum share of the host's pages, and batches where it has under half that share account
for under half of the required pages. So each batch emits the substrings above half the share, those
whose total reaches half of the required pages become candidates, and the candidates are recounted
in every batch. Whatever its size, a host has at most ``2 / min_share`` times as many candidates as
its average page has windows.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    size,
    struct,
    when,
    xxhash64,
)

from halfwave.llm.boilerplate import BoilerplateRules, find_boilerplate
from halfwave.llm.lookups import lookup, salted_lookup
from halfwave.llm.packing import LARGE_ROW_WRITE_OPTIONS
from halfwave.llm.page_stream import (
    PACKETS_SCHEMA,
    PageStream,
    flatten_column,
    parse_pages,
)
from halfwave.llm.page_zones import SURROUNDING
from halfwave.llm.suffix_array import shared_prefixes
from halfwave.sinks.publish import materialize
from halfwave.sinks.scratch import ScratchTable

_HOST_PATTERN = (
    r"^\s*(?:[a-zA-Z][\w+.-]*:(?=//))?(?://)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)"
)
_CANDIDATES_SCHEMA = "host bigint, prefix bigint, n_pages bigint"
_COUNTS_SCHEMA = f"{_CANDIDATES_SCHEMA}, place bigint, n_windows bigint"
_EXTRACTED_SCHEMA = "page_id bigint, url string, text string, n_repeated_blocks bigint, n_marked_blocks bigint"
_PACKETS_PER_BATCH = 16
# Unique-content shares are summed as integer millionths, so summation order can't affect them.
_MILLION = 10**6


def extract_main_text(
    pages: DataFrame,
    rules: BoilerplateRules = BoilerplateRules(),
    batch_pages: int = 512,
    batch_bytes: int = 1 << 22,
) -> DataFrame:
    """Extract the main ``text`` of each row of ``pages`` (``page_id``, ``url``, ``html``).

    The text has one line per block. ``n_repeated_blocks`` counts the blocks removed as boilerplate
    and ``n_marked_blocks`` those removed based on markup alone. Each page is parsed once, and HTML
    is never shuffled. A task processes about ``batch_pages`` pages, or ``batch_bytes`` of their
    text, at a time; neither setting affects the result.

    Null, empty or malformed HTML yields whatever text can be recovered, and page size is unlimited.
    Pages without a URL share one host. Duplicate rows are kept in the output, but identical pages
    are counted once. Other columns are dropped.
    """
    input_df = pages.select(
        col("page_id").cast("long"), "url", xxhash64(extract_host("url")), "html"
    )
    parse = partial(
        parse_pages, packet_pages=math.ceil(batch_pages / _PACKETS_PER_BATCH)
    )
    parsed = input_df.toDF("page_id", "url", "host", "text").mapInArrow(
        parse, PACKETS_SCHEMA
    )
    with_packet_id = parsed.withColumn("packet", monotonically_increasing_id())
    packets = _assign_batches(
        ScratchTable(with_packet_id, "packets", LARGE_ROW_WRITE_OPTIONS).rows,
        batch_pages,
        batch_bytes,
    )
    batches = packets.groupBy("batch")

    # Deduplicate each host's pages across batches, so identical pages are counted only once.
    distinct_pages = materialize(
        packets.select("host", "batch", explode("contents").alias("content"))
        .groupBy("host", "content")
        .agg(min_by("batch", xxhash64("batch", "content")).alias("batch"))
        .groupBy("host", "batch")
        .agg(collect_list("content").alias("counted")),
        "counted-pages",
    )
    host_sizes = distinct_pages.groupBy(col("host").alias("key")).agg(
        F.sum(size("counted")).alias("value")
    )
    host_batches = materialize(packets.select("host", "batch").distinct(), "parts")

    def apply_per_batch(
        func: Callable, side_input: DataFrame, schema: str
    ) -> DataFrame:
        cogrouped = batches.cogroup(side_input.groupBy("batch"))
        return cogrouped.applyInArrow(
            lambda left, right: func(left, right, rules), schema
        )

    def with_host_pages(counts: DataFrame) -> DataFrame:
        return salted_lookup(
            counts, "host_pages", col("host"), host_sizes, spread=col("prefix")
        )

    def join_to_batches(by_host: DataFrame) -> DataFrame:
        return salted_lookup(
            host_batches, "found", col("host"), by_host, spread=col("batch")
        )

    prefix_counts = apply_per_batch(
        _find_repeat_candidates, distinct_pages, _CANDIDATES_SCHEMA
    ).groupBy("host", "prefix")
    prefix_counts = materialize(
        prefix_counts.agg(F.sum("n_pages").alias("n_pages")), "listed"
    )
    candidates = (
        with_host_pages(prefix_counts)
        .filter(col("n_pages") >= rules.min_share / 2 * col("host_pages"))
        .groupBy(col("host").alias("key"))
        .agg(collect_list("prefix").alias("value"))
    )
    recount_input = join_to_batches(candidates).unionByName(
        distinct_pages, allowMissingColumns=True
    )
    counts = apply_per_batch(_count_candidates, recount_input, _COUNTS_SCHEMA).groupBy(
        "host", "place", "prefix"
    )
    sums = (F.sum(name).alias(name) for name in ("n_pages", "n_windows"))
    repeats = _aggregate_repeats(
        with_host_pages(materialize(counts.agg(*sums), "counts")), rules
    )
    return apply_per_batch(
        _remove_boilerplate, join_to_batches(repeats), _EXTRACTED_SCHEMA
    )


def extract_host(url: Column | str) -> Column:
    """Return a URL's lowercase host without user info or port, or an empty string if it has none."""
    return lower(regexp_extract(coalesce(url, lit("")), _HOST_PATTERN, 1))


def _assign_batches(
    packets: DataFrame, batch_pages: int, batch_bytes: int
) -> DataFrame:
    """Add each packet's ``batch``, and ``n_parts`` if its host is split. Small hosts share batches."""
    load = greatest(size("contents") / batch_pages, col("n_bytes") / batch_bytes)
    n_batches = math.ceil(packets.agg(F.sum(load)).first()[0] or 1)
    parts_per_host = packets.groupBy(col("host").alias("key")).agg(
        ceil(F.sum(load)).alias("value")
    )
    with_n_parts = lookup(
        packets,
        "n_parts",
        col("host"),
        parts_per_host.filter("value > 1"),
        col("packet"),
    )
    salt = pmod(xxhash64("packet"), coalesce("n_parts", lit(1)))
    return with_n_parts.withColumn(
        "batch", (pmod("host", lit(n_batches)) + salt) % n_batches
    )


def _aggregate_repeats(counts: DataFrame, rules: BoilerplateRules) -> DataFrame:
    """Collect, per host, the unique-content share and repeats of each ``place`` that has repeats."""
    n_pages = col("n_pages")
    n_windows = col("n_windows")
    is_repeat = (n_pages >= 2) & (n_pages >= rules.min_share * col("host_pages"))
    unique_weight = floor(_MILLION * n_windows / when(is_repeat, n_pages).otherwise(1))
    return (
        counts.groupBy("host", "place", "host_pages")
        .agg(
            (F.sum(unique_weight) / F.sum(n_windows) / _MILLION).alias("share"),
            collect_list(when(is_repeat, struct("prefix", "n_pages"))).alias("repeats"),
        )
        .filter(size("repeats") > 0)
        .groupBy(col("host").alias("key"))
        .agg(
            collect_list(struct("place", "host_pages", "share", "repeats")).alias(
                "value"
            )
        )
    )


def _find_repeat_candidates(
    packets: pa.Table, side_input: pa.Table, rules: BoilerplateRules
) -> pa.Table:
    """Return the batch's suffix array intervals that span enough pages to be candidates."""
    stream = PageStream(packets, rules.min_tokens)
    is_counted = _counted_page_mask(stream, side_input)
    window_pages = stream.pages[stream.window_blocks]
    windows = np.flatnonzero(is_counted[window_pages])
    if not len(windows):
        return pa.table({})
    representatives, n_pages = shared_prefixes(
        stream.tokens, stream.windows[windows], window_pages[windows], rules.min_tokens
    )
    _, host_indices = np.unique(stream.hosts, return_inverse=True)
    is_unsplit_host = np.isin(
        stream.hosts, packets["host"].filter(packets["n_parts"].is_null())
    )
    thresholds = np.maximum(
        rules.min_share / 2 * np.bincount(host_indices, is_counted)[host_indices],
        is_unsplit_host,
    )
    frequent = np.flatnonzero(
        n_pages > thresholds[window_pages[windows[representatives]]]
    )
    candidates = windows[representatives[frequent]]
    columns = [
        stream.hosts[window_pages[candidates]],
        stream.window_hashes()[candidates],
        n_pages[frequent],
    ]
    return pa.table(columns, names=["host", "prefix", "n_pages"])


def _count_candidates(
    packets: pa.Table, side_input: pa.Table, rules: BoilerplateRules
) -> pa.Table:
    """Count pages and windows per candidate. Other windows in a ``place`` get a null prefix."""
    stream = PageStream(packets, rules.min_tokens)
    is_counted = _counted_page_mask(stream, side_input)[stream.pages]
    hashes = stream.window_hashes()
    is_candidate = pc.is_in(hashes, flatten_column(side_input, "found")).to_numpy(
        zero_copy_only=False
    )
    n_non_candidates = np.bincount(
        stream.window_blocks[~is_candidate], minlength=len(is_counted)
    )
    blocks = np.append(
        stream.window_blocks[is_candidate], np.arange(len(n_non_candidates))
    )
    prefixes = [
        pa.array(hashes[is_candidate]),
        pa.nulls(len(n_non_candidates), pa.int64()),
    ]
    occurrences = pa.table(
        {
            "host": stream.hosts[stream.pages[blocks]],
            "place": stream.places[blocks],
            "prefix": pa.concat_arrays(prefixes),
            "page": stream.pages[blocks],
            "n": np.append(np.ones(is_candidate.sum(), np.int64), n_non_candidates),
        }
    ).filter(is_counted[blocks])
    groups = occurrences.group_by(["host", "place", "prefix"], use_threads=False)
    counts = groups.aggregate([("n", "sum"), ("page", "count_distinct")])
    n_pages = pc.if_else(counts["prefix"].is_null(), 0, counts["page_count_distinct"])
    renamed = counts.drop_columns("page_count_distinct").rename_columns(
        {"n_sum": "n_windows"}
    )
    return renamed.append_column("n_pages", n_pages)


def _remove_boilerplate(
    packets: pa.Table, side_input: pa.Table, rules: BoilerplateRules
) -> pa.Table:
    stream = PageStream(packets, rules.min_tokens)
    place_stats = flatten_column(side_input, "found")
    repeats = place_stats.field("repeats").flatten()
    window_repeats = repeats.take(
        pc.index_in(stream.window_hashes(), repeats.field("prefix"))
    )
    word_page_counts = stream.per_word(
        pc.struct_field(window_repeats, "n_pages").fill_null(1).to_numpy()
    )
    place_indices = pc.index_in(stream.places, place_stats.field("place"))
    block_stats = (
        place_stats.field(name).take(place_indices).fill_null(1)
        for name in ("share", "host_pages")
    )
    is_repeated = find_boilerplate(
        stream, word_page_counts, *map(np.array, block_stats), rules
    )
    is_marked = (stream.zones == SURROUNDING) & ~is_repeated
    return pa.table(
        {
            "page_id": flatten_column(packets, "page_ids"),
            "url": flatten_column(packets, "urls"),
            "text": stream.joined(~is_repeated & ~is_marked),
            "n_repeated_blocks": stream.per_page(is_repeated).astype(np.int64),
            "n_marked_blocks": stream.per_page(is_marked).astype(np.int64),
        }
    )


def _counted_page_mask(stream: PageStream, side_input: pa.Table) -> np.ndarray:
    is_counted = np.zeros(len(stream.contents), bool)
    is_counted[
        pc.index_in(
            flatten_column(side_input, "counted"), pa.array(stream.contents)
        ).to_numpy()
    ] = True
    return is_counted
