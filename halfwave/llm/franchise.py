"""Per-partition steps of the language model, for corpus chunks, branches and trunk shards.

Branches and trunk shards each hold a ``RestaurantHierarchy``. Both serve requests for (context,
word) pairs: branches from chunks, and trunk shards from branches. Each stores the route for its
responses. Sampling sweeps process only a branch's *core*, whose message kinds are prefixed with
``core_``. The full branch is reloaded to compute the final probabilities.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from halfwave.llm.contexts import FrequentContexts, preceding_tokens
from halfwave.llm.parcels import Inbox, Route, send_to_self
from halfwave.llm.ranks import rank_keys
from halfwave.llm.restaurants import RestaurantHierarchy, SeatingCounts
from halfwave.llm.seating import PitmanYorPrior
from halfwave.llm.packing import delta_decode, delta_encode
from halfwave.llm.vocabulary import read_documents, read_tokens, sum_by_document
from halfwave.llm.words import GOLDEN_RATIO_64

Messages = Iterator[pa.RecordBatch]

_STRUCTURE_KINDS = ("shape", "sizes", "parents", "lone")
#: The static message kinds (unchanged across sweeps) that each step requires.
BRANCH_KINDS = (
    *_STRUCTURE_KINDS,
    "guests",
    "tables",
    "link_order",
    "core_nodes",
    "asked",
    "askers",
)
CORE_KINDS = tuple(
    f"core_{kind}" for kind in (*_STRUCTURE_KINDS, "guests", "link_order", "link_route")
)
TRUNK_KINDS = (*_STRUCTURE_KINDS, "contexts", "settled", "core_asked", "core_askers")


@dataclass(frozen=True)
class Franchise:
    """Chinese restaurant franchise model parameters, shared by all tasks.

    ``shared_trunk`` is a broadcast of the fields of a ``FrequentContexts``.
    """

    priors: tuple[PitmanYorPrior, ...]
    uniform_chance: float
    seed: int
    shared_trunk: Broadcast
    n_branches: int
    n_shards: int

    @property
    def trunk(self) -> FrequentContexts:
        """The frequent contexts."""
        return FrequentContexts(*self.shared_trunk.value)

    def ask(self, chunks: Iterator[pa.RecordBatch]) -> Messages:
        """Send each chunk's distinct n-grams, with their training counts, to their branches."""
        for batch in chunks:
            for address, payload in zip(batch["address"].to_pylist(), batch["payload"]):
                tokens, train_mask = read_tokens(payload)
                route, ngrams, ngram_indices = self._list_ngrams(tokens, address)
                counts = np.bincount(ngram_indices[train_mask], minlength=len(ngrams))
                yield route.numbers("ngrams", np.column_stack([ngrams, counts]))

    def open_branch(self, inbox: Inbox) -> Messages:
        """Initialize a branch and send its link requests to the trunk shards."""
        trunk, (rows, reply_route) = self.trunk, inbox.requests(
            "ngrams", len(self.priors) + 1
        )
        *contexts, words, counts = np.ascontiguousarray(rows.T)
        anchors = trunk.anchors(contexts, len(words))
        link_keys, _, links = rank_keys(anchors * trunk.n_ids + words)

        levels, parents = [], anchors.copy()
        for length, first_words in enumerate(contexts, start=1):
            level_rows = np.flatnonzero(trunk.depths[anchors] < length)
            ranks = rank_keys(
                parents[level_rows] * trunk.n_ids + first_words[level_rows]
            )[2]
            parents[level_rows] = len(trunk.keys) + ranks
            levels.append((level_rows, ranks))
        hierarchy, request_nodes = RestaurantHierarchy.grow(
            words, links, len(link_keys), levels
        )
        direct_counts = _sum_by_node(request_nodes, counts, hierarchy)
        seating, (core, core_counts, core_nodes) = hierarchy.first_seating(
            direct_counts
        ), hierarchy.core(direct_counts)

        # Customer counts for core links change on every sweep. Counts for other links are fixed.
        link_counts = seating.customers[: hierarchy.n_links]
        links = np.column_stack([*np.divmod(link_keys, trunk.n_ids), link_counts])
        core_links = links[core_nodes[: core.n_links]]
        links[core_nodes[: core.n_links], -1] = 0
        for prefix, link_rows, arrays in (
            (
                "",
                links,
                {**hierarchy.arrays, "guests": direct_counts, "tables": seating.tables},
            ),
            ("core_", core_links, {**core.arrays, "guests": core_counts}),
        ):
            route, order = Route.to(link_rows[:, 1] % self.n_shards, inbox.address)
            yield route.numbers(f"{prefix}links", link_rows.take(order, axis=0))
            arrays |= {"link_order": delta_encode(order), "link_route": route}
            yield from send_to_self(
                inbox.address, **{prefix + kind: arrays[kind] for kind in arrays}
            )
        yield from send_to_self(
            inbox.address, asked=delta_encode(request_nodes), askers=reply_route
        )
        yield from send_to_self(
            inbox.address,
            core_nodes=delta_encode(core_nodes),
            core_tables=seating.tables[core_nodes],
        )

    def open_trunk(self, inbox: Inbox) -> Messages:
        """Initialize a trunk shard with the linked (context, word) nodes and their ancestors."""
        trunk, (rows, reply_route) = self.trunk, inbox.requests("links", 3)
        core_rows, core_reply_route = inbox.requests("core_links", 3)
        contexts, words, link_counts = np.vstack([rows, core_rows]).T.copy()
        levels = []
        for length in reversed(range(len(self.priors))):
            level_rows = np.flatnonzero(trunk.depths[contexts] == length)
            levels.insert(0, (level_rows, contexts[level_rows]))
            contexts[level_rows] = trunk.parents[contexts[level_rows]]
        hierarchy, nodes = RestaurantHierarchy.grow(
            words, np.zeros_like(words), 1, levels
        )
        shard_contexts = np.concatenate(
            [np.flatnonzero(np.bincount(ids)) for _, ids in levels]
        )
        direct_counts, (request_nodes, core_request_nodes) = _sum_by_node(
            nodes, link_counts, hierarchy
        ), np.split(nodes, [len(rows)])
        fixed_counts = _sum_by_node(request_nodes, rows[:, -1], hierarchy)
        yield from send_to_self(
            inbox.address,
            **hierarchy.arrays,
            contexts=shard_contexts,
            settled=fixed_counts,
        )
        yield from send_to_self(
            inbox.address, asked=delta_encode(request_nodes), askers=reply_route
        )
        yield from send_to_self(
            inbox.address,
            core_asked=delta_encode(core_request_nodes),
            core_askers=core_reply_route,
        )
        yield from _save_trunk_seating(
            inbox.address,
            shard_contexts,
            direct_counts,
            hierarchy.first_seating(direct_counts),
        )

    def predict_links(self, inbox: Inbox, totals: Broadcast, prefix: str) -> Messages:
        """Send link probabilities to the branches, or only to their cores, based on ``prefix``."""
        hierarchy, seating = _read_trunk(inbox, totals)
        probs = hierarchy.predict(seating, self.uniform_chance, self.priors)
        request_nodes = delta_decode(inbox.kept(f"{prefix}asked"))
        yield inbox.route(f"{prefix}askers").floats("chances", probs[request_nodes])

    def reseat_branch(self, inbox: Inbox, sweep: int) -> Messages:
        """Resample a branch's core and send each link's updated customer count to the trunk."""
        hierarchy, direct_counts, order = _read_branch(inbox, "core_")
        old_seating = hierarchy.seating(direct_counts, inbox.kept("core_tables"))
        probs = hierarchy.predict(
            old_seating, _scatter(inbox.floats("chances"), order), self.priors[1:]
        )
        seating = hierarchy.reseat(
            direct_counts,
            old_seating,
            probs,
            self.priors[1:],
            self._draws(inbox, sweep, 0),
        )
        yield inbox.route("core_link_route").numbers(
            "arrivals", seating.customers[order]
        )
        yield from send_to_self(inbox.address, core_tables=seating.tables)

    def reseat_trunk(self, inbox: Inbox, sweep: int, totals: Broadcast) -> Messages:
        """Run one sampling sweep over a trunk shard."""
        hierarchy, old_seating = _read_trunk(inbox, totals)
        probs = hierarchy.predict(old_seating, self.uniform_chance, self.priors)
        core_counts = _sum_by_node(
            delta_decode(inbox.kept("core_asked")), inbox.numbers("arrivals"), hierarchy
        )
        direct_counts = inbox.kept("settled") + core_counts
        seating = hierarchy.reseat(
            direct_counts, old_seating, probs, self.priors, self._draws(inbox, sweep, 1)
        )
        return _save_trunk_seating(
            inbox.address, inbox.kept("contexts"), direct_counts, seating
        )

    def answer(self, inbox: Inbox, n_samples: int) -> Messages:
        """Send each chunk its n-gram probabilities, averaged over the samples."""
        hierarchy, direct_counts, order = _read_branch(inbox, "")
        tables = inbox.kept("tables")
        core_nodes = delta_decode(inbox.kept("core_nodes"))
        prob_sums = np.zeros(hierarchy.n_nodes)
        for sample in range(n_samples):
            tables[core_nodes] = inbox.kept(f"core_tables {sample}")
            link_probs = _scatter(inbox.floats(f"chances {sample}"), order)
            prob_sums += hierarchy.predict(
                hierarchy.seating(direct_counts, tables), link_probs, self.priors[1:]
            )
        mean_probs = prob_sums[delta_decode(inbox.kept("asked"))] / n_samples
        yield inbox.route("askers").floats("chances", mean_probs)

    def score(self, inbox: Inbox) -> Iterator[pa.RecordBatch]:
        """Add a ``score`` column with the log10 probability of each document in a chunk."""
        _, _, ngram_indices = self._list_ngrams(
            read_tokens(inbox.payloads("tokens")[0])[0], inbox.address
        )
        documents = read_documents(inbox)
        log_probs = np.log10(inbox.floats("chances"), dtype=np.float64)
        yield documents.append_column(
            "score", sum_by_document(documents, log_probs[ngram_indices])
        )

    def _list_ngrams(
        self, tokens: np.ndarray, address: int
    ) -> tuple[Route, np.ndarray, np.ndarray]:
        """Return a chunk's route, its n-grams in route order, and each token's n-gram index.

        Sorting by branch and then by hash makes equal n-grams adjacent so they can be deduplicated.
        A hash collision may leave a duplicate, which is harmless.
        """
        columns = [*preceding_tokens(tokens, len(self.priors) - 1), tokens]
        branches = self.trunk.branches(columns, self.n_branches)
        index_bits = len(tokens).bit_length()
        branch_bits = self.n_branches.bit_length()
        keys = np.zeros(len(tokens), np.uint64)
        for column in columns:
            keys += column.view(np.uint64)
            keys *= np.uint64(GOLDEN_RATIO_64)
        keys >>= index_bits + branch_bits
        keys <<= index_bits
        keys |= (branches << 64 - branch_bits | np.arange(len(tokens))).view(np.uint64)
        keys.sort()

        order = keys.view(np.int64) & ((1 << index_bits) - 1)
        ngrams = np.stack(columns, axis=1, dtype=np.min_scalar_type(-self.trunk.n_ids))
        ngrams = ngrams.take(order, axis=0)
        is_new = np.arange(len(tokens)) == 0
        for column in ngrams.T:
            is_new[1:] |= column[1:] != column[:-1]
        run_starts = np.flatnonzero(is_new)
        route = Route.along(
            (keys[run_starts] >> 64 - branch_bits).view(np.int64), address
        )
        return (
            route,
            ngrams.take(run_starts, axis=0),
            _scatter(is_new.cumsum(dtype=np.int32) - 1, order),
        )

    def _draws(
        self, inbox: Inbox, sweep: int, tier: int
    ) -> Callable[[int], np.ndarray]:
        return np.random.default_rng([self.seed, sweep, tier, inbox.address]).random


def _sum_by_node(
    nodes: np.ndarray, counts: np.ndarray, hierarchy: RestaurantHierarchy
) -> np.ndarray:
    return np.bincount(nodes, counts, hierarchy.n_nodes).astype(np.int64)


def _scatter(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    result = np.empty_like(values)
    result[indices] = values
    return result


def _read_branch(
    inbox: Inbox, prefix: str
) -> tuple[RestaurantHierarchy, np.ndarray, np.ndarray]:
    hierarchy = RestaurantHierarchy(
        *(inbox.kept(prefix + kind) for kind in _STRUCTURE_KINDS)
    )
    return (
        hierarchy,
        inbox.kept(f"{prefix}guests"),
        delta_decode(inbox.kept(f"{prefix}link_order")),
    )


def _read_trunk(
    inbox: Inbox, totals: Broadcast
) -> tuple[RestaurantHierarchy, SeatingCounts]:
    """Load a shard's hierarchy and seating counts, using per-context totals across all shards."""
    hierarchy = RestaurantHierarchy(*map(inbox.kept, _STRUCTURE_KINDS))
    seating = hierarchy.seating(inbox.kept("guests"), inbox.kept("tables"))
    levels = np.split(inbox.kept("contexts"), hierarchy.arrays["shape"][1:-1].cumsum())
    return hierarchy, seating._replace(
        totals=[totals.value[:, contexts] for contexts in levels]
    )


def _save_trunk_seating(
    address: int,
    contexts: np.ndarray,
    direct_counts: np.ndarray,
    seating: SeatingCounts,
) -> Messages:
    totals = np.column_stack([contexts, *np.hstack(seating.totals)]).ravel()
    return send_to_self(
        address, guests=direct_counts, tables=seating.tables, totals=totals
    )
