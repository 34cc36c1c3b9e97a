"""Score documents with a hierarchical Pitman-Yor n-gram model (Teh, 2006).

Every context has a Chinese restaurant whose parent is the context one word shorter; the parent of
the empty context is uniform over the training vocabulary and one unknown word. Gibbs sweeps sample
the seating, and a token's probability is its predictive probability averaged over several sweeps.

The model holds every n-gram of the corpus and is partitioned in two ways
(see ``halfwave.llm.contexts``):

- Most restaurants are stored entirely in one *branch* partition, along with all their children.
- The frequent ones, the *trunk*, are sharded by word, so that no restaurant has to fit in a task.
  Only their customer and table totals are broadcast.

In each sweep, the trunk sends each branch the probabilities of its links, the branches resample
their seating and send back their table counts, and the trunk resamples its own seating. As in
distributed Gibbs sampling for topic models (Newman et al., 2009), each dish is sampled conditioned
on the state of the others after the previous sweep.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, octet_length

from halfwave.llm.contexts import find_frequent_contexts
from halfwave.llm.franchise import BRANCH_KINDS, CORE_KINDS, TRUNK_KINDS, Franchise
from halfwave.llm.parcels import (
    MESSAGE_SCHEMA,
    CheckpointedMessages,
    messages_to_rows,
    exchange_messages,
    exchange_to_rows,
)
from halfwave.llm.seating import PitmanYorPrior
from halfwave.llm.token_codes import ROW_BYTES
from halfwave.llm.vocabulary import encode_corpus
from halfwave.sinks.publish import materialize

_SCORES_SCHEMA = (
    "doc_id bigint, trains boolean, n_tokens bigint, n_known bigint, base_score double,"
    " score double"
)
# A branch has about this many times the entries of a trunk or vocabulary shard, and at least this
# many times the tokens of any one of its subtrees.
_BRANCH_RATIO = 4


@dataclass(frozen=True)
class ModelSettings:
    """Model priors and Gibbs sampling settings.

    ``priors`` has one prior per context length, starting at 0, so three make a trigram model. The
    first ``burn_in`` sweeps are discarded, and predictions are averaged over the next ``n_samples``.
    """

    priors: tuple[PitmanYorPrior, ...] = (
        PitmanYorPrior(0.7, 10),
        PitmanYorPrior(0.85, 10),
        PitmanYorPrior(0.9, 10),
    )
    burn_in: int = 2
    n_samples: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if len(self.priors) < 2 or self.burn_in < 0 or self.n_samples < 1:
            raise ValueError("a model needs at least two priors and one sample")


class _SweepState(NamedTuple):
    """Sampler state after a Gibbs sweep."""

    branches: CheckpointedMessages
    trunk: CheckpointedMessages
    totals: Broadcast


def score_with_language_model(
    documents: DataFrame,
    trains: Column,
    settings: ModelSettings = ModelSettings(),
    branch_bytes: int = 1 << 22,
) -> DataFrame:
    """Train on the rows where ``trains`` is true, and score the full ``text`` of every row.

    A document's tokens are its ASCII-lowercased words plus one end token. Each output row has
    ``doc_id``, ``trains``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``
    (total training tokens), ``score`` (log10 probability), ``perplexity`` and ``base_score`` (the
    score under an add-one unigram baseline). Other columns are dropped.

    Each task holds the data derived from about ``branch_bytes`` of text. Repeated n-grams are
    aggregated before the shuffle. The result doesn't depend on the input partitioning.

    A null or empty text yields only the end token, and text length is unlimited. Rows where
    ``trains`` is null are excluded from training. Duplicate rows are each trained on and scored,
    and ids may be null or non-unique. Without training rows, every token is the unknown word and
    scores are 0.
    """
    input_df = documents.select(
        col("doc_id").cast("long"), trains.eqNullSafe(True), "text"
    )
    input_df = input_df.toDF("doc_id", "trains", "text")
    n_rows, n_bytes = input_df.agg(count("*"), F.sum(octet_length("text"))).first()
    n_branches = max(1, math.ceil((ROW_BYTES * n_rows + (n_bytes or 0)) / branch_bytes))
    n_shards = math.ceil(n_branches / _BRANCH_RATIO)

    corpus = encode_corpus(input_df, branch_bytes, n_shards)
    min_count = corpus.n_tokens // (_BRANCH_RATIO * n_branches)
    trunk = find_frequent_contexts(corpus, len(settings.priors) - 1, min_count)
    trunk_broadcast = documents.sparkSession.sparkContext.broadcast(tuple(trunk))
    uniform_prob = 1 / (corpus.n_training_types + 1)
    model = Franchise(
        settings.priors,
        uniform_prob,
        settings.seed,
        trunk_broadcast,
        n_branches,
        n_shards,
    )

    predictions = _average_predictions(corpus.chunks.of("tokens"), model, settings)
    checkpoints = [corpus.chunks, *predictions]
    scored = exchange_to_rows(
        model.score, _SCORES_SCHEMA, *(checkpoint.rows for checkpoint in checkpoints)
    )
    scores = materialize(scored, "scores")
    for checkpoint in checkpoints:
        checkpoint.discard()
    return scores.withColumns(
        {
            "train_tokens": lit(corpus.n_training_tokens).cast("long"),
            "perplexity": F.pow(10, -col("score") / col("n_tokens")),
        }
    )


def _average_predictions(
    chunks: DataFrame, model: Franchise, settings: ModelSettings
) -> list[CheckpointedMessages]:
    """Build the model, run Gibbs sampling, and return each chunk's mean n-gram probabilities."""
    ngrams = chunks.mapInArrow(model.ask, MESSAGE_SCHEMA)
    branches = CheckpointedMessages(
        exchange_messages(model.open_branch, ngrams), "branches"
    )
    trunk = CheckpointedMessages(
        exchange_messages(model.open_trunk, branches.of("links", "core_links")), "trunk"
    )

    def build_state(
        branch_state: CheckpointedMessages, trunk_state: CheckpointedMessages
    ) -> _SweepState:
        return _SweepState(
            branch_state,
            trunk_state,
            _broadcast_totals(trunk_state, len(model.trunk.keys)),
        )

    def build_branch_messages(sweep: _SweepState, prefix: str) -> DataFrame:
        step = partial(model.predict_links, totals=sweep.totals, prefix=prefix)
        requests = trunk.of(*TRUNK_KINDS, f"{prefix}asked", f"{prefix}askers")
        link_probs = exchange_messages(
            step, requests, sweep.trunk.of("guests", "tables")
        )
        return link_probs.union(sweep.branches.of("core_tables"))

    def run_sweep(previous: _SweepState, sweep_index: int) -> _SweepState:
        step = partial(model.reseat_branch, sweep=sweep_index)
        messages = branches.of(*CORE_KINDS), build_branch_messages(previous, "core_")
        resampled = CheckpointedMessages(
            exchange_messages(step, *messages), "branch-seating"
        )
        step = partial(model.reseat_trunk, sweep=sweep_index, totals=previous.totals)
        messages = (
            trunk.of(*TRUNK_KINDS),
            previous.trunk.of("guests", "tables"),
            resampled.of("arrivals"),
        )
        return build_state(
            resampled,
            CheckpointedMessages(exchange_messages(step, *messages), "trunk-seating"),
        )

    sweeps = [build_state(branches, trunk)]
    while len(sweeps) <= settings.burn_in + settings.n_samples:
        sweeps.append(run_sweep(sweeps[-1], len(sweeps)))

    samples = (
        build_branch_messages(sweep, "").withColumn(
            "kind", concat("kind", lit(f" {sample_index}"))
        )
        for sample_index, sweep in enumerate(sweeps[-settings.n_samples :])
    )
    step = partial(model.answer, n_samples=settings.n_samples)
    # This step shuffles the whole model, so run half the branches at a time to limit peak disk use.
    messages = reduce(DataFrame.union, samples, branches.of(*BRANCH_KINDS))
    halves = (
        messages.filter(col("address") % 2 == parity)
        for parity in range(model.n_branches)[:2]
    )
    predictions = [
        CheckpointedMessages(exchange_messages(step, half), "answers")
        for half in halves
    ]
    for sweep in sweeps:
        sweep.branches.discard()
        sweep.trunk.discard()
    return predictions


def _broadcast_totals(trunk: CheckpointedMessages, n_contexts: int) -> Broadcast:
    """Sum each trunk context's customer and table counts across shards and broadcast the totals."""
    shard_totals = messages_to_rows(
        trunk.of("totals"), "context", "customers", "tables"
    )
    context_totals = (
        shard_totals.groupBy("context").sum("customers", "tables").toArrow()
    )
    contexts, *sums = (column.to_numpy() for column in context_totals.columns)
    totals = np.zeros((2, n_contexts), np.int64)
    totals[:, contexts] = sums
    return shard_totals.sparkSession.sparkContext.broadcast(totals)
