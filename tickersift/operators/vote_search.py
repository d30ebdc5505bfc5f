"""Many weightings of an ensemble's members, scored in one pass over their recorded votes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickersift.operators.votes import NUM_CLASSES, TIE_DECIMALS, vote_probabilities

#: Posts that are scored at once under all weightings.
_SLICE = 256


def candidate_weights(members: int, drawn: int = 1000, seed: int = 42) -> np.ndarray:
    """Equal weights, then ``drawn`` rows from the flat Dirichlet distribution."""
    return np.vstack([np.full(members, 1 / members), np.random.default_rng(seed).dirichlet(np.ones(members), drawn)])


def labels_under(weights: np.ndarray, votes: np.ndarray) -> np.ndarray:
    """The soft-vote label of each post (``votes``: posts x members x classes, zeros for absent members) under each row of ``weights``."""
    present = votes.sum(axis=2) > 0
    share = np.maximum(present @ weights.T, 1e-300)[:, :, None]
    scores = np.einsum("cm,pmk->pck", weights, votes, optimize=True) / share
    return np.round(scores, TIE_DECIMALS).argmax(axis=2)


def weighted_vote_cells(outputs: DataFrame, members: list[str], weights: np.ndarray) -> DataFrame:
    """(candidate, actual, predicted, posts) for each row of ``weights``, whose columns follow ``members``.

    ``outputs`` holds post_id, member, logits, predicted and actual. Members that are not named have no vote, and posts without a vote don't count.
    A task sends on nine counts for each candidate, however many posts it has seen.
    """
    votes = outputs.filter(F.col("member").isin(members)).select("post_id", "member", "actual", vote_probabilities(outputs).alias("p"))
    of = F.map_from_entries(F.collect_list(F.struct("member", "p")))
    absent = F.array(*[F.lit(0.0)] * NUM_CLASSES)
    posts = votes.groupBy("post_id").agg(F.min("actual").alias("actual"), of.alias("of")).select(
        "actual", F.flatten(F.array(*[F.coalesce(F.try_element_at("of", F.lit(m)), absent) for m in members])).alias("votes"))
    shared = outputs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(shared.value), NUM_CLASSES, NUM_CLASSES), np.int64)
        for batch in batches:
            actual = batch.column("actual").to_numpy()
            own = batch.column("votes").flatten().to_numpy().reshape(len(batch), -1, NUM_CLASSES)
            for at in range(0, len(batch), _SLICE):
                labels = labels_under(shared.value, own[at:at + _SLICE])
                for a in range(NUM_CLASSES):
                    said = labels[actual[at:at + _SLICE] == a]
                    for p in range(NUM_CLASSES):
                        counts[:, a, p] += (said == p).sum(axis=0)
        cells = np.indices(counts.shape).reshape(3, -1).astype(np.int32)
        yield pa.RecordBatch.from_arrays([*map(pa.array, cells), pa.array(counts.ravel())], names=["candidate", "actual", "predicted", "posts"])

    return (posts.mapInArrow(run, "candidate int, actual int, predicted int, posts long")
            .groupBy("candidate", "actual", "predicted").agg(F.sum("posts").alias("posts")))
