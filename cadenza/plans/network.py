"""Playlist graph reports: which tracks hang together, and which matter most.

The graph links each playlist to each of its tracks (distinct pairs).  Both
reports iterate joins and aggregations over that edge list (see
``cadenza.operators.graph``), so no playlist or track is ever gathered into
one task, however large it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators.graph import bipartite_pagerank, connected_components
from cadenza.sources.store import Store


def _edges(store: Store) -> DataFrame:
    return (store.playlist_track
            .select(F.col("playlist_id").alias("left"), F.col("track_id").alias("right"))
            .distinct())


def playlist_track_communities(store: Store) -> DataFrame:
    """Per track on any playlist: its community (smallest track id linked
    through shared playlists) and the community's size."""
    comp = connected_components(_edges(store))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("community_size"))
    return comp.join(sizes, "component").select(
        F.col("right").alias("track_id"), F.col("component").alias("community_id"), "community_size")


def playlist_track_rank(store: Store, damping: float = 0.85) -> DataFrame:
    """Random-walk importance of every playlist and track node of the membership graph."""
    scores = bipartite_pagerank(_edges(store), damping=damping)
    return scores.select(
        F.when(F.col("side") == "left", F.lit("playlist")).otherwise(F.lit("track")).alias("node_type"),
        F.col("node").alias("node_id"), "score")
