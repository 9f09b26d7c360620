"""Spatial joins and clustering by sky position. All are exact and run as equi-joins."""

from skyledger.operators.sky.grid import SkyIndex, pairs_within, summarise_nearby
from skyledger.operators.sky.groups import linked_groups
from skyledger.operators.sky.pairing import match_one_to_one
from skyledger.operators.sky.points import SEPARATION, SkyPoints
from skyledger.operators.sky.tree import NEIGHBOUR_RANK, SkyTree

__all__ = [
    "NEIGHBOUR_RANK",
    "SEPARATION",
    "SkyIndex",
    "SkyPoints",
    "SkyTree",
    "linked_groups",
    "match_one_to_one",
    "pairs_within",
    "summarise_nearby",
]
