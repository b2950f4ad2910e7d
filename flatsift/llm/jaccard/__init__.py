"""Exact Jaccard similarity self-join on word shingles, using universe partitioning (Deng, Li, Wen and Feng, VLDB 2015).

`segments` converts sets to signatures, `lists` counts the sets in each signature's inverted list, `allocation` selects
the cheapest lists guaranteed to contain a set's matches, `cores` resolves dense near-duplicate clusters in linear time,
`verification` compares the words of the remaining candidates, and `join` combines the steps.
"""

from flatsift.llm.jaccard.join import keep_one_per_component, near_duplicate_components
from flatsift.llm.jaccard.segments import Similarity

__all__ = ["Similarity", "keep_one_per_component", "near_duplicate_components"]
