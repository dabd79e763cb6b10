"""quarry: large-table mining on Spark DataFrames.

Friend recommendation over adjacency lists, frequent itemsets and association
rules over baskets, k-means, BFR and Ward clustering over feature vectors,
cluster-quality metrics and tag profiles of clusters. Every operator is a
function from DataFrames to DataFrames, planned by Catalyst.
"""

__version__ = "0.1.0"
