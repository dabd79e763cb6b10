"""DataFrame operators: graph, itemsets, rules, summaries, clustering, quality, profiles."""
