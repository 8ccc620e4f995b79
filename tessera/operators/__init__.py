"""DataFrame operators of the four domains: friend graph, reviews, news text, ratings."""
