"""DataFrame operators: parsing, graph tables, ranking, regression and hit ratios."""
